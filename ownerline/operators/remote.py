"""Call a remote service once per row from the executors, with rate limiting and without repeating billed calls."""

import math
import random
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownerline.session import run_in_worker_pool, pickle_module_by_value
from ownerline.sources import storage
from ownerline.sources.folders import coalesce_batches
from ownerline.sources.pause import Backoff, SharedBackoff
from ownerline.sources.receipts import BatchReceiptLog, ReceiptStore
from ownerline.sources.scratch import MaterializedTable, new_scratch_path

pickle_module_by_value(__name__)

OUTCOME_SCHEMA = "result string, error string, elapsed_s double, attempts int, finished_at timestamp_ntz"

_CALLS_PER_THREAD_AND_BATCH = 16
# Spread each minute's calls over one extra second: half allows for late starts and half for clock skew.
_MARGIN_S = 1.0


@dataclass(frozen=True)
class RateLimit:
    """Rate limit, concurrency and retry settings for a service.

    At most ``calls_per_minute`` calls start in any minute, including retries, and at most
    ``tasks * threads`` are in flight at a time.

    If ``tokens_per_minute`` is set, a request waits for a number of slots proportional to its ``tokens`` column.
    Requests started within a minute then stay within that limit, excluding the first request of each task.
    """

    calls_per_minute: float = 60
    tasks: int = 4
    threads: int = 16
    attempts: int = 4
    backoff_s: float = 2.0
    tokens_per_minute: float = math.inf

    def __post_init__(self):
        if (
            min(
                self.calls_per_minute,
                self.tokens_per_minute,
                self.tasks,
                self.threads,
                self.attempts,
            )
            <= 0
        ):
            raise ValueError(
                "calls_per_minute, tokens_per_minute, tasks, threads and attempts must be positive"
            )

    def slots_for(self, tokens: int) -> int:
        return max(
            math.ceil(tokens * self.calls_per_minute / self.tokens_per_minute), 1
        )


class RetryableError(Exception):
    """A transient failure that can be retried after at least ``retry_after_s`` seconds."""

    def __init__(self, message: str, retry_after_s: float = 0.0):
        super().__init__(message)
        self.retry_after_s = retry_after_s


class ServiceOverloadedError(RetryableError):
    """The service is overloaded. All tasks pause new calls for ``retry_after_s`` seconds, or one backoff interval."""

    pauses_all = True


class FatalServiceError(Exception):
    """A failure affecting all requests, such as an invalid API key. Aborts the job instead of failing each request."""

    stops_all = True


class SlotSchedule:
    """Schedules call start times for one lane of a shared rate limit, with no coordination between callers.

    Time since the Unix epoch is divided into single-call slots, assigned round-robin to ``pace.tasks`` lanes. A caller
    reserves only future slots in its own lane. Slots are therefore never reused across batches, task retries, stages
    or job restarts, and unused slots never accumulate into a burst.
    """

    def __init__(self, pace: RateLimit, lane: int = 0, clock=time):
        slot_s = (60 + _MARGIN_S) / (
            math.floor(pace.calls_per_minute) or pace.calls_per_minute
        )
        self._offset_s = lane * slot_s
        self._round_s = pace.tasks * slot_s
        self._clock = clock
        self._last_round, self._lock = 0, threading.Lock()

    def await_turn(self, num_slots: int = 1) -> None:
        """Reserve ``num_slots`` slots and sleep until the last one starts. Reserve new slots after waking too late."""
        while True:
            with self._lock:
                current_round = math.floor(
                    (self._clock.time() - self._offset_s) / self._round_s
                )
                self._last_round = max(self._last_round, current_round) + num_slots
                start_time = self._last_round * self._round_s + self._offset_s
            while (remaining_s := start_time - self._clock.time()) > 0:
                self._clock.sleep(remaining_s)
            if -remaining_s < _MARGIN_S / 2:
                return


class RateLimitedCaller:
    """Calls a function from multiple threads, rate-limited to the slots of one lane.

    A thread may wait a long time for its slot, so ``backoff`` and ``pre_call_check`` are evaluated only once the slot
    starts. ``pre_call_check`` can raise to abort the call.
    """

    def __init__(
        self,
        request_fn: Callable[[dict], str | None],
        pace: RateLimit,
        lane: int = 0,
        backoff: Backoff | None = None,
        pre_call_check: Callable[[], None] = lambda: None,
    ):
        self._function = request_fn
        self._pace = pace
        self._schedule = SlotSchedule(pace, lane)
        self._pause = backoff or Backoff()
        self._last_check = pre_call_check
        self._refusal = None

    def _await_clearance(self, num_slots: int) -> None:
        self._schedule.await_turn(num_slots)
        while remaining_s := self._pause.seconds_left():
            time.sleep(remaining_s)
            self._schedule.await_turn(num_slots)
        if self._refusal:
            raise self._refusal
        self._last_check()

    def __call__(self, request: dict) -> dict:
        """Return the last attempt's ``OUTCOME_SCHEMA`` fields. Per-request errors are returned so other rows continue."""
        for attempt in range(1, self._pace.attempts + 1):
            self._await_clearance(self._pace.slots_for(request.get("tokens") or 0))
            start_time = time.monotonic()
            result = None
            error = None
            wait_s = None
            try:
                result = self._function(request)
            except Exception as exc:
                error, wait_s = str(exc) or type(exc).__name__, self._heed(exc, attempt)
            if wait_s is None or attempt == self._pace.attempts:
                timing = {
                    "elapsed_s": time.monotonic() - start_time,
                    "finished_at": datetime.now(UTC).replace(tzinfo=None),
                }
                return {"result": result, "error": error, "attempts": attempt, **timing}
            time.sleep(wait_s)

    def _heed(self, exc: Exception, attempt: int) -> float | None:
        """Propagate fatal errors and pauses to other requests. Return the retry delay, or None if not retryable."""
        if getattr(exc, "stops_all", False):
            self._refusal = exc
            raise exc
        if not hasattr(exc, "retry_after_s"):
            return None
        wait_s = max(
            exc.retry_after_s,
            self._pace.backoff_s * 2 ** (attempt - 1) * random.uniform(0.5, 1.5),
        )
        if getattr(exc, "pauses_all", False):
            self._pause.extend(exc.retry_after_s or wait_s)
        return wait_s


def _call_batch(
    batch: DataFrame,
    request_fn: Callable[[dict], str | None],
    pace: RateLimit,
    passthrough_columns: list[str],
    lane: int,
    receipts_folder: str,
    pause_file: str,
) -> DataFrame:
    """Run a batch of requests in one task on the given lane, returning passthrough and ``OUTCOME_SCHEMA`` columns."""
    schema = StructType(
        batch.select(*passthrough_columns).schema.fields
        + StructType.fromDDL(OUTCOME_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)
    chunk_size = pace.threads * _CALLS_PER_THREAD_AND_BATCH

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        receipt_log = BatchReceiptLog(receipts_folder, arrow_schema)
        caller = RateLimitedCaller(
            request_fn,
            pace,
            lane,
            SharedBackoff(pause_file),
            receipt_log.require_current,
        )
        process_request = partial(
            receipt_log.settle,
            call=lambda request: {name: request[name] for name in passthrough_columns}
            | caller(request),
        )
        with ThreadPoolExecutor(pace.threads) as pool:
            for table in coalesce_batches(batches, chunk_size):
                for chunk in (
                    table.slice(start, chunk_size)
                    for start in range(0, len(table), chunk_size)
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(process_request, chunk.to_pylist())), arrow_schema
                    )

    return batch.coalesce(1).mapInArrow(process_partition, schema)


def _pack_files_into_batches(queue: DataFrame, batch_size: int) -> list[list[str]]:
    """Bin-pack a table's files into batches of at most ``batch_size`` rows to avoid one job per small file."""
    batches, remaining_capacity = [], 0
    for file_path, row_count in sorted(
        queue.groupBy("_metadata.file_path").count().collect()
    ):
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = batch_size
        batches[-1].append(storage.literal(unquote(file_path)))
        remaining_capacity -= row_count
    return batches


def call_in_batches(
    requests: DataFrame,
    request_fn: Callable[[dict], str | None],
    pace: RateLimit,
    passthrough_columns: list[str],
    write_batch: Callable[[DataFrame], object],
    batch_size: int,
    receipts_folder: str | None = None,
) -> None:
    """Call ``request_fn`` on each row and write the passthrough and ``OUTCOME_SCHEMA`` columns with ``write_batch``.

    Requests are materialized once and packed into batches of at most ``batch_size`` rows. Each lane processes one
    batch at a time, so a slow call blocks only its own lane. If a write fails, no further batches are started.

    Each completed call is checkpointed as a receipt until its batch is written, so a retried task repeats only the
    calls that were in flight. If ``receipts_folder`` outlives the application, ``recover_receipts`` provides the same
    guarantee for an interrupted job.
    """
    spark = requests.sparkSession
    queue = MaterializedTable(requests, rows_per_file=batch_size)
    batches = _pack_files_into_batches(queue.frame, batch_size) if queue.rows else []
    num_lanes = max(min(pace.tasks, len(batches)), 1)
    effective_limit = replace(
        pace, tasks=num_lanes, threads=pace.threads * pace.tasks // num_lanes
    )
    receipt_store = ReceiptStore(
        spark, receipts_folder or new_scratch_path(spark, "receipts")
    )

    def process_batch(batch_index: int, lane: int) -> None:
        batch = spark.read.schema(requests.schema).parquet(*batches[batch_index])
        write_batch(
            _call_batch(
                batch,
                request_fn,
                effective_limit,
                passthrough_columns,
                lane,
                receipt_store.folder_of(batch_index),
                receipt_store.pause_file,
            )
        )
        receipt_store.discard(batch_index)

    run_in_worker_pool(spark, process_batch, len(batches), num_lanes)
    receipt_store.discard()
    queue.discard()
