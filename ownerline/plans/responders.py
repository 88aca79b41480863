"""Responders that answer prompts by calling a live service or replaying its call log.

A responder takes requests (``bvd_id``, ``model``, ``stage``, ``tool``, ``prompt``, ``prompt_hash``, ``run_no``) and a
``store`` callback. It invokes the callback, possibly from multiple threads, with batches of replies that together
contain one row per request: its key and ``prompt_hash``, ``elapsed_s``, and either the ``response`` as a JSON string
with its token counts or an ``error``.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, octet_length

from ownerline.operators.frames import best_row
from ownerline.operators.remote import RateLimit, call_in_batches
from ownerline.operators.responses import outcomes_to_replies, call_log_to_replies
from ownerline.operators.skew import prevent_broadcast, splittable_join
from ownerline.schemas import CALL_KEY_SCHEMA, RESPONSE_KEY
from ownerline.sources.scratch import MaterializedTable

# Used to estimate a prompt's token count for rate limiting, before the service reports the actual count.
BYTES_PER_TOKEN = 4

Store = Callable[[DataFrame], None]
Responder = Callable[[DataFrame, Store], None]


@dataclass(frozen=True)
class DurableStore:
    """A ``Store`` with a receipts folder, from which the next run recovers the replies of an interrupted run."""

    append: Store
    receipts_folder: str

    def __call__(self, replies: DataFrame) -> None:
        self.append(replies)


@dataclass(frozen=True)
class ServiceResponder:
    """Sends each request to ``ask`` on the executors.

    ``ask`` takes the request as a dict and returns the response as a dict or JSON string. It can raise
    ``RetryableError`` to retry, ``ServiceOverloadedError`` to pause all calls before retrying, or ``FatalServiceError``
    to abort the job; other exceptions fail the request. Replies are committed in batches of ``calls_per_commit`` and
    saved as receipts until then, so an interruption or executor failure loses only in-flight calls.
    """

    ask: Callable[[dict], dict | str]
    pace: RateLimit = RateLimit()
    calls_per_commit: int = 1000

    def __call__(self, requests: DataFrame, store: Store) -> None:
        call_service = self.ask

        def fetch_response_json(request: dict) -> str:
            response = call_service(request)
            return json.dumps(
                json.loads(response) if isinstance(response, str) else response
            )

        def store_replies(outcomes: DataFrame) -> None:
            store(outcomes_to_replies(outcomes))

        key_columns = [name for name in CALL_KEY_SCHEMA if name in requests.columns]
        receipts_folder = (
            store.receipts_folder if isinstance(store, DurableStore) else None
        )
        requests_with_tokens = requests.withColumn(
            "tokens", ceil(octet_length("prompt") / BYTES_PER_TOKEN)
        )
        call_in_batches(
            requests_with_tokens,
            fetch_response_json,
            self.pace,
            key_columns,
            store_replies,
            self.calls_per_commit,
            receipts_folder,
        )


@dataclass(frozen=True)
class ReplayResponder:
    """Replays a call log, for rebuilds and dry runs without paid calls.

    Each request gets the latest attempt logged for its company, model and stage, or fails with ``no_reply``.
    """

    model_calls: DataFrame

    def __call__(self, requests: DataFrame, store: Store) -> None:
        # Materialize the requests so their size is known: a small run then filters the log during the scan, with no shuffle.
        request_table = MaterializedTable(
            requests.select(*RESPONSE_KEY, "prompt_hash"), stages="collect_set(stage)"
        )
        stage_calls = self.model_calls.where(
            col("stage").isin(request_table.measured["stages"])
        )
        attempts = splittable_join(
            stage_calls,
            request_table.frame.select(*RESPONSE_KEY),
            RESPONSE_KEY,
            "left_semi",
        )
        latest_replies = call_log_to_replies(
            best_row(attempts, RESPONSE_KEY, "call_id")
        )
        replies = request_table.frame.join(
            prevent_broadcast(latest_replies), RESPONSE_KEY, "left"
        )
        store(
            replies.withColumn("error", expr("if(call_id IS NULL, 'no_reply', error)"))
        )
