"""Helpers for running Python text functions in Spark tasks with memory usage independent of partition size."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
SEGMENT_CHARS = 1 << 18

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB unless the session already has an explicit limit.

    The JVM and Python each hold several off-heap copies of a batch, so call this at the start of jobs with
    memory-intensive workers. It does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _SMALL_BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_batches`` within the block and restore the session config on exit."""
    was_unset = spark.conf.get(_BATCH_SETTING, None) is None
    use_small_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_SETTING)


def bounded_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def text_slices(texts: pa.Array) -> list[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy())


def split_segments(text: str, segment_chars: int = SEGMENT_CHARS) -> Iterator[str]:
    """Yield consecutive segments split at whitespace, so callers need not hold every word in memory at once."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters, so Python can read the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_slices(
    func: Callable[[list[str]], Sequence],
    return_type: str,
    text: Column | str,
    prefilter: str | None = None,
) -> Column:
    """Apply ``func`` to texts in slices of a few megabytes. It must return one ``return_type`` (DDL) value per text.

    ``prefilter`` is an RE2 pattern that a text must contain for ``func`` to find anything. Non-matching texts are
    passed as empty strings, which is much cheaper than searching them in Python.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (
                pc.if_else(pc.match_substring_regex(batch, prefilter), batch, "")
                if prefilter
                else batch
            )
            for row_slice in text_slices(texts):
                yield pa.array(func(texts[row_slice].to_pylist()), arrow_type)
            pa.default_memory_pool().release_unused()

    return map_batches(sanitize_utf8(text))


def map_texts(
    func: Callable[[str], object],
    return_type: str,
    text: Column | str,
    prefilter: str | None = None,
) -> Column:
    """Apply ``func`` to each text individually. See ``map_text_slices``."""
    return map_text_slices(
        lambda texts: list(map(func, texts)), return_type, text, prefilter
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that tasks call for ``factory(*args)``.

    The instance is cached in the broadcast value, so each Python worker builds it once for all tasks of a job.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
