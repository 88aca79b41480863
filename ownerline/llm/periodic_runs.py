"""Find periodic runs of repeated words in a text and collapse each to a single period.

A *basic factor* is a sequence of 1, 2, 4, 8, ... words. The dictionary derives each factor's ID from the IDs of its
two halves, so equal factors of a text have equal IDs. The occurrences of a factor that lie within twice its length
form an arithmetic progression, whose step is therefore a period of that span. Each candidate period is extended as
far as it holds, and runs found at several factor lengths are deduplicated.

Runs never cross documents, so no shuffle is needed. A task processes a few megabytes of text at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ownerline.llm.tasks import sanitize_utf8, text_slices

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _next_occurrence_distances(
    word_ids: np.ndarray, text_ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``max_length``, yield the distance to each factor's next occurrence in the same text.

    The distance is 0 unless both occurrences lie within twice the length. Unique factors get no ID, since no longer
    factor containing them can recur, so the dictionary for ordinary prose is empty after a few lengths.
    """
    num_words, length = len(word_ids), 1
    positions = np.arange(num_words)
    keys = text_ids * num_words + word_ids
    while len(positions) and length <= max_length:
        order = np.argsort(keys, kind="stable")
        sorted_positions = positions[order]
        recurs = np.diff(keys[order]) == 0
        steps = np.zeros(num_words, np.int64)
        distances = np.diff(sorted_positions)
        is_close = recurs & (distances <= length)
        steps[sorted_positions[:-1][is_close]] = distances[is_close]
        yield length, steps

        factor_ids = np.zeros(num_words + length, np.int64)
        has_id = np.append(recurs, False) | np.append(False, recurs)
        factor_ids[sorted_positions[has_id]] = np.cumsum(np.append(True, ~recurs))[
            has_id
        ]
        positions = positions[
            (factor_ids[positions] > 0) & (factor_ids[positions + length] > 0)
        ]
        positions = positions[text_ids[positions] == text_ids[positions + length]]
        keys = factor_ids[positions] * (num_words + 1) + factor_ids[positions + length]
        length = 2 * length


def _extend_candidate_runs(length: int, steps: np.ndarray) -> np.ndarray:
    """Return the start, period and length of the maximal run around each candidate.

    The period extends by one word if and only if the factor at the next word has the same step. It is the smallest
    period, or the factor would have recurred sooner.
    """
    boundaries = np.flatnonzero(np.diff(steps, prepend=0, append=0))
    starts, stops = boundaries[:-1], boundaries[1:]
    periods = steps[starts]
    return np.column_stack([starts, periods, stops - 1 - starts + periods + length])[
        periods > 0
    ]


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    word_counts = np.diff(offsets)

    # A run is found at the first factor length that is at least its period, which is less than twice the period.
    run_arrays = [np.empty((0, 3), np.int64)]
    max_length = 2 * word_counts.max() // min_repeats
    for length, steps in _next_occurrence_distances(
        words.dictionary_encode().indices.to_numpy(), text_ids, max_length
    ):
        candidates = _extend_candidate_runs(length, steps)
        run_arrays.append(
            candidates[
                candidates[:, 2]
                >= np.maximum(min_words, min_repeats * candidates[:, 1])
            ]
        )
    starts, periods, lengths = np.unique(np.concatenate(run_arrays), axis=0).T

    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    kept_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    kept_words = pa.ListArray.from_arrays(
        np.searchsorted(kept_indices, offsets), words.take(kept_indices)
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_ids[starts]], lengths, periods],
        ["start", "length", "period"],
    )
    return pa.StructArray.from_arrays(
        [
            word_counts,
            pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
            pc.binary_join(kept_words, pa.scalar(" ", words.type)),
        ],
        ["n_words", "runs", "collapsed"],
    )


def periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all periodic ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a smallest
    ``period``; it spans at least ``min_words`` words and ``min_repeats`` periods, and no adjacent word extends it.
    Runs may overlap or nest, and are sorted by start, then period. The collapsed text drops every word that falls in
    a run after its first period, and joins the rest with single spaces.

    Null and blank texts have no words and collapse to the empty string. Long texts are searched in full, using memory
    linear in the word count. Null IDs and duplicate rows pass through unchanged. Other columns are ignored, and empty
    input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be at least 3, for a run to hold a basic factor and its successor"
        )

    @arrow_udf(_RESULT_SCHEMA)
    def find_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _find_and_collapse_runs(batch[rows], min_words, min_repeats)
                for rows in text_slices(batch)
            )
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", find_runs(sanitize_utf8()).alias("found")).select(
        "doc_id", "found.*"
    )


# Lengths are below 2**31, so cross-multiplying compares the fractions exactly. Ties keep the first run.
_MOST_REPEATED_RUN_SQL = """
    aggregate(runs, get(runs, 0), (best, run) -> if(run.length * best.period > best.length * run.period, run, best))
"""


def summarize_periodic_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize ``periodic_runs`` output as a run count, the most repeated run, and digests for cheap comparison.

    Ties are broken by earliest start, then shortest period. The columns of the most repeated run are null for a
    document with no runs.
    """
    lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return runs_df.selectExpr("*", f"{_MOST_REPEATED_RUN_SQL} AS strongest").selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
