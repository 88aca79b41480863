import re
from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from ownerline.llm.periodic_runs import periodic_runs, summarize_periodic_runs
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, to_sorted_tuples
from tests.support import get_final_plan


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> tuple[list[tuple], str]:
    """Return the periodic runs as ``(start, length, period)`` tuples, and the text with those runs collapsed."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.diff(
            word_ids[period:] == word_ids[:-period], prepend=False, append=False
        )
        for start, stop in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, stop - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def expected_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs, collapsed = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = [sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)]
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def found(spark, rows: list[tuple], *options) -> list[tuple]:
    result = periodic_runs(documents(spark, rows), *options).collect()
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed) for row in result
    )


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 6)[: rng.randint(1, 6 * len(pattern))]


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_finds_all_nested_and_overlapping_runs(spark, limits):
    rng = Random(limits[0])
    rows = [
        (
            doc_id,
            " ".join(
                generate_nested_repeats(rng, doc_id % 4)
                + generate_nested_repeats(rng, 2)
            ),
        )
        for doc_id in range(400)
    ]
    expected = [
        (doc_id, *brute_force_runs(split_words(text), *limits)) for doc_id, text in rows
    ]
    assert max(period for _, runs, _ in expected for _, _, period in runs) > 32
    assert found(spark, rows, *limits) == to_sorted_tuples(expected)


def test_summary_handles_edge_case_rows_and_ties(spark, corpus_rows):
    rows = (
        corpus_rows
        + EDGE_CASE_ROWS[:-1]
        + [
            (10, "a a a a a"),
            (11, "a"),
            (12, "\ta\na\x0ba\x0ca\ra  a "),
            (13, "a a\x1ca a a a a"),
            (14, "x y " * 6 + "z " * 6),
            (15, "x y z " * 1000 + "x - " + "p q " * 1000 + "p"),
        ]
    )
    summary = to_sorted_tuples(
        summarize_periodic_runs(periodic_runs(documents(spark, rows))).collect()
    )
    assert summary == to_sorted_tuples(
        expected_summary(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert (14, 2, 0, 12, 2, 6000) in [row[:6] for row in summary]


def test_finds_run_spanning_very_long_text(spark):
    words = split_words(LONG_TEXT)
    rows = [(1, "once " + LONG_TEXT * 4), (2, "la " * 300_000)]
    assert found(spark, rows) == [
        (1, [(1, 4 * len(words), len(words))], " ".join(["once", *words])),
        (2, [(0, 300_000, 1)], "la"),
    ]


def test_plan_evaluates_udf_once_without_shuffle(spark):
    plan = get_final_plan(
        summarize_periodic_runs(periodic_runs(documents(spark, EDGE_CASE_ROWS[:3])))
    )
    assert "Exchange" not in plan and plan.count("searched(") == 1


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert found(spark, []) == []
    with pytest.raises(ValueError, match="at least 3"):
        periodic_runs(documents(spark, []), min_repeats=2)
