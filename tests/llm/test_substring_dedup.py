import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ownerline.llm import substring_dedup
from ownerline.llm.queries import repeated_string_removal
from ownerline.llm.substring_dedup import remove_repeated_strings
from ownerline.llm.suffix_array import flag_repeated_starts, suffix_array
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    to_sorted_tuples,
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes by counting every byte window in the corpus."""
    bodies = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(body[i : i + length]) for i in range(len(body) - length + 1)]
        for body in bodies
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), body, doc_windows in zip(rows, bodies, windows):
        mask = bytearray(len(body))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(body)), mask.__getitem__)
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(body, mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(body), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return to_sorted_tuples(results)


def run_substring_dedup(spark, rows: list[tuple], *options) -> list[tuple]:
    results = remove_repeated_strings(documents(spark, rows), *options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def brute_force_repeated_passages(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID and repeated passage spans by counting every word window in the corpus."""
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in doc_words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, doc_words, windows):
        mask = bytearray(len(words))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(words)), mask.__getitem__)
            if is_duplicate
        ]
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs]))
    return to_sorted_tuples(results)


def passages(spark, rows: list[tuple], length: int, **options) -> list[tuple]:
    results = remove_repeated_strings(
        documents(spark, rows), passage_words=length, **options
    ).collect()
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.passages))) for row in results
    )


@examples(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 6)),
        max_size=8,
    )
)
def test_suffix_array_matches_naive_sort(runs):
    symbols = [symbol for unit, repeats in runs for symbol in unit * repeats]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_suffix_array_scales_to_long_common_prefixes():
    assert (
        suffix_array(np.zeros(200_000, np.uint8)).tolist() == list(range(200_000))[::-1]
    )


@examples(max_examples=200, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 5), st.integers(0, 6))
def test_flags_all_repeats_with_same_block_offset(seed, width, extra_length):
    rng = np.random.default_rng(seed)
    length = width + extra_length
    data = rng.choice(np.array([0, 255], np.uint8), 30 * width)
    is_start = (rng.random(len(data)) < 0.8) & (
        np.arange(len(data)) + length <= len(data)
    )
    window_keys = {
        start: (start % width, data[start : start + length].tobytes())
        for start in np.flatnonzero(is_start)
    }
    counts = Counter(window_keys.values())
    actual = np.flatnonzero(flag_repeated_starts(data, is_start, length, width))
    assert actual.tolist() == [
        start for start, key in window_keys.items() if counts[key] > 1
    ]


def test_query_matches_brute_force(spark, medium_tables, corpus_rows):
    repeated_words = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in brute_force_repeated_passages(corpus_rows, 50)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
            repeated_words[doc_id] > 0,
            repeated_words[doc_id],
        )
        for doc_id, size, spans, retained in brute_force_substring_dedup(
            corpus_rows, 400
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert to_sorted_tuples(
        repeated_string_removal(spark, medium_tables.folder).collect()
    ) == to_sorted_tuples(expected)


def test_dedup_handles_edge_cases_overlaps_and_length_threshold(spark):
    letters = "".join(Random(1).choices("abcdefghij", k=2000))
    rows = EDGE_CASE_ROWS + [
        (20, f"<{letters[:400]}>"),
        (21, f"({letters[:400]})"),
        (22, f"<{letters[500:899]}>"),
        (23, f"({letters[500:899]})"),
        (24, "x" * 400),
        (25, "y" * 401),
        (26, "start " + "tick tock " * 30_000 + "end"),
        (27, letters[1000:1300]),
        (28, letters[1300:1600]),
        (29, letters[1000:1600]),
        (30, "é" + LONG_TEXT[100_000:240_000] + "é"),
        (31, "\0" * 900),
    ]
    actual = run_substring_dedup(spark, rows)
    assert actual == brute_force_substring_dedup(rows, 400)
    spans = {row[0]: row[2] for row in actual}
    assert [spans[doc_id] for doc_id in (20, 22, 24, 25, 29)] == [
        [(1, 401)],
        [],
        [],
        [(0, 401)],
        [],
    ]


@pytest.mark.parametrize("length", [1, 13, 40])
def test_dedup_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = Random(length)
    units = ["".join(rng.choices("aé", k=rng.randint(1, 12))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(units, k=rng.randint(0, 30))))
        for doc_id in range(60)
    ] + [(60, "azb")]
    assert run_substring_dedup(spark, rows, length) == brute_force_substring_dedup(
        rows, length
    )


def test_frequent_passage_is_split_across_anchors_to_limit_skew(spark, monkeypatch):
    rng = Random(2)
    passage = generate_prose(1, 55)
    max_group_sizes = []
    contexts = [generate_prose(seed, 25) for seed in range(100, 160)]
    rows = [
        (doc_id, rng.choice(contexts) + passage + rng.choice(contexts))
        for doc_id in range(150)
    ]
    rows += [(doc_id, generate_prose(2, 150)) for doc_id in range(150, 250)]
    original_search = substring_dedup._Cutting.search

    def spy_on_search(self, fragments, tasks):
        max_group_sizes.append(
            max(
                (row["count"] for row in fragments.groupBy("anchor").count().collect()),
                default=0,
            )
        )
        return original_search(self, fragments, tasks)

    monkeypatch.setattr(substring_dedup._Cutting, "search", spy_on_search)
    assert run_substring_dedup(spark, rows, 400, 3) == brute_force_substring_dedup(
        rows, 400
    )
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 3


def test_query_reports_repeated_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [
        (1, f"{generate_prose(1, 80)}{passage} one"),
        (2, f"{passage} two {generate_prose(2, 80)}"),
        (3, generate_prose(3, 200)),
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = repeated_string_removal(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.kept_sha256 for row in actual] == [
        sha256(text.encode()).hexdigest() for _, text in rows
    ]
    assert [(row.has_repeated_passage, row.n_repeated_words) for row in actual] == [
        (True, 51),
        (True, 51),
        (False, 0),
    ]


def test_passage_detection_handles_edge_cases_and_length_threshold(spark):
    words = [f"w{i}" for i in range(300)]
    rows = EDGE_CASE_ROWS + [
        (20, " ".join(["<", *words[:50], ">"])),
        (21, "\r\n\t\v\f ".join(["", *words[:50], ""])),
        (22, " ".join(["<", *words[100:149], ">"])),
        (23, " ".join(["(", *words[100:149], ")"])),
        (24, "x " * 50),
        (25, "y " * 51),
        (26, "start " + "tick tock " * 30_000 + "end"),
        (27, " ".join(words[200:230])),
        (28, " ".join(words[230:260])),
        (29, " ".join(words[200:260])),
        (30, "é" + LONG_TEXT[200_000:340_000] + "é"),
        (31, "\u00a0".join(words[:50])),
    ]
    actual = passages(spark, rows, 50)
    assert actual == brute_force_repeated_passages(rows, 50)
    assert [dict(actual)[doc_id] for doc_id in (20, 21, 22, 24, 25, 29)] == [
        [(1, 51)],
        [(0, 50)],
        [],
        [],
        [(0, 51)],
        [],
    ]


@pytest.mark.parametrize("length", [1, 12])
def test_frequent_passages_end_at_word_boundaries(spark, length):
    rows = [
        (
            doc_id,
            f"before{doc_id} {generate_prose(doc_id % 2, 11 + doc_id % 2)}after{doc_id}",
        )
        for doc_id in range(400)
    ]
    assert passages(spark, rows, length, crowd=3) == brute_force_repeated_passages(
        rows, length
    )


def test_passage_detection_handles_empty_input_and_rejects_zero_length(spark):
    assert passages(spark, [], 50) == []
    with pytest.raises(ValueError, match="passage_words"):
        passages(spark, [], 0)


def test_splitting_multibyte_character_yields_valid_text(spark):
    docs = documents(spark, [(1, "abcdé"), (2, "abcdè")])
    actual = (
        remove_repeated_strings(docs, 4)
        .orderBy("doc_id")
        .select("kept", "text")
        .collect()
    )
    assert [(bytes(row.kept), row.text) for row in actual] == [
        (b"\xa9", "�"),
        (b"\xa8", "�"),
    ]


def test_dedup_handles_empty_input(spark):
    assert run_substring_dedup(spark, []) == []


def test_heavily_fragmented_documents_do_not_force_full_shuffle(spark, monkeypatch):
    rows = [
        (1, generate_prose(1, 8000)),
        (2, generate_prose(1, 8000)),
        *[(doc_id, f"short text {doc_id}") for doc_id in range(3, 100)],
    ]
    shuffled_counts = []
    original_prefilter = substring_dedup.sifted

    def apply_tiny_prefilter(*args):
        splits = original_prefilter(*args, words=1)
        shuffled_counts.append(splits[0].count())
        return splits

    monkeypatch.setattr(substring_dedup, "sifted", apply_tiny_prefilter)
    empty_text_df = remove_repeated_strings(documents(spark, rows)).where("text = ''")
    assert sorted(row.doc_id for row in empty_text_df.collect()) == [1, 2]
    assert max(shuffled_counts) < 10


def test_session_arrow_batch_size_is_unchanged(spark):
    session = spark.newSession()
    remove_repeated_strings(documents(session, [(1, "a short text")]))
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
