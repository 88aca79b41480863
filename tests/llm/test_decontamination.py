from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ownerline.llm import decontamination, queries
from ownerline.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchConfig,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    shingle_hashes,
    shingle_weights,
    weighted_simhash,
    weighted_jaccard,
    tokenize_words,
)
from ownerline.llm.tasks import SEGMENT_CHARS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    generate_prose,
    to_sorted_tuples,
)
from tests.support import collect_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_prose(100 + item_id, length))
    for item_id, length in enumerate((3, 14, 30, 30, 60, 120))
]


def _brute_force_matches(text: str, matching: MatchConfig) -> list[tuple]:
    """Fingerprint every window and compare it with every benchmark item, without indexing or pruning."""
    words, matches = tokenize_words(text), []
    for item_id, item in (
        (item_id, tokenize_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        width = min(len(item), matching.shingle_words)
        hits = []
        item_simhash = weighted_simhash(
            shingle_hashes(item, width), shingle_weights(item, width)
        )
        for start in range(max(len(words) - len(item), 0) + 1):
            window = words[start : start + len(item)]
            window_simhash = weighted_simhash(
                shingle_hashes(window, width), shingle_weights(window, width)
            )
            if (
                distance := int(window_simhash ^ item_simhash).bit_count()
            ) <= matching.radius:
                hits.append(
                    (
                        item_id,
                        weighted_jaccard(window, item, width),
                        distance,
                        start,
                        len(window),
                    )
                )
        best = max(hits, key=lambda hit: hit[1], default=None)
        matches += [best] if best and best[1] >= matching.min_similarity else []
    return matches


@examples(max_examples=40, deadline=None)
@given(
    st.randoms(),
    st.sampled_from([MatchConfig(), MatchConfig(5), MatchConfig(2, 9, 0.5)]),
)
def test_index_search_matches_brute_force(rng, matching):
    text = generate_prose(1, 10)
    for _, item in rng.sample(BENCHMARK_ITEMS, 3):
        words = item.split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 1)
        text += " ".join(words) + rng.choice([" ", " then "])
    assert sorted(
        BenchmarkIndex(BENCHMARK_ITEMS, matching).matches(text)
    ) == _brute_force_matches(text, matching)


def test_matches_slightly_truncated_item():
    item_id, item = BENCHMARK_ITEMS[4]
    index = BenchmarkIndex(BENCHMARK_ITEMS, MatchConfig())
    words = item.split()
    truncated = " ".join(words[2:-1])
    first_half = " ".join(words[:30])
    assert index.matches(truncated) == _brute_force_matches(truncated, MatchConfig())
    assert [(match[0], *match[3:]) for match in index.matches(truncated)] == [
        (item_id, 0, 57)
    ]
    assert index.matches(first_half) == index.matches(" ".join(words[:4])) == []


def test_repeated_item_is_looked_up_once_per_distinct_window(monkeypatch):
    item_id, item = BENCHMARK_ITEMS[2]
    lookups, original_near = [], HammingIndex.near
    monkeypatch.setattr(
        HammingIndex,
        "near",
        lambda index, value: lookups.append(value) or original_near(index, value),
    )
    assert BenchmarkIndex(BENCHMARK_ITEMS, MatchConfig()).matches(
        f"Again: {item * 500}"
    ) == [(item_id, 1.0, 0, 1, 30)]
    assert len(lookups) <= 31


@given(st.integers(0, 24), st.integers(0, 1000))
def test_hamming_index_returns_all_fingerprints_within_radius(radius, seed):
    rng = np.random.default_rng(seed)
    fingerprints = (
        np.packbits(rng.random((300, 64)) < rng.random((300, 1)) / 2, axis=1)
        .view(np.uint64)
        .ravel()
    )
    distances = enumerate(np.bitwise_count(fingerprints ^ fingerprints[0]).tolist())
    assert HammingIndex(fingerprints, radius).near(fingerprints[0]) == [
        pair for pair in distances if pair[1] <= radius
    ]


def test_jaccard_weights_shingles_by_length_and_frequency():
    assert weighted_jaccard("a bb a bb".split(), "a bb cccc".split(), 2) == 3 / (
        2 * 3 + 3 + 6
    )


def test_query_flags_documents_containing_benchmark_items(
    spark, medium_tables, corpus_rows
):
    def normalise_and_pad(text: str) -> str:
        return f" {' '.join(tokenize_words(text))} "

    items = [normalise_and_pad(item["text"]) for item in medium_tables["benchmark"]]
    expected_counts = sorted(
        (doc_id, sum(map(normalise_and_pad(text).__contains__, items)))
        for doc_id, text in corpus_rows
    )
    report_df = queries.benchmark_contamination(spark, medium_tables.folder)
    assert any(count for _, count in expected_counts)
    assert collect_tuples(report_df, "doc_id", "n_items", "contaminated") == [
        (*row, row[1] > 0) for row in expected_counts
    ]


@pytest.mark.parametrize(("removed", "added"), [(1, 1), (0, 1), (1, 0)])
def test_recall_after_single_word_edit(large_tables, removed, added):
    items = list(enumerate(item["text"] for item in large_tables["benchmark"]))
    rng = Random(0)
    index = BenchmarkIndex(items, MatchConfig())
    num_matched = 0
    for item_id, item in items:
        words, pos = item.split(), rng.randrange(len(item.split()))
        words[pos : pos + removed] = ["edited"] * added
        num_matched += item_id in [
            match[0]
            for match in index.matches(
                f"{generate_prose(1, 50)} {' '.join(words)} {generate_prose(2, 50)}"
            )
        ]
    assert num_matched >= 0.9 * len(items)


def test_finds_matches_when_benchmark_is_too_large_to_broadcast(spark):
    docs_df = documents(
        spark,
        [
            (item_id, f"Before. {text.upper()}!After")
            for item_id, text in BENCHMARK_ITEMS
        ],
    )
    benchmark_df = documents(spark, BENCHMARK_ITEMS, "item_id")
    actual = collect_tuples(
        find_benchmark_matches(docs_df, benchmark_df, batch_bytes=800),
        "item_id",
        "similarity",
        "first_word",
    )
    assert actual == [(item_id, 1.0, 1) for item_id, _ in BENCHMARK_ITEMS]


def _assert_join_matches_broadcast(
    docs_df, benchmark_df, matching: MatchConfig = MatchConfig()
) -> int:
    join_matches = find_benchmark_matches(
        docs_df, benchmark_df, matching, batch_bytes=1
    ).collect()
    assert to_sorted_tuples(join_matches) == to_sorted_tuples(
        find_benchmark_matches(docs_df, benchmark_df, matching).collect()
    )
    return len(join_matches)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(5, 24, 0.4)])
def test_join_matches_broadcast_on_edited_truncated_and_edge_case_texts(
    spark, matching
):
    rng, rows = Random(3), list(EDGE_CASE_ROWS)
    for i in range(120):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 1)
        rows.append(
            (100 + i, generate_prose(i, 20) * rng.randint(0, 1) + " ".join(words))
        )
    cross_segment_text = " ".join(
        LONG_TEXT[SEGMENT_CHARS - 150 : SEGMENT_CHARS + 150].split()[1:-1]
    )
    items = [
        *BENCHMARK_ITEMS,
        (10, None),
        (11, "?!"),
        (12, "Edited"),
        (13, generate_prose(5, 30)),
        (None, cross_segment_text),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, "item_id")
    assert _assert_join_matches_broadcast(docs_df, benchmark_df, matching) > 90


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS[:3], [(1, "?!")])],
    ids=["no texts", "no words"],
)
def test_join_returns_no_matches_for_inputs_without_words(spark, rows, items):
    assert (
        find_benchmark_matches(
            documents(spark, rows), documents(spark, items, "item_id"), batch_bytes=1
        ).collect()
        == []
    )


def test_join_prunes_candidate_documents(spark, medium_tables, monkeypatch):
    captured = []
    original_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: captured.append(original_candidates(*args)) or captured[-1],
    )
    docs_df, benchmark_df = (
        queries.read_corpus_table(spark, medium_tables.folder, name)
        for name in ("documents", "benchmark")
    )
    num_matches = _assert_join_matches_broadcast(docs_df, benchmark_df)
    assert len(captured) == 1 and 0 < num_matches <= captured[0].rows <= 2 * num_matches


def test_handles_edge_case_rows(spark):
    cross_segment_text = " ".join(
        LONG_TEXT[SEGMENT_CHARS - 150 : SEGMENT_CHARS + 150].split()[1:-1]
    )
    items = [
        (1, None),
        (2, "?!"),
        (4, generate_prose(5, 30)),
        (3, generate_prose(5, 30)),
        (None, cross_segment_text),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = documents(spark, items, "item_id")
    expected_matches = {generate_prose(5, 80): 3, LONG_TEXT: None}
    report_df = contamination_report(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert to_sorted_tuples(report_df.collect()) == to_sorted_tuples(
        (
            doc_id,
            text in expected_matches,
            int(text in expected_matches),
            expected_matches.get(text),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_filtered_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == to_sorted_tuples(
        row for row in EDGE_CASE_ROWS if row[1] not in expected_matches
    )
    assert collect_filtered_rows(
        drop_contaminated(docs_df, documents(spark, [], "item_id"))
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert contamination_report(documents(spark, []), benchmark_df).collect() == []
