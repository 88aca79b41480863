import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ownerline.llm import queries
from ownerline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ownerline.llm.pigeonring import Ring, find_hamming_edges
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    generate_prose,
    to_sorted_tuples,
)

_UINT64_MASK = 2**64 - 1


def _simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def _brute_force_components(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return _connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) & _UINT64_MASK).bit_count() <= max_distance
        ),
    )


def _expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, _simhash(text)) for doc_id, text in rows]
    components = _brute_force_components([value for _, value in fingerprints], 4)
    sizes = Counter(components[value] for _, value in fingerprints)
    rows_with_ids = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in rows_with_ids}
    return to_sorted_tuples(
        (
            doc_id,
            f"{value:016x}",
            min_doc_ids.get(components[value]),
            sizes[components[value]],
        )
        for doc_id, value in fingerprints
    )


def test_query_matches_brute_force(spark, medium_tables, corpus_rows):
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, medium_tables.folder).collect()
    ) == _expected_dedup_rows(corpus_rows)


@given(
    st.integers(0, 7), st.integers(1, 4), st.permutations(range(64)), st.integers(0, 7)
)
def test_pigeonring_filter_has_no_false_negatives(
    distance, keyed_links, bits, num_flips
):
    ring = Ring(distance)
    xor_diff = sum(1 << bit for bit in bits[: min(num_flips, distance)])
    starts = [
        start
        for start, mask in ring.key_masks(min(keyed_links, ring.size))
        if not xor_diff & mask
    ]
    assert len(
        ring.within_budgets(
            np.array([xor_diff] * len(starts), np.uint64), np.array(starts)
        )
    )


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).keyed_links(10**power) for power in (0, 6, 8, 10, 11)] == [
        2,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("distance", "keyed_links", "slice_rows"), [(4, 2, 16), (4, 3, 1000), (2, 1, 5)]
)
def test_hamming_edge_components_match_brute_force(
    spark, settings, distance, keyed_links, slice_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    # Build a dense cluster around one fingerprint, and a chain with steps at or just above the distance threshold.
    fingerprints = [flip_random_bits(0, rng.randint(1, 6)) for _ in range(400)] + [
        _UINT64_MASK
    ]
    for step in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], distance + (step % 10 == 0))
        )
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(
        fingerprints_df, Ring(distance), keyed_links, slice_rows
    ).collect()
    assert _connected_components(fingerprints, edges) == _brute_force_components(
        fingerprints, distance
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} and more"),
        (21, "ONE"),
        (22, "a b c"),
        (23, "a b c d"),
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_sorted_tuples(
        (row[0], f"{row[1] & _UINT64_MASK:016x}", *row[2:]) for row in actual
    ) == _expected_dedup_rows(rows)
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_dedup_keeps_one_full_row_per_component(spark):
    rows = [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} and more")]
    dropped = {
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (None, generate_prose(5, 80)),
        (2**62, LONG_TEXT),
    }
    assert collect_filtered_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(set(rows) - dropped)
