import hashlib
import re
from collections import defaultdict

import pytest

from ownerline.llm import queries
from ownerline.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from ownerline.llm.rows import row_key, prefilter_by_keys
from ownerline.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    generate_prose,
    to_sorted_tuples,
)
from tests.support import assert_same_rows


def _normalise_whitespace(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def _expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[_normalise_whitespace(text)].append(doc_id)
    return to_sorted_tuples(
        (doc_id, ids[0], len(ids), pos == 0, hashlib.sha256(body).hexdigest())
        for body, ids in groups.items()
        for pos, doc_id in enumerate(ids)
    )


def test_query_matches_reference_sql(spark, medium_tables):
    expected = medium_tables.sql(queries.EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(
        queries.exact_duplicate_groups(spark, medium_tables.folder), expected
    )


@pytest.mark.parametrize("chunk_bytes", [3, 1000])
def test_combined_chunk_hashes_equal_full_text_polynomial_hash(spark, chunk_bytes):
    rows = [
        (1, generate_prose(1, 30)),
        (1, generate_prose(1, 30)),
        (2, "é  \n b"),
        (3, None),
    ]
    actual = (
        compute_fingerprints(documents(spark, rows), chunk_bytes)
        .select("row_key.doc_id", "fingerprint")
        .collect()
    )

    def hash_full_text(body: bytes) -> list[int]:
        hashes = [
            sum(byte * base**pos for pos, byte in enumerate(body)) % prime
            for base, prime in POLYNOMIALS
        ]
        return [len(body), *hashes]

    assert dict(actual) == {
        doc_id: hash_full_text(_normalise_whitespace(text)) for doc_id, text in rows
    }


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    # With base 1 the fingerprint is the sum of the bytes, so all anagrams collide. The large group spans several buckets.
    rows = [(doc_id, "same start ab") for doc_id in range(10, 200)]
    rows += [(200, "same start ba"), (5, "same  start\nba"), (201, "mase start ab")]
    actual_df = find_exact_duplicates(
        documents(spark, rows), chunk_bytes=4, polynomials=((1, 251),)
    )
    assert to_sorted_tuples(actual_df.collect()) == _expected_dedup_rows(rows)


@pytest.mark.parametrize(
    ("words", "most"), [(64, 230), (1, 2000)], ids=["roomy", "overfull"]
)
def test_prefilter_has_no_false_negatives(spark, words, most):
    rows = [*EDGE_CASE_ROWS, *((doc_id, str(doc_id)) for doc_id in range(100, 2000))]
    target_df = documents(spark, rows[:200])
    keys_df = materialize(target_df.select(row_key(target_df).alias("row_key")))
    filtered_rows = collect_filtered_rows(
        prefilter_by_keys(documents(spark, rows), keys_df, 200, words)
    )
    assert set(rows[:200]) <= set(filtered_rows) and len(filtered_rows) <= most


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.replace(" ", "\t ")),
        (21, LONG_TEXT[:-2] + "!"),
        (22, " one"),
        (23, "One"),
    ]
    assert to_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)).collect()
    ) == _expected_dedup_rows(rows)
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_dedup_keeps_one_full_row_per_text(spark):
    dropped = {(2, ""), (None, None), (None, generate_prose(5, 80))}
    assert collect_filtered_rows(
        drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    ) == to_sorted_tuples(set(EDGE_CASE_ROWS) - dropped)
