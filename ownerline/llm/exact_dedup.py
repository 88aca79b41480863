"""Exact deduplication using composable polynomial fingerprints, verified by comparing the texts.

The fingerprint of bytes b is the sum of b[i] * base^i modulo a prime, so H(xy) = H(x) + base^len(x) * H(y). The
chunks of a very large document can therefore be hashed in separate tasks, shifted by their offset, and summed with a
regular aggregation. Fingerprints only identify candidate groups: every member is then compared with the group's first
row, chunk by chunk, and hash collisions are regrouped and verified again.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    first,
    lit,
    regexp_replace,
    when,
)

from ownerline.llm.rows import deduplicate_by_row_key, row_key, prefilter_by_keys
from ownerline.operators.skew import splittable_join
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

CHUNK_BYTES = 1 << 16
# (base, prime) for each polynomial. Primes are below 2^31 so that a chunk's sum fits in 64 bits.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))

Polynomials = tuple[tuple[int, int], ...]

_MAX_CHUNK_BYTES = 1 << 24
# Large groups are salted into buckets (lanes) of about this many rows, with the first row replicated to each.
_LANE_ROWS = 64
_LANES_PER_TASK = 8
# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _normalize_whitespace(text_col: str) -> Column:
    return regexp_replace(coalesce(text_col, lit("")), _WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def _explode_chunks(binary_col: str, chunk_bytes: int) -> Column:
    """Explode a binary column into one row per ``chunk`` with its ``offset``. An empty value yields one empty chunk."""
    offsets_expr = f"sequence(0, greatest(length({binary_col}) - 1, 0), {chunk_bytes})"
    chunk_expr = f"named_struct('offset', at, 'chunk', substring({binary_col}, at + 1, {chunk_bytes}))"
    return expr(f"inline(transform({offsets_expr}, at -> {chunk_expr}))")


def _shifted_hashes(
    chunk: Column, chunk_bytes: int, polynomials: Polynomials
) -> Column:
    """Return a chunk's contribution to each polynomial hash, shifted by its ``offset``, or null for a null chunk."""

    def compute_powers(base: int, prime: int) -> np.ndarray:
        powers = np.ones(1, np.int64)
        while len(powers) < chunk_bytes:
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), prime) % prime]
            )
        return powers

    @arrow_udf("array<bigint>")
    def shifted_hashes(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers = np.array([compute_powers(base, prime) for base, prime in polynomials])

        def hash_chunk(data: bytes, offset: int) -> list[int]:
            sums = (powers[:, : len(data)] @ np.frombuffer(data, np.uint8)).tolist()
            return [
                total * pow(base, offset, prime) % prime
                for total, (base, prime) in zip(sums, polynomials)
            ]

        rows = [
            hash_chunk(data.as_py(), offset) if data.is_valid else None
            for data, offset in zip(chunks, offsets.to_pylist())
        ]
        return pa.array(rows, pa.list_(pa.int64()))

    return shifted_hashes(chunk, "offset")


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return ``copies``, ``text_sha256`` and ``fingerprint`` (length, then each polynomial hash) per ``row_key``.

    Single-chunk texts are hashed without a shuffle; chunks of longer texts are repartitioned across the cluster. The
    result does not depend on ``chunk_bytes``.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    normalized = docs.select(
        row_key(docs).alias("row_key"), _normalize_whitespace("text").alias("body")
    )
    with_metadata = normalized.selectExpr(
        "*", "length(body) AS size", "sha2(body, 256) AS text_sha256"
    )
    chunks = with_metadata.select(
        "row_key", "size", "text_sha256", _explode_chunks("body", chunk_bytes)
    )
    is_single_chunk = col("size") <= chunk_bytes
    hashed = chunks.withColumn(
        "terms",
        _shifted_hashes(when(is_single_chunk, col("chunk")), chunk_bytes, polynomials),
    )
    staged = materialize(
        hashed.withColumn("chunk", when(~is_single_chunk, col("chunk")))
    )

    repartitioned = staged.where(~is_single_chunk).repartition(
        get_task_count(docs.sparkSession), "row_key", "offset"
    )
    terms = staged.where(is_single_chunk).union(
        repartitioned.withColumn(
            "terms", _shifted_hashes(col("chunk"), chunk_bytes, polynomials)
        )
    )
    # Duplicate rows each contribute the same terms, so divide the sums by the number of copies.
    copies_expr = "count_if(offset = 0)"
    sum_exprs = [
        f"(sum(cast(terms[{index}] AS decimal(28))) div {copies_expr}) % {prime}"
        for index, (_, prime) in enumerate(polynomials)
    ]
    return terms.groupBy("row_key", "text_sha256").agg(
        expr(f"{copies_expr} AS copies"),
        expr(f"array(max(size), {', '.join(sum_exprs)}) AS fingerprint"),
    )


def _with_groups(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy("fingerprint").agg(
        expr("min(row_key) AS first_key"),
        expr("count(*) AS members"),
        expr("sum(copies) AS group_size"),
    )
    return splittable_join(fingerprints, groups, ["fingerprint"])


def _find_hash_collisions(
    docs: DataFrame, grouped: MaterializedTable, chunk_bytes: int
) -> DataFrame:
    """Return the ``row_key`` of each member that differs from its group's first row in any chunk."""
    buckets_expr = f"int(least(ceil(members / {_LANE_ROWS}), {_LANES_PER_TASK * get_task_count(docs.sparkSession)})) AS lanes"
    members = grouped.frame.where("members > 1").selectExpr(
        "row_key", "first_key", buckets_expr
    )
    candidates = prefilter_by_keys(docs, members, grouped.measured["compared"])
    texts = candidates.select(row_key(candidates).alias("row_key"), "text").join(
        members, "row_key"
    )
    if grouped.measured["repeated"]:
        texts = texts.dropDuplicates(["row_key"])
    normalized = texts.select(
        "row_key", "first_key", "lanes", _normalize_whitespace("text").alias("body")
    )
    chunks = normalized.select(
        "row_key", "first_key", "lanes", _explode_chunks("body", chunk_bytes)
    )
    salts_expr = "if(row_key = first_key, sequence(0, lanes - 1), array(pmod(hash(row_key), lanes)))"
    window = Window.partitionBy("first_key", "offset", "lane").orderBy("row_key")
    differs = col("chunk") != first("chunk").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    compared = chunks.selectExpr("*", f"explode({salts_expr}) AS lane").withColumn(
        "differs", differs
    )
    return compared.where("differs").select("row_key")


def _verify_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, polynomials: Polynomials
) -> DataFrame:
    unverified = materialize(compute_fingerprints(docs, chunk_bytes, polynomials))
    verified = []
    while True:
        grouped = MaterializedTable(
            _with_groups(unverified),
            compared="count_if(members > 1)",
            repeated="count_if(members > 1 AND copies > 1)",
        )
        collisions = MaterializedTable(
            _find_hash_collisions(docs, grouped, chunk_bytes)
        )
        if not collisions.rows:
            return reduce(DataFrame.unionByName, verified, grouped.frame)
        verified.append(
            _with_groups(unverified.join(collisions.frame, "row_key", "left_anti"))
        )
        unverified = materialize(
            unverified.join(collisions.frame, "row_key", "left_semi")
        )


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Group exact duplicates, returning one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Each group
    keeps the row with the smallest ``doc_id``. ``text_sha256`` identifies the normalized text for later runs and is
    not used to detect duplicates.

    Null texts are treated as empty, and texts of any length are compared in full. A null ``doc_id`` sorts last.
    Repeated rows all count towards ``group_size``, and exactly one row per group is kept. Other columns are ignored,
    and empty input returns no rows.
    """
    exploded = _verify_duplicate_groups(docs, chunk_bytes, polynomials).selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    return exploded.selectExpr(
        "row_key.doc_id AS doc_id",
        "first_key.doc_id AS keep_id",
        "group_size",
        "row_key = first_key AND copy = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    groups = _verify_duplicate_groups(docs, chunk_bytes, POLYNOMIALS)
    return deduplicate_by_row_key(
        docs, groups.selectExpr("row_key", "copies", "row_key = first_key AS kept")
    )
