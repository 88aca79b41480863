import math
import zlib
from collections import Counter
from functools import reduce

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ownerline.llm import queries
from ownerline.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    to_sorted_tuples,
)
from tests.support import get_final_plan, collect_tuples


def test_permute_index_is_invertible_permutation(spark):
    def build_round_trip_df(count: int) -> DataFrame:
        permuted_df = spark.range(count).withColumn(
            "to", permute_index(col("id"), count, seed=7)
        )
        return permuted_df.select(
            lit(count),
            "id",
            "to",
            permute_index(col("to"), count, seed=7, inverse=True),
        )

    counts = (1, 2, 5, 16, 991, 1025)
    rows = reduce(DataFrame.union, map(build_round_trip_df, counts)).collect()
    assert sorted((count, pos) for count, _, pos, _ in rows) == [
        (count, i) for count in counts for i in range(count)
    ]
    assert all(original == restored for _, original, _, restored in rows)


def _shuffled_position(index: int, count: int, seed: int = 0) -> int:
    """Permute an index using eight Feistel rounds with Spark's chained XXH64, cycle-walking until it is in range."""
    moduli = [-(-count // (math.isqrt(count - 1) + 1)), math.isqrt(count - 1) + 1]
    halves = list(divmod(index, moduli[1]))
    for step in range(8):
        digest = 42
        for value, num_bytes in ((seed, 8), (step, 4), (halves[1 - step % 2], 8)):
            digest = xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
        halves[step % 2] = (halves[step % 2] + digest - (digest >> 63 << 64)) % moduli[
            step % 2
        ]
    index = halves[0] * moduli[1] + halves[1]
    return index if index < count else _shuffled_position(index, count, seed)


def test_shards_and_slots_match_python_reference(
    spark, medium_tables, corpus_rows, tmp_path
):
    ids = sorted(doc_id for doc_id, _ in corpus_rows)
    expected = [
        (doc_id, *divmod(_shuffled_position(index, len(ids)), 24))
        for index, doc_id in enumerate(ids)
    ]
    assert (
        collect_tuples(
            queries.document_shards(spark, medium_tables.folder),
            "doc_id",
            "slot",
            "shard",
        )
        == expected
    )
    write_shards(documents(spark, []), f"{tmp_path}/none", 3)
    assert [file.name for file in tmp_path.glob("none/[!.]*")] == ["_SUCCESS"]


def test_query_assigns_balanced_shards_without_python_udfs(
    spark, medium_tables, corpus_rows
):
    sharded_df = queries.document_shards(spark, medium_tables.folder)
    assert not any(
        node in get_final_plan(sharded_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert collect_tuples(sharded_df, "doc_id", "size", "text_crc32", "row_number") == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), row_number)
        for row_number, (doc_id, text) in enumerate(sorted(corpus_rows))
    ]
    assert collect_tuples(sharded_df, "slot", "shard") == [
        divmod(position, 24) for position in range(len(corpus_rows))
    ]
    # Each quarter of the input is spread over all quarters of the output.
    quarters = Counter(
        (row.row_number // 250, (row.slot * 24 + row.shard) // 250)
        for row in sharded_df.collect()
    )
    assert len(quarters) == 16 and all(35 < count < 90 for count in quarters.values())


def test_assignment_depends_on_seed_but_not_partitioning(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr(
        "if(id < 100, NULL, id % 150) AS doc_id", "id % 7 AS other"
    )
    baseline = collect_tuples(assign_shards(df, 5))
    assert sorted(row[2] for row in baseline) == list(range(300))
    assert (
        baseline
        == collect_tuples(assign_shards(df.repartition(7), 5))
        != collect_tuples(assign_shards(df, 5, seed=1))
    )


def test_handles_edge_case_rows(spark):
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_ROWS).withColumn("Shard", lit("old")), 4
    )
    assert collect_tuples(sharded_df, "slot", "shard") == [
        divmod(position, 4) for position in range(len(EDGE_CASE_ROWS))
    ]
    assert collect_filtered_rows(
        sharded_df.drop("row_number", "shard", "slot")
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert [doc_id for _, doc_id in collect_tuples(sharded_df, "row_number", "doc_id")][
        -4:
    ] == [2**62, None, None, None]
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_are_in_slot_order(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(spark.range(100).toDF("doc_id"), f"{tmp_path}/shards", 2)
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(50))
