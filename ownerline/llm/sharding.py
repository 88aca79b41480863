"""Deterministic shuffling and sharding in pure Spark SQL.

Rows are numbered in key order, and a seeded permutation maps each row number to a position. The permutation is a
Feistel network on a nearly square grid just large enough for the rows (Black and Rogaway, 2002), with cycle walking
for out-of-range values. Shard and slot are the remainder and quotient of the position divided by the shard count,
so the row count and the seed are enough to map a row to its slot, or a slot back to its row.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ownerline.llm.rows import with_partition_offsets
from ownerline.sources.scratch import MaterializedTable

_ROUNDS = 8
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_BITS = 33


def _feistel(
    index: Column, height: int, width: int, seed: int, inverse: bool
) -> Column:
    """Permute grid cells. Rounds alternately shift the row by a hash of the column, and vice versa."""

    def shift_coord(
        coord: Column, other_coord: Column, round_index: Column, size: int
    ) -> Column:
        shift = pmod(xxhash64(lit(seed).cast("bigint"), round_index, other_coord), size)
        return pmod(coord - shift if inverse else coord + shift, size)

    def apply_round(cell: Column, round_index: Column) -> Column:
        row_shifted = array(shift_coord(cell[0], cell[1], round_index, height), cell[1])
        return when(round_index % 2 == 0, row_shifted).otherwise(
            array(cell[0], shift_coord(cell[1], cell[0], round_index, width))
        )

    rounds = lit(sorted(range(_ROUNDS), reverse=inverse))
    start_cell = array(call_function("div", index, lit(width)), index % width)
    return aggregate(
        rounds,
        start_cell.cast("array<bigint>"),
        apply_round,
        lambda cell: cell[0] * width + cell[1],
    )


def permute_index(
    index: Column, count: int, seed: int = 0, inverse: bool = False
) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``count`` - 1, or its inverse if ``inverse`` is set.

    Cycle walking visits each out-of-range cell at most once, which bounds it. Fewer than sqrt(count) rows need it.
    """
    width = isqrt(max(count - 1, 0)) + 1
    height = max(-(-count // width), 1)

    def advance(cell: Column, _: Column) -> Column:
        return when(cell < count, cell).otherwise(
            _feistel(cell, height, width, seed, inverse)
        )

    def cycle_walk(cell: Column) -> Column:
        steps = array_repeat(cell, height * width - count)
        return when(cell < count, cell).otherwise(aggregate(steps, cell, advance))

    return transform(
        array(_feistel(index.cast("bigint"), height, width, seed, inverse)), cycle_walk
    )[0]


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (zero-based, ordered by ``key``), ``shard`` and ``slot``, replacing columns of those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on the rows and the
    seed, not on the input partitioning. The rows are shuffled once, so pass only the columns you need.

    Null keys sort last, and ties are broken by a hash of the row. Duplicate rows each get their own slot.
    Null, empty or long values in other columns need no special handling. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Identical rows are interchangeable; the input partition ID only spreads them across ranges to limit skew.
    packed = df.select(
        col(key).alias("key"),
        struct("*").alias("whole"),
        spark_partition_id().alias("origin"),
    )
    hashed = packed.withColumn("content", xxhash64(to_json("whole")))
    sort_keys = [asc_nulls_last("key"), "content", "origin"]
    ordered = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = MaterializedTable(
        ordered.select("whole", monotonically_increasing_id().alias("place"))
    )

    with_offsets = with_partition_offsets(
        indexed.frame.withColumn("part_no", shiftright("place", _ROW_BITS)), lit(1)
    )
    numbered = with_offsets.selectExpr(
        "whole", f"part_offset + place % {1 << _ROW_BITS} AS row_number"
    )
    shuffled = numbered.withColumn(
        "position", permute_index(col("row_number"), indexed.rows, seed)
    )
    new_cols = {
        "row_number": "row_number",
        "shard": f"int(position % {num_shards})",
        "slot": f"position div {num_shards}",
    }
    input_cols = [
        col("whole")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    ]
    return shuffled.select(
        *input_cols, *[F.expr(expr).alias(name) for name, expr in new_cols.items()]
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> None:
    """Write ``assign_shards`` output to a new directory partitioned by shard. File names sort in slot order.

    Multiple tasks can write one shard, so the shard count does not limit parallelism. Empty input writes no partitions.
    """
    partitioned = assign_shards(df, num_shards, seed, key).repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
