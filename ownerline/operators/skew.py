"""Joins and running totals that stay parallel under data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

TILE_ROWS = 1000
# A key only fans out enough to need tiling if it has at least this many rows on both sides.
_MIN_FANOUT_ROWS = 8


def splittable_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and no later step
    relies on that partitioning, which rules out the usual join with an aggregate on the same keys. A null-safe
    join hashes its keys differently and so gets its own shuffle. A side that is small at runtime is still broadcast.
    """
    right_key_aliases = {name: f"{name} (right)" for name in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{name}` <=> `{alias}`" for name, alias in right_key_aliases.items()
        )
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the table's next join is not a broadcast join.

    Spark estimates a side from its file size, which is misleading for long texts that compress twentyfold and for
    rows multiplied by a generator such as ``explode``.
    """
    return table.hint("merge")


def of_unknown_size(table: DataFrame) -> DataFrame:
    """Hide the table's size estimate from the optimizer, for data that is far larger than its source.

    Unlike ``prevent_broadcast``, this applies to every downstream join, and a side that is small at runtime is still
    broadcast. It works because Spark assumes that an RDD is large, and a union with an empty one adds no tasks.
    """
    spark = table.sparkSession
    return table.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), table.schema)
    )


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_rows: int = TILE_ROWS,
    fewest: int = 1,
) -> MaterializedTable:
    """Find keys with more than ``tile_rows`` rows on either side and at least ``fewest`` on both.

    The row counts are returned as ``left_rows`` and ``right_rows``.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )
    return MaterializedTable(
        key_counts.where(
            f"least(left_rows, right_rows) >= {fewest} AND greatest(left_rows, right_rows) > {tile_rows}"
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_rows: int = TILE_ROWS,
    skewed_keys: MaterializedTable | None = None,
) -> DataFrame:
    """Perform a salted inner equi-join for keys that repeat on both sides.

    Such a join can turn a small input into many rows, which AQE cannot predict. Each side of a skewed key is salted
    into buckets of about ``tile_rows`` rows, and every pair of buckets (a tile) becomes a separate join key.
    If ``skewed_keys`` is not provided, both sides are scanned an extra time to find them.
    """
    skewed_keys, num_partitions = skewed_keys or find_skewed_keys(
        left, right, keys, tile_rows
    ), get_task_count(left.sparkSession)
    if not skewed_keys.rows:
        return left.repartition(num_partitions, *keys).join(
            prevent_broadcast(right), keys
        )
    salted_keys = [*keys, "left_slice", "right_slice"]

    def bucket_count_sql(side: str) -> str:
        return f"coalesce(int(ceil({side}_rows / {tile_rows})), 1)"

    def add_salt(table: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [f"`{name}`" for name in table.columns]
        salted = splittable_join(table, skewed_keys.frame, keys, "left").selectExpr(
            *columns,
            f"pmod(hash({', '.join(columns)}), {bucket_count_sql(side)}) AS {side}_slice",
            f"explode(sequence(0, {bucket_count_sql(other_side)} - 1)) AS {other_side}_slice",
        )
        return prevent_broadcast(salted.repartition(num_partitions, *salted_keys))

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop("left_slice", "right_slice")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform an inner ``splittable_join``, or a tiled join if key counts show that some are frequent on both sides."""
    skewed_keys = find_skewed_keys(left, right, keys, tile_rows, _MIN_FANOUT_ROWS)
    if not skewed_keys.rows:
        return splittable_join(left, right, keys)
    # Wrap the keys in a struct to keep the join null-safe: structs compare equal even when their fields are null.
    left, right, skewed_keys = (
        df.withColumn("whole_key", struct(*keys))
        for df in (left, right, skewed_keys.frame)
    )
    joined = tiled_join(
        left,
        right.drop(*keys),
        ["whole_key"],
        tile_rows,
        MaterializedTable(skewed_keys.drop(*keys)),
    )
    return joined.drop("whole_key")


def with_running_totals(
    table: DataFrame,
    order_by: list[str],
    totals: dict[str, str],
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Add the running sum of each SQL expression in ``totals``; summing ``1`` gives row numbers.

    A window over the whole table, or a whole ``within`` group, would run in a single task. Instead the rows are
    range-partitioned, each partition is summed independently, and only the partition totals are combined in one
    task. ``order_by`` must be unique within a group.
    """
    # Range bounds are resampled on every evaluation, so materialize the partition assignment before using it twice.
    # Adjacent rows tend to be similar, so sorted data compresses better on disk and in the following shuffle.
    sorted_rows = table.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    partitioned = materialize(sorted_rows.withColumn("range_no", spark_partition_id()))
    partition_keys = [*within, "range_no"]
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()]
    )
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_totals.withColumns(
        {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in totals}
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(F.expr(expr)).over(running_window)
        for name, expr in totals.items()
    }
    return (
        splittable_join(partitioned, offsets, partition_keys)
        .withColumns(running_totals)
        .select(*table.columns, *totals)
    )
