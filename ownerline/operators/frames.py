"""Shared helpers for cleaning and reshaping DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, max_by, min_by, struct

from ownerline.functions.cells import sql_literal, parse_integer
from ownerline.schemas import Schema, published_header


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)


def require_columns(table: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if a required column is missing, ignoring the case of the table's column names."""
    existing_columns = {name.lower() for name in table.columns}
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def conform_to_schema(table: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns, ignoring name case. Missing columns and failed casts become null."""
    existing_columns = {name.lower(): f"`{name}`" for name in table.columns}
    return table.selectExpr(
        *[
            f"try_cast({existing_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        ]
    )


def cast_string_columns(table: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to the schema's types. Integers may be written as ``1996.0``; invalid values become null."""
    return table.withColumns(
        {
            name: (
                parse_integer(col(name))
                if dtype == "int"
                else col(name).try_cast(dtype)
            )
            for name, dtype in schema.items()
            if dtype != "string"
        }
    )


def tokens_to_null(
    table: DataFrame, tokens: Iterable[str], columns: list[str] | None = None
) -> DataFrame:
    """Replace exact matches of ``tokens`` with null in ``columns``, which defaults to all string columns.

    ``DataFrame.replace`` would generate a branch per token and column, too much code for the JVM to optimize.
    """
    token_literals = ", ".join(map(sql_literal, tokens)) or "NULL"
    return table.selectExpr(
        *[
            (
                f"if(`{name}` IN ({token_literals}), NULL, `{name}`) AS `{name}`"
                if dtype == "string" and (columns is None or name in columns)
                else f"`{name}`"
            )
            for name, dtype in table.dtypes
        ]
    )


def blank_to_null(table: DataFrame) -> DataFrame:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return tokens_to_null(table, [""])


def with_published_headers(table: DataFrame) -> DataFrame:
    """Rename columns to the headers used in published files."""
    return table.toDF(*map(published_header, table.columns))


def with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter that references it, which would
    parse the same text repeatedly. A generator acts as an optimization barrier.
    """
    return table.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def best_row(
    table: DataFrame, keys: list[str], order: Column | str, lowest: bool = False
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, or the lowest if ``lowest`` is set.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    values = expr(
        f"struct({', '.join(f'`{name}`' for name in table.columns if name not in keys)})"
    )
    agg_func = min_by if lowest else max_by
    return (
        table.groupBy(*keys)
        .agg(agg_func(values, order).alias("best"))
        .select(*keys, "best.*")
    )
