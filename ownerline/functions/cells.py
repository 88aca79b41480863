"""Column helpers for missing values, integers, countries and timestamps."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_set,
    expr,
    sort_array,
    transform,
    when,
)

NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'{}'".format(re.sub(r"[\\'{]", r"\\\g<0>", text))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def non_empty(*col_names: str) -> Column:
    """Return a predicate matching rows where all the given columns are non-null and non-empty."""
    return expr(" AND ".join(f"`{col_name}` <> ''" for col_name in col_names))


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return expr(f"nullif(`{col_name}`, '')")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return expr(f"nanvl(`{col_name}`, NULL)")


def parse_integer(text: Column) -> Column:
    """Parse text like ``1996`` or ``1996.0`` as an int; return null if fractional, non-numeric or out of range."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return when(number % 1 == 0, number.try_cast("int"))


def is_country(col_name: str, country: str) -> Column:
    """Check whether a value equals ``country``, ignoring ASCII case and surrounding spaces; return null if empty."""
    return empty_to_null(col_name).rlike(rf"(?i)\A *{re.escape(country)} *\z")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two ``timestamp_ntz`` values, independent of the session time zone."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def collect_sorted_distinct(col_name: str) -> Column:
    """Aggregate a column's distinct non-empty values into an array sorted by code point."""
    return sort_array(collect_set(empty_to_null(col_name)))


def violated_rules(rules: dict[str, Column]) -> Column:
    """Return the names of the rules whose violation condition is true. Null conditions count as false."""
    return array_compact(
        array(*[when(is_violated, rule) for rule, is_violated in rules.items()])
    )
