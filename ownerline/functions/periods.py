"""Column expressions that format, parse and expand ownership periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    sequence,
    when,
)

from ownerline.settings import StudyConfig

_PERIOD = r"\A *([0-9]{4}|0) *[-–] *([0-9]{4}|0)(\+?) *\z"


def format_period(start: Column, end: Column) -> Column:
    """Format a period as ``1999 - 2005``, with 0 for an unknown bound, or as an empty string if both are unknown."""
    label = concat_ws(" - ", coalesce(start, lit(0)), coalesce(end, lit(0)))
    return when(label == "0 - 0", "").otherwise(label)


def parse_period(text: Column) -> dict[str, Column]:
    """Parse the bounds of a period such as ``2000-2015+``. All three columns are null if the format does not match."""
    start, end = (
        nullif(regexp_extract(text, _PERIOD, group).try_cast("int"), lit(0))
        for group in (1, 2)
    )
    return {
        "start_year": start,
        "end_year": end,
        "open_ended": when(text.rlike(_PERIOD), text.contains("+")),
    }


def study_years(study: StudyConfig) -> Column:
    """Return an array of all years in the study."""
    return sequence(lit(study.first_year), lit(study.last_year))


def years_within(start: Column, end: Column, study: StudyConfig) -> Column:
    """Return the study years from ``start`` to ``end`` inclusive. A null bound is open; a reversed range is empty."""
    first = greatest(start, lit(study.first_year))
    last = least(end, lit(study.last_year))
    return when(first <= last, sequence(first.cast("int"), last.cast("int"))).otherwise(
        array()
    )
