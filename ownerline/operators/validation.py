"""Data quality checks for raw registry rows that would be dropped, duplicated or misassigned in the master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ownerline.functions.cells import violated_rules
from ownerline.operators.frames import blank_to_null, conform_to_schema, require_columns
from ownerline.operators.master import CONTROL_COLUMNS, FIRM_COLUMNS
from ownerline.operators.skew import prevent_broadcast, splittable_join
from ownerline.schemas import CONTROL_LINKS_SCHEMA, FIRM_YEARS_SCHEMA
from ownerline.settings import DEFAULT_STUDY, StudyConfig


def _flag_first_occurrence(
    table: DataFrame, source_rows: DataFrame, key_columns: list[str], flag_column: str
) -> DataFrame:
    """Add a flag that is true for the first row per ``key_columns`` in ``source_rows``, and null for duplicates.

    The flags are joined back on the unique row number, so heavily duplicated rows cause no skew. Broadcasting is
    disabled because there are nearly as many flags as rows, however small Spark estimates their two columns to be.
    """
    first_occurrences = (
        source_rows.groupBy(*key_columns)
        .agg(expr("min(row_no) AS row_no"))
        .selectExpr("row_no", f"true AS {flag_column}")
    )
    return table.join(prevent_broadcast(first_occurrences), "row_no", "left")


def _flag_violations(
    table: DataFrame,
    source_rows: DataFrame,
    year_column: str,
    name_column: str,
    rules: dict[str, Column],
    study: StudyConfig,
):
    common_rules = {
        "missing_id": col("bvd_id_number").isNull(),
        "missing_year": col(year_column).isNull(),
        "year_out_of_range": ~col(year_column).between(
            study.first_year, study.last_year
        ),
        "missing_name": col(name_column).isNull(),
        "duplicate_row": col("is_original").isNull(),
    }
    flagged = _flag_first_occurrence(
        table,
        source_rows,
        [column for column in source_rows.columns if column != "row_no"],
        "is_original",
    )
    return flagged.select(
        *source_rows.columns, violated_rules(common_rules | rules).alias("rules")
    ).where("size(rules) > 0")


def flag_firm_years(
    firm_years: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return the full registry rows that fail validation, with the violated ``rules``."""
    require_columns(firm_years, FIRM_COLUMNS, "firm_years")
    source_rows = blank_to_null(conform_to_schema(firm_years, FIRM_YEARS_SCHEMA))
    flagged = _flag_first_occurrence(
        source_rows, source_rows, ["bvd_id_number", "year"], "is_first_of_key"
    )
    rules = {
        "repeated_key": expr(
            "is_first_of_key IS NULL AND bvd_id_number IS NOT NULL AND year IS NOT NULL"
        )
    }
    return _flag_violations(flagged, source_rows, "year", "companyname", rules, study)


def flag_control_links(
    control_links: DataFrame, firm_years: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return the full control link rows that fail validation, with the violated ``rules``."""
    require_columns(control_links, CONTROL_COLUMNS, "control_links")
    source_rows = blank_to_null(conform_to_schema(control_links, CONTROL_LINKS_SCHEMA))
    firm_year_keys = firm_years.selectExpr(
        "bvd_id_number", "int(year) AS year_of_control", "true AS has_firm"
    ).distinct()
    joined = splittable_join(
        source_rows,
        prevent_broadcast(firm_year_keys),
        ["bvd_id_number", "year_of_control"],
        "left",
    )
    rules = {
        "no_firm_year": expr(
            "has_firm IS NULL AND bvd_id_number IS NOT NULL AND year_of_control IS NOT NULL"
        ),
        "reversed_period": expr("start_year > end_year AND NOT isnan(start_year)"),
        "self_control": expr("controlling_bvd_id = bvd_id_number"),
    }
    return _flag_violations(
        joined, source_rows, "year_of_control", "orbis_controlling_name", rules, study
    )
