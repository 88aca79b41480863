"""Predict which companies will change controllers next year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ownerline.functions.cells import non_empty
from ownerline.learning.logistic import feature_array, fit_logistic_regression
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize

LAST_TRAINING_YEAR = 2009

# Features use only the current and earlier years to avoid target leakage.
_FEATURES = [
    "ln(controllers)",
    "controllers > 1",
    "just_changed = 1",
    "just_changed IS NULL",
    "(past_changes + 0.3) / (past_years + 3)",
    "past_changes > 0",
    "ln(1 + least(year - newest_start, 30))",
    "newest_start IS NULL",
    "ln(largest_owner)",
    "smallest_owner = 1",
    "has_backdated_entrant",
    "just_changed = 1 AND NOT has_entrant",
    "is_delisted",
    "is_listed",
    "is_small",
]


def _summarize_company_years(control_links: DataFrame) -> DataFrame:
    """Aggregate controller statistics per company-year and flag year-over-year changes, without collecting arrays."""
    valid_links = control_links.where(
        non_empty("bvd_id_number", "controlling_bvd_id")
    ).where("year_of_control IS NOT NULL")
    links = valid_links.selectExpr(
        "bvd_id_number AS bvd_id",
        "year_of_control AS year",
        "controlling_bvd_id AS owner_id",
        "if(start_year BETWEEN 1 AND year_of_control, start_year, NULL) AS start_year",
    )
    links = links.groupBy("bvd_id", "year", "owner_id").agg(
        expr("max(start_year) AS start_year")
    )
    holding_counts = links.groupBy("owner_id", "year").agg(expr("count(*) AS holdings"))
    stayed_expr = "lag(year) OVER (PARTITION BY bvd_id, owner_id ORDER BY year) + 1L <=> year AS stayed"
    company_years = (
        splittable_join(
            links.selectExpr("*", stayed_expr), holding_counts, ["owner_id", "year"]
        )
        .groupBy("bvd_id", "year")
        .agg(
            expr("int(count(*)) AS controllers"),
            expr("count_if(stayed) AS stayers"),
            expr("any(NOT stayed) AS has_entrant"),
            expr("any(NOT stayed AND start_year < year) AS has_backdated_entrant"),
            expr("max(start_year) AS newest_start"),
            expr("max(holdings) AS largest_owner"),
            expr("min(holdings) AS smallest_owner"),
        )
    )
    window = "OVER (PARTITION BY bvd_id ORDER BY year)"
    changed_expr = (
        f"int(stayers <> controllers OR stayers <> lag(controllers) {window})"
    )
    return company_years.selectExpr(
        "*", f"if(lag(year) {window} + 1L = year, {changed_expr}, NULL) AS just_changed"
    ).selectExpr(
        "*",
        f"lead(just_changed) {window} AS changed",
        f"count(just_changed) {window} AS past_years",
        f"count_if(just_changed = 1) {window} AS past_changes",
    )


def predict_control_change(
    control_links: DataFrame,
    firm_years: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return the predicted ``risk`` of a change and the actual outcome for each company-year after the training period."""
    firm_flags = (
        firm_years.where(non_empty("bvd_id_number"))
        .groupBy(col("bvd_id_number").alias("bvd_id"), "year")
        .agg(
            expr("any(listed_delisted_unlisted = 'Delisted') AS is_delisted"),
            expr("any(listed_delisted_unlisted = 'Listed') AS is_listed"),
            expr("any(size_category LIKE 'Small%') AS is_small"),
        )
    )
    company_years = _summarize_company_years(control_links).join(
        firm_flags, ["bvd_id", "year"], "left"
    )
    features = feature_array(_FEATURES).alias("features")
    examples = materialize(
        company_years.select("bvd_id", "year", "controllers", "changed", features)
    )
    is_training_year = col("year") <= last_training_year
    risk = fit_logistic_regression(
        examples.where(is_training_year & col("changed").isNotNull()),
        "features",
        "changed",
    )
    return examples.where(~is_training_year).withColumn("risk", risk).drop("features")
