"""Data quality checks for the completeness, consistency and reliability of a published panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, explode, expr, lit, xxhash64

from ownerline.functions.cells import violated_rules, non_empty
from ownerline.functions.periods import parse_period, study_years
from ownerline.operators.skew import with_running_totals, splittable_join
from ownerline.schemas import COMPANY_YEAR_KEY
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import materialize

COMPARED_FIELDS = (
    "establishment_year",
    "company_name",
    "parent_company_name_orbis",
    "parent_company_country",
    "jv",
    "guo",
    "guo_country",
)

_CONSISTENCY_RULES = {
    "bad_jv": "has_bad_jv",
    "jv_without_partners": "says_joint AND lowest_parent <=> highest_parent",
    "partners_without_jv": "says_sole AND lowest_parent <> highest_parent",
    "parent_without_guo": "lowest_parent IS NOT NULL AND has_guo IS NOT TRUE",
    "guo_without_parent": "has_guo AND lowest_parent IS NULL",
    "owns_itself": "owns_itself",
    "no_sources": "lowest_parent IS NOT NULL AND has_sources IS NOT TRUE",
    "establishment_changed": "latest_founding > founding",
}


def compute_panel_coverage(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Report covered study years, missing years and out-of-range rows per model and company."""
    in_range = f"year BETWEEN {study.first_year} AND {study.last_year}"
    coverage = panel.groupBy("model", "bvd_id").agg(
        expr("count(*) AS row_count"),
        expr(f"collect_set(if({in_range}, year, NULL)) AS years"),
        expr(
            f"size(collect_set(if({in_range} AND parent_company_name_orbis <> '', year, NULL))) AS owned_years"
        ),
        expr(f"count_if(NOT {in_range}) AS outside_rows"),
        expr("count_if(year IS NULL) AS null_year_rows"),
    )
    return coverage.withColumn(
        "missing_years", array_except(study_years(study), "years")
    ).selectExpr(
        "model",
        "bvd_id",
        "row_count",
        "size(years) AS years_present",
        "missing_years",
        "owned_years",
        "outside_rows",
        "null_year_rows",
        "size(missing_years) + outside_rows + null_year_rows = 0 AS is_complete",
    )


def check_panel_consistency(panel: DataFrame) -> DataFrame:
    """Return one row per company-year and violated consistency rule."""
    # Comparing the min and max parent names detects multiple parents without collecting them into a set.
    company_years = panel.groupBy(*COMPANY_YEAR_KEY).agg(
        expr("min(nullif(parent_company_name_orbis, '')) AS lowest_parent"),
        expr("max(nullif(parent_company_name_orbis, '')) AS highest_parent"),
        expr("any(jv NOT IN (0, 1)) AS has_bad_jv"),
        expr("any(jv = 1) AS says_joint"),
        expr("any(jv = 0) AS says_sole"),
        expr("any(guo <> '') AS has_guo"),
        expr("any(sources <> '') AS has_sources"),
        expr("any(nullif(bvd_id, '') IN (parent_bvd_id, guo_bvd_id)) AS owns_itself"),
        expr("min(establishment_year) AS earliest_founding"),
        expr("max(establishment_year) AS latest_founding"),
    )
    company_years = company_years.selectExpr(
        "*", "min(earliest_founding) OVER (PARTITION BY model, bvd_id) AS founding"
    )
    violations = violated_rules(
        {rule: expr(condition) for rule, condition in _CONSISTENCY_RULES.items()}
    )
    return company_years.where("year IS NOT NULL").select(
        *COMPANY_YEAR_KEY, explode(violations).alias("rule")
    )


def parse_ownership_years(panel: DataFrame) -> DataFrame:
    """Parse each ownership period into start and end years, and flag whether it covers the row's year."""
    periods = panel.selectExpr(
        "row_no", "year", "parent_company_ownership_years AS period"
    ).where(non_empty("period"))
    status_expr = "CASE WHEN open_ended IS NULL THEN 'unparsed' WHEN start_year > end_year THEN 'reversed' ELSE 'ok' END"
    out_of_range = "year < start_year OR (NOT open_ended AND year > end_year)"
    return periods.withColumns(parse_period(col("period"))).selectExpr(
        *periods.columns,
        f"{status_expr} AS status",
        "start_year",
        "end_year",
        "open_ended",
        f"if({status_expr} = 'ok' AND year IS NOT NULL, ({out_of_range}) IS NOT TRUE, NULL) AS covers_year",
    )


def get_controller_names(control_links: DataFrame) -> DataFrame:
    """Return the registry's distinct controller names per company and year."""
    valid_links = control_links.where(non_empty("orbis_controlling_name")).dropna(
        subset=["bvd_id_number", "year_of_control"]
    )
    columns = [
        "bvd_id_number AS bvd_id",
        "year_of_control AS year",
        "orbis_controlling_name AS name",
    ]
    return valid_links.selectExpr(*columns).distinct()


def compute_registry_agreement(panel: DataFrame, control_links: DataFrame) -> DataFrame:
    """Compute agreement metrics between panel parents and registry controllers per model and year."""
    registry = get_controller_names(control_links)
    panel_parents = panel.selectExpr(
        *COMPANY_YEAR_KEY, "nullif(parent_company_name_orbis, '') AS name"
    ).distinct()
    flagged = panel_parents.join(
        registry.selectExpr("*", "true AS is_shared"), registry.columns, "left"
    )
    panel_counts = flagged.groupBy(*COMPANY_YEAR_KEY).agg(
        expr("count(name) AS own"), expr("count(is_shared) AS shared")
    )
    registry_counts = registry.groupBy("bvd_id", "year").agg(
        expr("count(*) AS registered")
    )
    totals = (
        panel_counts.join(registry_counts, ["bvd_id", "year"])
        .groupBy("model", "year")
        .agg(
            expr("count(*) AS companies"),
            expr("count_if(own = shared AND registered = shared) AS equal_sets"),
            expr("count_if(shared = 0) AS disjoint_sets"),
            expr("sum(own) AS panel_names"),
            expr("sum(registered) AS registry_names"),
            expr("sum(shared) AS shared_names"),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(shared_names, panel_names) AS name_precision",
        "shared_names / registry_names AS name_recall",
    )


def model_agreement(
    panel: DataFrame, fields: tuple[str, ...] = COMPARED_FIELDS
) -> DataFrame:
    """Compute, per field, how often each pair of models reports the same set of values for a company-year.

    To avoid collecting values, each value is represented by the set of models that report it. Two models agree if no
    value is reported by only one of them. Company-years with the same pattern are aggregated before pairing models.
    """
    stack_args = ", ".join(
        f"'{field}', nullif(string({field}), '')" for field in fields
    )
    multi_model_companies = (
        panel.select("bvd_id", "model")
        .distinct()
        .groupBy("bvd_id")
        .count()
        .where("count > 1")
    )
    comparable_rows = splittable_join(
        panel.where("year IS NOT NULL"), multi_model_companies, ["bvd_id"], "left_semi"
    )
    unpivoted = comparable_rows.selectExpr(
        *COMPANY_YEAR_KEY, f"stack({len(fields)}, {stack_args}) AS (field, value)"
    ).distinct()
    models_by_value = unpivoted.groupBy("bvd_id", "year", "field", "value").agg(
        expr("sort_array(collect_list(model)) AS camp")
    )
    patterns = models_by_value.groupBy("bvd_id", "year", "field").agg(
        expr("sort_array(array_distinct(flatten(collect_set(camp)))) AS models"),
        expr("sort_array(collect_set(if(value IS NULL, NULL, camp))) AS camps"),
    )
    model_pairs = (
        patterns.groupBy("field", "models", "camps")
        .agg(expr("count(*) AS company_years"))
        .selectExpr("*", "explode(models) AS model_a")
        .selectExpr("*", "explode(filter(models, model -> model > model_a)) AS model_b")
    )
    outcome_expr = """
        CASE size(array_intersect(array(model_a, model_b), flatten(camps)))
            WHEN 0 THEN 'both_empty'
            WHEN 1 THEN 'one_empty'
            ELSE if(forall(camps, camp -> array_contains(camp, model_a) = array_contains(camp, model_b)),
                    'agreed', 'differed')
        END
    """
    totals = (
        model_pairs.withColumn("outcome", expr(outcome_expr))
        .groupBy("model_a", "model_b", "field")
        .agg(
            expr("sum(company_years) AS compared"),
            *[
                expr(f"sum(if(outcome = '{name}', company_years, 0)) AS {name}")
                for name in ("both_empty", "one_empty", "agreed", "differed")
            ],
        )
    )
    return totals.selectExpr("*", "try_divide(agreed, agreed + differed) AS agreement")


def review_sample(panel: DataFrame, seed: int = 0, one_in_n: int = 20) -> DataFrame:
    """Sample exactly one in ``one_in_n`` company panels (rounded up), stratified by model and ownership type.

    Panels are ordered by a seeded hash of their key, so the sample is uniform and independent of row order.
    """
    stratum_expr = (
        "CASE WHEN any(jv = 1) THEN 'joint_venture' WHEN any(parent_company_name_orbis <> '') THEN 'subsidiary' "
        "ELSE 'independent' END AS stratum"
    )
    sampling_units = materialize(
        panel.groupBy("model", "bvd_id").agg(
            expr(stratum_expr), expr("count(*) AS panel_rows")
        )
    )
    hashed = sampling_units.withColumn("lot", xxhash64(lit(seed), "model", "bvd_id"))
    ranked = with_running_totals(
        hashed, ["lot", "bvd_id"], {"draw_no": "1"}, within=("model", "stratum")
    )
    stratum_sizes = sampling_units.groupBy("model", "stratum").agg(
        expr("count(*) AS stratum_size"), expr(f"ceil(count(*) / {one_in_n}) AS drawn")
    )
    return (
        splittable_join(ranked, stratum_sizes, ["model", "stratum"])
        .where("draw_no <= drawn")
        .selectExpr(
            "model",
            "bvd_id",
            "stratum",
            "stratum_size",
            "stratum_size / drawn AS weight",
            "panel_rows",
        )
    )
