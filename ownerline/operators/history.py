"""Registry history: company names, ownership spells and control coverage.

Rows are reduced to one per key and year before windowing, so window partitions are bounded by the number of years.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, product

from ownerline.functions.cells import non_empty
from ownerline.functions.periods import years_within
from ownerline.operators.quality import get_controller_names
from ownerline.operators.skew import splittable_join
from ownerline.settings import DEFAULT_STUDY, StudyConfig


def get_complete_control_rows(control_links: DataFrame) -> DataFrame:
    """Return ``year``, ``bvd_id`` and ``owner_id`` for control rows where all three are populated."""
    complete_rows = control_links.where(
        non_empty("bvd_id_number", "controlling_bvd_id")
    ).where("year_of_control IS NOT NULL")
    return complete_rows.selectExpr(
        "year_of_control AS year",
        "bvd_id_number AS bvd_id",
        "controlling_bvd_id AS owner_id",
    )


def get_yearly_links(control_links: DataFrame) -> DataFrame:
    """Return the distinct company-to-controller links per year, excluding self-loops."""
    return (
        get_complete_control_rows(control_links).where("bvd_id <> owner_id").distinct()
    )


def build_company_name_history(firm_years: DataFrame) -> DataFrame:
    """Build each company's name versions with their first and last observed year, using the latest row per year."""
    named_rows = firm_years.where(non_empty("bvd_id_number", "companyname")).where(
        "year IS NOT NULL"
    )
    yearly_names = named_rows.groupBy(col("bvd_id_number").alias("bvd_id"), "year").agg(
        expr("max_by(companyname, row_no) AS company_name")
    )
    window_clause = "OVER (PARTITION BY bvd_id ORDER BY year)"
    versioned_names = yearly_names.selectExpr(
        "*",
        f"lag(company_name) {window_clause} AS before",
        f"lead(year) {window_clause} IS NULL AS is_last",
    ).selectExpr(
        "*", f"int(count_if(NOT before <=> company_name) {window_clause}) AS version"
    )
    return versioned_names.groupBy("bvd_id", "version", "company_name").agg(
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("min_by(before, year) AS previous_name"),
        expr("any(is_last) AS is_current"),
    )


def fill_control_years(
    control_links: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per company, parent and study year, either observed or implied by a stated control period."""

    def build_bound_sql(column: str) -> str:
        # Clamp bounds to avoid int overflow; it only matters whether they fall before or after the study period.
        clamped = f"int(greatest(least({column}, 1e9), -1e9))"
        return f"if({column} IS NULL OR isnan({column}) OR {column} = 0, year_of_control, {clamped}) AS {column}"

    control_rows = control_links.where(
        non_empty("bvd_id_number", "orbis_controlling_name")
    ).selectExpr(
        "bvd_id_number AS bvd_id",
        "orbis_controlling_name AS parent_name",
        build_bound_sql("start_year"),
        build_bound_sql("end_year"),
        f"if(year_of_control BETWEEN {study.first_year} AND {study.last_year}, year_of_control, NULL) AS year",
        "if(controlling_bvd_id <> '', struct(row_no, controlling_bvd_id), NULL) AS parent",
    )
    observed = control_rows.where("year IS NOT NULL").selectExpr(
        "bvd_id", "parent_name", "year", "parent", "true AS observed"
    )
    # Every yearly row of a spell repeats the same period, so deduplicate before exploding it into years.
    periods = control_rows.where("start_year <= end_year").groupBy(
        "bvd_id", "parent_name", "start_year", "end_year"
    )
    implied = periods.agg(expr("max(parent) AS parent")).select(
        "bvd_id",
        "parent_name",
        explode(years_within(col("start_year"), col("end_year"), study)).alias("year"),
        "parent",
        lit(False).alias("observed"),
    )
    return (
        observed.unionByName(implied)
        .groupBy("bvd_id", "parent_name", "year")
        .agg(
            expr("any(observed) AS observed"),
            expr("max(parent).controlling_bvd_id AS parent_bvd_id"),
        )
    )


def _count_owners(links: DataFrame) -> DataFrame:
    return links.groupBy("bvd_id", "year").agg(expr("count(*) AS owners"))


def build_ownership_spells(links: DataFrame) -> DataFrame:
    """Group the links of each company and owner into spells of consecutive years.

    A spell has ``ended`` if the company has any link in the following year; otherwise it is right-censored.
    """
    window_clause = "OVER (PARTITION BY bvd_id, owner_id ORDER BY year)"
    numbered_links = links.selectExpr(
        "*", f"NOT (lag(year) {window_clause} + 1L <=> year) AS starts"
    ).selectExpr("*", f"int(count_if(starts) {window_clause}) AS spell_no")
    spells = numbered_links.groupBy("bvd_id", "owner_id", "spell_no").agg(
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("int(count(*)) AS duration"),
    )
    observed_next_year = _count_owners(links).selectExpr(
        "bvd_id", "try_subtract(year, 1) AS last_year", "true AS ended"
    )
    return splittable_join(
        spells, observed_next_year, ["bvd_id", "last_year"], "left"
    ).fillna(False, ["ended"])


def estimate_control_survival(links: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of control duration, by whether a spell began as sole or joint control."""
    cohorts = _count_owners(links).selectExpr(
        "bvd_id", "year AS first_year", "if(owners > 1, 'joint', 'sole') AS cohort"
    )
    spells = splittable_join(
        build_ownership_spells(links), cohorts, ["bvd_id", "first_year"]
    )
    durations = spells.groupBy("cohort", "duration").agg(
        expr("count_if(ended) AS endings"), expr("count_if(NOT ended) AS censored")
    )
    at_risk_expr = "sum(endings + censored) OVER (PARTITION BY cohort ORDER BY duration DESC) AS at_risk"
    survival = product(expr("1 - endings / at_risk")).over(
        Window.partitionBy("cohort").orderBy("duration")
    )
    return durations.selectExpr(
        "cohort", "duration", at_risk_expr, "endings", "censored"
    ).withColumn("survival", survival)


def compute_owner_reach(control_links: DataFrame) -> DataFrame:
    """Compute each controller's cumulative distinct company count for every year in which it appears.

    Counting each company only in its first year makes a running sum exact, and is cheaper than keeping a sketch
    for each of the many small owners.
    """
    control_rows = get_complete_control_rows(control_links)
    first_seen = control_rows.groupBy("owner_id", "bvd_id").agg(
        expr("min(year) AS year")
    )
    events = control_rows.selectExpr("owner_id", "year", "false AS is_new").unionByName(
        first_seen.selectExpr("owner_id", "year", "true AS is_new")
    )
    yearly_counts = events.groupBy("owner_id", "year").agg(
        expr("count_if(NOT is_new) AS link_rows"), expr("count_if(is_new) AS gained")
    )
    running_total_expr = (
        "sum(gained) OVER (PARTITION BY owner_id ORDER BY year) AS companies_so_far"
    )
    return yearly_counts.selectExpr("owner_id", "year", "link_rows", running_total_expr)


def compute_control_coverage(
    firm_years: DataFrame, control_links: DataFrame
) -> DataFrame:
    """Compute the share of firm-years with a known controller by year, entity type and listing, with all subtotals."""
    valid_rows = firm_years.where(non_empty("bvd_id_number")).where("year IS NOT NULL")
    firms = valid_rows.groupBy(col("bvd_id_number").alias("bvd_id"), "year").agg(
        expr(
            "coalesce(nullif(max_by(type_of_entity, row_no), ''), 'unknown') AS type_of_entity"
        ),
        expr(
            "coalesce(nullif(max_by(listed_delisted_unlisted, row_no), ''), 'unknown') AS category_public"
        ),
    )
    with_owner_counts = firms.join(
        _count_owners(get_controller_names(control_links)), ["bvd_id", "year"], "left"
    )
    # Pre-aggregate each firm-year twice: by year and by company. Within a year the row count equals the company count,
    # so only the much smaller set of per-company rows feeds the distinct count in the subtotals.
    dimensions = ["type_of_entity", "category_public"]
    stacked = with_owner_counts.selectExpr(
        *dimensions, "owners", "stack(2, year, NULL, NULL, bvd_id) AS (year, bvd_id)"
    )
    partial_counts = stacked.groupBy("year", "bvd_id", *dimensions).agg(
        expr("count(*) AS rows"),
        expr("count(owners) AS owned"),
        expr("count_if(owners > 1) AS shared"),
    )
    grouping_sets = [
        ["year", *subset]
        for size in range(3)
        for subset in combinations(dimensions, size)
    ]
    return partial_counts.groupingSets(grouping_sets, "year", *dimensions).agg(
        expr("sum(rows) AS firm_years"),
        expr("if(year IS NULL, count(DISTINCT bvd_id), sum(rows)) AS companies"),
        expr("sum(owned) AS controlled"),
        expr("sum(shared) AS jointly_controlled"),
        expr("sum(owned) / sum(rows) AS coverage"),
    )
