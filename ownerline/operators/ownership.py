"""Ownership analytics on the published panel: ownership changes, foreign control, joint ventures and largest groups.

Rows are aggregated to one per key and year before windowing, so window partition size is bounded by the year count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lead

from ownerline.functions.cells import is_country, non_empty, collect_sorted_distinct
from ownerline.functions.periods import study_years, years_within
from ownerline.operators.skew import splittable_join, tiled_join
from ownerline.schemas import COMPANY_YEAR_KEY
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import materialize


def _filter_since_establishment(panel: DataFrame) -> DataFrame:
    return panel.where("year >= coalesce(establishment_year, year)")


def _forward_fill(df: DataFrame, keys: list[str], study: StudyConfig) -> DataFrame:
    """Forward-fill each row across the study years until the next row with the same key."""
    end_year = lead("year").over(Window.partitionBy(*keys).orderBy("year")) - 1
    intervals = df.withColumn("until", end_year)
    return intervals.withColumn(
        "year", explode(years_within(col("year"), col("until"), study))
    ).drop("until")


def build_balanced_panel(
    panel: DataFrame, firm_years: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return exactly one row per model, company and study year, with owners as arrays and gaps forward-filled."""
    owners = (
        panel.where(col("year") <= study.last_year)
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(
            expr("year AS source_year"),
            collect_sorted_distinct("parent_company_name_orbis").alias("parents"),
            collect_sorted_distinct("guo").alias("guos"),
            expr("max(jv) AS jv"),
        )
    )
    listing_rows = firm_years.where(non_empty("listed_delisted_unlisted")).where(
        col("year") <= study.last_year
    )
    listings = listing_rows.groupBy(col("bvd_id_number").alias("bvd_id"), "year").agg(
        expr("max_by(listed_delisted_unlisted, row_no) AS listing")
    )
    year_spine = (
        panel.select("model", "bvd_id")
        .distinct()
        .withColumn("year", explode(study_years(study)))
    )
    return (
        year_spine.join(
            _forward_fill(listings, ["bvd_id"], study), ["bvd_id", "year"], "left"
        )
        .join(
            _forward_fill(owners, ["model", "bvd_id"], study), COMPANY_YEAR_KEY, "left"
        )
        .select(*COMPANY_YEAR_KEY, "source_year", "parents", "guos", "jv", "listing")
    )


def detect_ownership_changes(panel: DataFrame) -> DataFrame:
    """Return company-years whose parents differ from the previous year, with the added and removed parent names."""
    # Emit each row twice: as the current state of its own year and as the previous state of the next year.
    stacked = _filter_since_establishment(panel).selectExpr(
        "model",
        "bvd_id",
        "nullif(parent_company_name_orbis, '') AS parent",
        "stack(2, year, true, try_add(year, 1), false) AS (year, is_now)",
    )
    parents = stacked.groupBy(*COMPANY_YEAR_KEY, "parent").agg(
        expr("any(is_now) AS is_now"), expr("any(NOT is_now) AS was_before")
    )
    changes = parents.groupBy(*COMPANY_YEAR_KEY).agg(
        expr("any(is_now) AND any(was_before) AS is_comparable"),
        expr("""CASE WHEN NOT any(was_before AND parent IS NOT NULL) THEN 'acquired'
                    WHEN NOT any(is_now AND parent IS NOT NULL) THEN 'independent'
                    WHEN NOT any(is_now AND was_before AND parent IS NOT NULL) THEN 'replaced'
                    ELSE 'partners_changed' END AS change"""),
        expr("sort_array(collect_list(if(was_before, NULL, parent))) AS entered"),
        expr("sort_array(collect_list(if(is_now, NULL, parent))) AS exited"),
    )
    return changes.where("is_comparable AND size(entered) + size(exited) > 0").drop(
        "is_comparable"
    )


def _classify_control(panel: DataFrame, country: str) -> DataFrame:
    """Classify each company-year as domestic, foreign, mixed or unknown by the countries of its ultimate owners."""
    flagged = _filter_since_establishment(panel).withColumn(
        "is_home", is_country("guo_country", country)
    )
    return flagged.groupBy(*COMPANY_YEAR_KEY).agg(
        expr(
            "CASE WHEN every(is_home) THEN 'domestic' WHEN any(is_home) THEN 'mixed' "
            "WHEN NOT any(is_home) THEN 'foreign' ELSE 'unknown' END AS control"
        ),
        expr("any(jv = 1) AS is_joint"),
    )


def summarize_foreign_control(
    panel: DataFrame, country: str = DEFAULT_STUDY.country
) -> DataFrame:
    """Return company counts by control type, the joint venture count and the foreign share per model and year."""
    control_types = ("domestic", "foreign", "mixed", "unknown")
    totals = (
        _classify_control(panel, country)
        .groupBy("model", "year")
        .agg(
            expr("count(*) AS companies"),
            *[
                expr(f"count_if(control = '{name}') AS {name}_count")
                for name in control_types
            ],
            expr("count_if(is_joint) AS joint_ventures"),
        )
    )
    return totals.selectExpr(
        "*", "try_divide(foreign_count, companies - unknown_count) AS foreign_share"
    )


def find_foreign_takeovers(
    panel: DataFrame, country: str = DEFAULT_STUDY.country
) -> DataFrame:
    """Return yearly rows for companies that came under full foreign control, indexed relative to the first takeover."""
    partition_clause = "PARTITION BY model, bvd_id"
    is_takeover = "control = 'foreign' AND before.year + 1 = year AND before.control IN ('domestic', 'mixed')"
    company_years = (
        _classify_control(panel, country)
        .selectExpr(
            *COMPANY_YEAR_KEY,
            "control",
            f"lag(struct(year, control)) OVER ({partition_clause} ORDER BY year) AS before",
        )
        .selectExpr(
            *COMPANY_YEAR_KEY,
            "control",
            f"min(if({is_takeover}, year, NULL)) OVER ({partition_clause}) AS takeover_year",
        )
        .where("takeover_year IS NOT NULL")
    )
    takeovers = company_years.where("year = takeover_year").select(*COMPANY_YEAR_KEY)
    owners = splittable_join(
        _filter_since_establishment(panel), takeovers, COMPANY_YEAR_KEY, "left_semi"
    )
    acquirers = owners.groupBy("model", "bvd_id").agg(
        collect_sorted_distinct("guo").alias("acquirers")
    )
    return company_years.selectExpr(
        "*", "try_subtract(year, takeover_year) AS event_time"
    ).join(acquirers, ["model", "bvd_id"])


def find_joint_venture_partners(panel: DataFrame) -> DataFrame:
    """Return pairs of joint venture partners with the number and duration of their shared ventures.

    The output is inherently quadratic in a company's parent count, so a tiled join spreads the work for skewed keys.
    """
    joint_ventures = panel.where("jv = 1 AND year IS NOT NULL").where(
        non_empty("parent_company_name_orbis")
    )
    partners = materialize(
        joint_ventures.selectExpr(
            *COMPANY_YEAR_KEY, "parent_company_name_orbis AS partner_a"
        ).distinct()
    )
    pairs = tiled_join(
        partners, partners.withColumnRenamed("partner_a", "partner_b"), COMPANY_YEAR_KEY
    )
    return (
        pairs.where("partner_a < partner_b")
        .groupBy("model", "partner_a", "partner_b")
        .agg(
            expr("count(DISTINCT bvd_id) AS ventures"),
            expr("count(*) AS venture_years"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
        )
    )


def largest_groups(panel: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top ultimate owners by company count per model and year. Co-owners split a company's weight equally."""
    holdings = (
        panel.where(non_empty("guo"))
        .where("year IS NOT NULL")
        .select(*COMPANY_YEAR_KEY, "guo")
        .distinct()
    )
    owner_counts = holdings.groupBy(*COMPANY_YEAR_KEY).agg(expr("count(*) AS owners"))
    groups = (
        splittable_join(holdings, owner_counts, COMPANY_YEAR_KEY)
        .groupBy("model", "year", "guo")
        .agg(expr("count(*) AS companies"), expr("sum(1 / owners) AS weight"))
    )
    # Spark pushes the row_number limit below the shuffle, so the window only processes each task's top N rows.
    rank_expr = "row_number() OVER (PARTITION BY model, year ORDER BY companies DESC, guo) AS place"
    top_groups = groups.selectExpr("*", rank_expr).where(col("place") <= top_n)
    totals = owner_counts.groupBy("model", "year").agg(
        expr("count(*) AS owned_companies")
    )
    return top_groups.join(totals, ["model", "year"]).selectExpr(
        "model",
        "year",
        "place",
        "guo",
        "companies",
        "weight",
        "weight / owned_companies AS share",
    )
