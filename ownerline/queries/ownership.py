"""Ownership analysis queries on the published panel."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import ownership
from ownerline.sources.tables import read_table

_OWNER_SETS_SQL = """
list_sort(list_distinct(list(nullif(parent_company_name_orbis, '')))) AS parents,
list_sort(list_distinct(list(nullif(guo, '')))) AS guos
"""

_CLASSED_YEARS_SQL = f"""
SELECT model, bvd_id, year, {_OWNER_SETS_SQL}, bool_or(jv = 1) AS is_joint,
       CASE WHEN count(country) = 0 THEN 'unknown' WHEN bool_and(country = 'india') THEN 'domestic'
            WHEN bool_or(country = 'india') THEN 'mixed' ELSE 'foreign' END AS control
FROM (SELECT *, translate(trim(nullif(guo_country, ''), ' '), 'INDA', 'inda') AS country FROM panel_release)
WHERE year IS NOT NULL AND (establishment_year IS NULL OR year >= establishment_year) GROUP BY ALL
"""


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per model, company and study year, with owners as arrays and gaps forward-filled."""
    return ownership.build_balanced_panel(
        *(read_table(spark, data_dir, name) for name in ("panel_release", "firm_years"))
    )


BALANCED_PANEL_SQL = f"""
SELECT g.*, source_year, parents, guos, jv, listing
FROM (SELECT *, unnest(range(1995, 2016))::INT AS year FROM (SELECT DISTINCT model, bvd_id FROM panel_release)) g
ASOF LEFT JOIN (SELECT model, bvd_id, year AS source_year, {_OWNER_SETS_SQL}, max(jv) AS jv
                FROM panel_release WHERE year IS NOT NULL GROUP BY ALL) o
    ON o.model = g.model AND o.bvd_id = g.bvd_id AND g.year >= source_year
ASOF LEFT JOIN (SELECT bvd_id_number, year AS listed_year, arg_max(listed_delisted_unlisted, row_no) AS listing
                FROM firm_years WHERE listed_delisted_unlisted <> '' AND year IS NOT NULL GROUP BY ALL) l
    ON bvd_id_number = g.bvd_id AND g.year >= listed_year
"""


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect acquisitions, exits and partner changes between consecutive panel years."""
    return ownership.detect_ownership_changes(
        read_table(spark, data_dir, "panel_release")
    )


OWNERSHIP_CHANGES_SQL = f"""
WITH years AS ({_CLASSED_YEARS_SQL})
SELECT n.model, n.bvd_id, n.year,
       CASE WHEN p.parents = [] THEN 'acquired' WHEN n.parents = [] THEN 'independent'
            WHEN NOT list_has_any(n.parents, p.parents) THEN 'replaced' ELSE 'partners_changed' END AS change,
       [name FOR name IN n.parents IF NOT list_contains(p.parents, name)] AS entered,
       [name FOR name IN p.parents IF NOT list_contains(n.parents, name)] AS exited
FROM years n JOIN years p ON p.model = n.model AND p.bvd_id = n.bvd_id AND p.year = n.year - 1
WHERE n.parents <> p.parents
"""


def count_foreign_control_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts of companies with domestic, foreign or mixed ultimate owners, and of joint ventures."""
    return ownership.summarize_foreign_control(
        read_table(spark, data_dir, "panel_release")
    )


FOREIGN_CONTROL_BY_YEAR_SQL = f"""
SELECT model, year, count(*) AS companies, count(*) FILTER (control = 'domestic') AS domestic_count,
       count(*) FILTER (control = 'foreign') AS foreign_count, count(*) FILTER (control = 'mixed') AS mixed_count,
       count(*) FILTER (control = 'unknown') AS unknown_count, count(*) FILTER (is_joint) AS joint_ventures,
       foreign_count / nullif(domestic_count + foreign_count + mixed_count, 0) AS foreign_share
FROM ({_CLASSED_YEARS_SQL}) GROUP BY model, year
"""


def foreign_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's first transition to fully foreign control and index its years relative to that event."""
    return ownership.find_foreign_takeovers(
        read_table(spark, data_dir, "panel_release")
    )


FOREIGN_TAKEOVERS_SQL = f"""
WITH years AS ({_CLASSED_YEARS_SQL}), takeovers AS (
    SELECT n.model, n.bvd_id, min(n.year) AS takeover_year, arg_min(n.guos, n.year) AS acquirers
    FROM years n JOIN years p ON p.model = n.model AND p.bvd_id = n.bvd_id AND p.year = n.year - 1
    WHERE n.control = 'foreign' AND p.control IN ('domestic', 'mixed') GROUP BY ALL
)
SELECT model, bvd_id, year, control, takeover_year, year - takeover_year AS event_time, acquirers
FROM years JOIN takeovers USING (model, bvd_id)
"""


def joint_venture_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of joint venture partners, with the number and duration of their shared ventures."""
    return ownership.find_joint_venture_partners(
        read_table(spark, data_dir, "panel_release")
    )


JOINT_VENTURE_PARTNERS_SQL = """
WITH members AS (
    SELECT DISTINCT model, bvd_id, year, parent_company_name_orbis AS name
    FROM panel_release WHERE jv = 1 AND name <> ''
)
SELECT model, a.name AS partner_a, b.name AS partner_b, count(DISTINCT bvd_id) AS ventures, count(*) AS venture_years,
       min(year) AS first_year, max(year) AS last_year
FROM members a JOIN members b USING (model, bvd_id, year) WHERE a.name < b.name GROUP BY ALL
"""


def largest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 ultimate owners by company count, splitting a company's weight among its owners."""
    return ownership.largest_groups(read_table(spark, data_dir, "panel_release"))


LARGEST_GROUPS_SQL = """
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY model, year, bvd_id) AS owners,
           count(DISTINCT bvd_id) OVER (PARTITION BY model, year) AS owned
    FROM (SELECT DISTINCT model, year, bvd_id, guo FROM panel_release WHERE guo <> '' AND year IS NOT NULL)
)
SELECT model, year, (row_number() OVER (PARTITION BY model, year ORDER BY count(*) DESC, guo))::INT AS place, guo,
       count(*) AS companies, sum(1 / owners) AS weight, weight / min(owned) AS share
FROM holdings GROUP BY model, year, guo QUALIFY place <= 20
"""
