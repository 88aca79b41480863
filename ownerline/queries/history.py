"""Queries on the registry's company name and ownership history."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import history
from ownerline.sources.tables import read_table

YEARLY_LINKS_SQL = """
SELECT DISTINCT year_of_control AS year, bvd_id_number AS bvd_id, controlling_bvd_id AS owner_id
FROM control_links WHERE year IS NOT NULL AND bvd_id <> '' AND owner_id <> '' AND bvd_id <> owner_id
"""


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's name history, with a validity period for each version."""
    return history.build_company_name_history(read_table(spark, data_dir, "firm_years"))


COMPANY_NAME_HISTORY_SQL = """
WITH yearly AS (
    SELECT bvd_id_number AS bvd_id, year, arg_max(companyname, row_no) AS company_name
    FROM firm_years WHERE bvd_id <> '' AND companyname <> '' AND year IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT bvd_id, company_name, min(year) AS first_year, max(year) AS last_year
    FROM (SELECT *, row_number() OVER (PARTITION BY bvd_id ORDER BY year)
                    - row_number() OVER (PARTITION BY bvd_id, company_name ORDER BY year) AS run FROM yearly)
    GROUP BY bvd_id, company_name, run
)
SELECT bvd_id, (row_number() OVER w)::INT AS version, company_name, first_year, last_year,
       lag(company_name) OVER w AS previous_name, lead(first_year) OVER w IS NULL AS is_current
FROM runs WINDOW w AS (PARTITION BY bvd_id ORDER BY first_year)
"""


def fill_control_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the control panel from the reported start and end years, before making paid model calls."""
    return history.fill_control_years(read_table(spark, data_dir, "control_links"))


FILL_CONTROL_YEARS_SQL = """
SELECT bvd_id_number AS bvd_id, orbis_controlling_name AS parent_name, year::INT AS year,
       bool_or(year IS NOT DISTINCT FROM year_of_control) AS observed,
       arg_max(controlling_bvd_id, row_no) FILTER (controlling_bvd_id <> '') AS parent_bvd_id
FROM (SELECT *, unnest(range(1995, 2016)) AS year,
             if(start_year <> 0 AND NOT isnan(start_year), trunc(start_year), year_of_control) AS opening,
             if(end_year <> 0 AND NOT isnan(end_year), trunc(end_year), year_of_control) AS closing
      FROM control_links)
WHERE bvd_id <> '' AND parent_name <> '' AND (year = year_of_control OR year BETWEEN opening AND closing)
GROUP BY 1, 2, 3
"""


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse yearly control links into spells of consecutive years per company and controller."""
    return history.build_ownership_spells(
        history.get_yearly_links(read_table(spark, data_dir, "control_links"))
    )


OWNERSHIP_SPELLS_SQL = f"""
WITH links AS ({YEARLY_LINKS_SQL}), spells AS (
    SELECT bvd_id, owner_id, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS duration
    FROM (SELECT *, year - row_number() OVER (PARTITION BY bvd_id, owner_id ORDER BY year) AS run FROM links)
    GROUP BY bvd_id, owner_id, run
)
SELECT bvd_id, owner_id, (row_number() OVER (PARTITION BY bvd_id, owner_id ORDER BY first_year))::INT AS spell_no,
       first_year, last_year, duration,
       EXISTS (FROM links l
               WHERE l.bvd_id = s.bvd_id AND l.year = s.last_year + 1 AND l.owner_id <> s.owner_id) AS ended
FROM spells s
"""


def control_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for ownership spells, accounting for right censoring."""
    return history.estimate_control_survival(
        history.get_yearly_links(read_table(spark, data_dir, "control_links"))
    )


CONTROL_SURVIVAL_SQL = f"""
WITH spells AS (
    SELECT s.*, if(owners > 1, 'joint', 'sole') AS cohort FROM ({OWNERSHIP_SPELLS_SQL}) s
    JOIN (SELECT bvd_id, year AS first_year, count(*) AS owners FROM ({YEARLY_LINKS_SQL}) GROUP BY ALL)
    USING (bvd_id, first_year)
), steps AS (
    SELECT cohort, duration,
           (SELECT count(*) FROM spells o WHERE o.cohort = s.cohort AND o.duration >= s.duration) AS at_risk,
           count(*) FILTER (ended) AS endings, count(*) FILTER (NOT ended) AS censored
    FROM spells s GROUP BY cohort, duration
)
SELECT *, product(1 - endings / at_risk) OVER (PARTITION BY cohort ORDER BY duration) AS survival FROM steps
"""


def approx_owner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each controller's cumulative distinct company count by year. Despite the name, the count is exact."""
    return history.compute_owner_reach(read_table(spark, data_dir, "control_links"))


APPROX_OWNER_REACH_SQL = """
SELECT DISTINCT controlling_bvd_id AS owner_id, year_of_control AS year,
       count(*) OVER (PARTITION BY owner_id, year) AS link_rows,
       count(DISTINCT bvd_id_number) OVER (PARTITION BY owner_id ORDER BY year) AS companies_so_far
FROM control_links WHERE bvd_id_number <> '' AND controlling_bvd_id <> '' AND year_of_control IS NOT NULL
"""


def control_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the registry's controller coverage by year, entity type and listing status, with cube subtotals."""
    return history.compute_control_coverage(
        *(read_table(spark, data_dir, name) for name in ("firm_years", "control_links"))
    )


CONTROL_COVERAGE_SQL = """
WITH firms AS (
    SELECT bvd_id_number, year, coalesce(nullif(type_of_entity, ''), 'unknown') AS type_of_entity,
           coalesce(nullif(listed_delisted_unlisted, ''), 'unknown') AS category_public,
           (SELECT count(DISTINCT nullif(orbis_controlling_name, '')) FROM control_links c
            WHERE c.bvd_id_number = f.bvd_id_number AND c.year_of_control = f.year) AS controllers
    FROM firm_years f WHERE bvd_id_number <> '' AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bvd_id_number, year ORDER BY row_no DESC) = 1
)
SELECT year, type_of_entity, category_public, count(*) AS firm_years, count(DISTINCT bvd_id_number) AS companies,
       count(*) FILTER (controllers > 0) AS controlled, count(*) FILTER (controllers > 1) AS jointly_controlled,
       controlled / count(*) AS coverage
FROM firms GROUP BY CUBE (year, type_of_entity, category_public) HAVING count(*) > 0
"""
