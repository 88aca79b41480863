"""Data quality checks for the published panel."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import citations, quality
from ownerline.plans import checking
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_table


def check_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each company's panel covers every year of the study."""
    return quality.compute_panel_coverage(read_table(spark, data_dir, "panel_release"))


PANEL_COVERAGE_SQL = """
SELECT model, bvd_id, row_count, years_present,
       [y::INT FOR y IN range(1995, 2016) IF NOT list_contains(years, y)] AS missing_years, owned_years, outside_rows,
       null_year_rows, years_present = 21 AND outside_rows = 0 AND null_year_rows = 0 AS is_complete
FROM (SELECT model, bvd_id, count(*) AS row_count, list_distinct(list(year)) AS years,
             (count(DISTINCT year) FILTER (inside))::INT AS years_present,
             (count(DISTINCT year) FILTER (inside AND parent_company_name_orbis <> ''))::INT AS owned_years,
             count(*) FILTER (NOT inside) AS outside_rows, count(*) FILTER (year IS NULL) AS null_year_rows
      FROM (SELECT *, year BETWEEN 1995 AND 2015 AS inside FROM panel_release) GROUP BY ALL)
"""


def panel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-years that violate the panel's consistency rules."""
    return quality.check_panel_consistency(read_table(spark, data_dir, "panel_release"))


PANEL_CONSISTENCY_SQL = """
WITH checked AS (
    SELECT model, bvd_id, year, count(DISTINCT nullif(parent_company_name_orbis, '')) AS parents,
           bool_or(jv NOT IN (0, 1)) AS bad_jv,
           bool_or(jv = 1) AND parents < 2 AS jv_without_partners,
           bool_or(jv = 0) AND parents >= 2 AS partners_without_jv,
           parents > 0 AND count(nullif(guo, '')) = 0 AS parent_without_guo,
           parents = 0 AND count(nullif(guo, '')) > 0 AS guo_without_parent,
           bool_or(bvd_id <> '' AND (parent_bvd_id = bvd_id OR guo_bvd_id = bvd_id)) AS owns_itself,
           parents > 0 AND count(nullif(sources, '')) = 0 AS no_sources,
           bool_or(establishment_year > founded) AS establishment_changed
    FROM (SELECT *, min(establishment_year) OVER (PARTITION BY model, bvd_id) AS founded FROM panel_release)
    WHERE year IS NOT NULL GROUP BY model, bvd_id, year
)
SELECT model, bvd_id, year, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (model, bvd_id, year, parents)) INTO NAME rule VALUE broken) WHERE broken
"""


def parse_ownership_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ownership periods into start and end years, and flag whether each row's year is within its period."""
    return quality.parse_ownership_years(read_table(spark, data_dir, "panel_release"))


PARSE_OWNERSHIP_YEARS_SQL = r"""
WITH parts AS (
    SELECT row_no, year, parent_company_ownership_years AS period,
           unnest(regexp_extract(period, '^ *([0-9]{4}|0) *[-–] *([0-9]{4}|0)(\+?) *$', ['opening', 'closing', 'plus']))
    FROM panel_release WHERE period <> ''
), sides AS (
    SELECT row_no, year, period, nullif(try_cast(opening AS INT), 0) AS start_year,
           nullif(try_cast(closing AS INT), 0) AS end_year, if(opening = '', NULL, plus = '+') AS open_ended
    FROM parts
)
SELECT row_no, year, period,
       CASE WHEN open_ended IS NULL THEN 'unparsed' WHEN start_year > end_year THEN 'reversed' ELSE 'ok' END AS status,
       start_year, end_year, open_ended,
       CASE WHEN status <> 'ok' OR year IS NULL THEN NULL WHEN year < start_year THEN false
            WHEN year > end_year AND NOT open_ended THEN false ELSE true END AS covers_year
FROM sides
"""


def registry_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement between the panel's parents and the registry's controllers per model and year."""
    return quality.compute_registry_agreement(
        *(
            read_table(spark, data_dir, name)
            for name in ("panel_release", "control_links")
        )
    )


REGISTRY_AGREEMENT_SQL = """
WITH compared AS (
    SELECT model, year, len(stated) AS own, len(registered) AS known, len(list_intersect(stated, registered)) AS shared
    FROM (SELECT model, bvd_id, year, list_distinct(list(nullif(parent_company_name_orbis, ''))) AS stated
          FROM panel_release GROUP BY ALL)
    JOIN (SELECT bvd_id_number AS bvd_id, year_of_control AS year, list(DISTINCT orbis_controlling_name) AS registered
          FROM control_links WHERE orbis_controlling_name <> '' GROUP BY ALL) USING (bvd_id, year)
)
SELECT model, year, count(*) AS companies, count(*) FILTER (own = shared AND known = shared) AS equal_sets,
       count(*) FILTER (shared = 0) AS disjoint_sets, sum(own)::BIGINT AS panel_names,
       sum(known)::BIGINT AS registry_names, sum(shared)::BIGINT AS shared_names,
       shared_names / nullif(panel_names, 0) AS name_precision, shared_names / registry_names AS name_recall
FROM compared GROUP BY model, year
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field agreement between each pair of models on their shared company-years."""
    return quality.model_agreement(read_table(spark, data_dir, "panel_release"))


MODEL_AGREEMENT_SQL = """
WITH sets AS (
    SELECT model, bvd_id, year, field, list_sort(list_distinct(list(nullif(cell, '')))) AS cells
    FROM (SELECT model, bvd_id, year,
                 unnest(['establishment_year', 'company_name', 'parent_company_name_orbis', 'parent_company_country',
                         'jv', 'guo', 'guo_country']) AS field,
                 unnest([establishment_year::TEXT, company_name, parent_company_name_orbis, parent_company_country,
                         jv::TEXT, guo, guo_country]) AS cell
          FROM panel_release)
    GROUP BY ALL
)
SELECT a.model AS model_a, b.model AS model_b, field, count(*) AS compared,
       count(*) FILTER (a.cells = [] AND b.cells = []) AS both_empty,
       count(*) FILTER ((a.cells = []) <> (b.cells = [])) AS one_empty,
       count(*) FILTER (a.cells <> [] AND a.cells = b.cells) AS agreed,
       count(*) FILTER (a.cells <> [] AND b.cells <> [] AND a.cells <> b.cells) AS differed,
       agreed / nullif(agreed + differed, 0) AS agreement
FROM sets a JOIN sets b USING (bvd_id, year, field) WHERE a.model < b.model GROUP BY 1, 2, 3
"""


def source_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the panel's source citations by host."""
    return citations.summarize_source_hosts(
        read_table(spark, data_dir, "panel_release")
    )


SOURCE_HOSTS_SQL = r"""
WITH cited AS (
    SELECT row_no, bvd_id, url, regexp_replace(lower(regexp_extract(url, '://([^/:?#]*)', 1)), '^www\.', '') AS host
    FROM (SELECT row_no, bvd_id,
                 rtrim(unnest(regexp_extract_all(sources, 'https?://[^\s\v,;''"()\[\]]*')), '.') AS url
          FROM panel_release)
    WHERE host <> ''
)
SELECT host, count(DISTINCT row_no) AS citing_rows, count(DISTINCT url) AS urls, count(DISTINCT bvd_id) AS companies,
       count(DISTINCT row_no) FILTER (hosts = 1) AS sole_source_rows
FROM (SELECT *, count(DISTINCT host) OVER (PARTITION BY row_no) AS hosts FROM cited) GROUP BY host
"""


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of company panels for manual source review."""
    published_df = read_table(spark, data_dir, "panel_release")
    return checking.draw_review_sample(
        published_df, new_scratch_path(spark, "sample"), seed
    )


def verify_source_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored copy of each cited page supports the panel's owner for that year."""
    published_df, fetches_df = (
        read_table(spark, data_dir, name) for name in ("panel_release", "source_pages")
    )
    result = checking.verify_source_claims(
        published_df,
        citations.get_latest_pages(fetches_df),
        new_scratch_path(spark, "claims"),
    )
    return result.verdicts
