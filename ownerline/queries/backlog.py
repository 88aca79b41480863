"""Queries for planning runs from stored response and panel files."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import backlog
from ownerline.operators.master import companies
from ownerline.operators.panel_files import with_panel_key
from ownerline.operators.responses import with_response_key
from ownerline.settings import PRICES
from ownerline.sources.tables import read_table


def _read_stored_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses, panels = (
        read_table(spark, data_dir, name) for name in ("response_files", "panel_files")
    )
    return with_response_key(responses), with_panel_key(panels)


def _read_companies_and_outputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return companies(
        read_table(spark, data_dir, "firm_years")
    ), backlog.get_output_flags(*_read_stored_files(spark, data_dir))


_STATES_SQL = """
SELECT DISTINCT bvd_id_number AS bvd_id, model,
       bvd_id || '_' || model || '_websearch.json' IN (SELECT file_name FROM response_files) AS has_research,
       bvd_id || '_' || model || '_json.json' IN (SELECT file_name FROM response_files) AS has_structure,
       bvd_id || '_' || model || '_panel.csv' IN (SELECT file_name FROM panel_files) AS has_panel
FROM (SELECT bvd_id_number, unnest(['gpt-5', 'gpt-5-mini', 'gpt-5-nano']) AS model FROM firm_years)
WHERE bvd_id_number <> ''
"""


def pending_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending companies and the paid stages each one still needs."""
    return backlog.pending_stages(
        backlog.get_company_states(*_read_companies_and_outputs(spark, data_dir))
    ).drop("model")


PENDING_STAGES_SQL = f"""
SELECT bvd_id, NOT has_research AS needs_research, NOT has_structure AS needs_structure
FROM ({_STATES_SQL}) WHERE model = 'gpt-5' AND NOT has_panel
"""


def work_list(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Build a run's work list: all completed companies, followed by up to `limit` pending ones."""
    return backlog.build_work_list(
        backlog.get_company_states(*_read_companies_and_outputs(spark, data_dir)), limit
    )


WORK_LIST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY status, bvd_id) AS list_pos FROM (
    SELECT bvd_id, 'done' AS status FROM ({_STATES_SQL}) WHERE model = 'gpt-5' AND has_panel
    UNION ALL (SELECT bvd_id, 'pending' FROM ({PENDING_STAGES_SQL}) ORDER BY bvd_id LIMIT 25))
"""


def progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count researched, structured and completed companies for each model in the price list."""
    return backlog.progress_counts(
        *_read_companies_and_outputs(spark, data_dir), PRICES
    )


PROGRESS_COUNTS_SQL = f"""
SELECT m.model, count(bvd_id) AS companies, count(*) FILTER (has_research) AS researched,
       count(*) FILTER (has_structure) AS structured, count(*) FILTER (has_panel) AS done,
       count(*) FILTER (NOT has_panel) AS pending,
       (SELECT count(*) FROM panel_files WHERE ends_with(file_name[2:], '_' || m.model || '_panel.csv'))
           - count(*) FILTER (has_panel) AS orphan_panels
FROM (VALUES ('gpt-5'), ('gpt-5-mini'), ('gpt-5-nano')) m(model) LEFT JOIN ({_STATES_SQL}) s ON s.model = m.model
GROUP BY m.model
"""


def backlog_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of completing pending companies, with running totals in processing order."""
    return backlog.estimate_backlog_cost(pending_stages(spark, data_dir))


BACKLOG_BUDGET_SQL = f"""
SELECT bvd_id, row_number() OVER queue AS queue_pos, low_cents, high_cents,
       (sum(low_cents) OVER queue)::BIGINT AS total_low_cents, (sum(high_cents) OVER queue)::BIGINT AS total_high_cents
FROM (SELECT bvd_id, 10 * needs_research::INT + 5 * needs_structure::INT AS low_cents,
             20 * needs_research::INT + 10 * needs_structure::INT AS high_cents FROM ({PENDING_STAGES_SQL}))
WINDOW queue AS (ORDER BY bvd_id)
"""


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structured responses and panels that are older than their inputs."""
    return backlog.find_stale_outputs(*_read_stored_files(spark, data_dir))


STALE_OUTPUTS_SQL = r"""
WITH files AS (
    SELECT unnest(regexp_extract(file_name, '(?s)^(.+)_([^_]+)_(websearch|json)\.json$', ['bvd_id', 'model', 'kind'])),
           modified_at FROM response_files
    UNION ALL
    SELECT unnest(regexp_extract(file_name, '(?s)^(.+)_([^_]+)_(panel)\.csv$', ['bvd_id', 'model', 'kind'])),
           modified_at FROM panel_files
), times AS (
    SELECT bvd_id, model, max(modified_at) FILTER (kind = 'websearch') AS research_at,
           max(modified_at) FILTER (kind = 'json') AS structure_at, max(modified_at) FILTER (kind = 'panel') AS panel_at
    FROM files GROUP BY ALL
)
SELECT *, coalesce(structure_at < research_at, false) AS answer_stale,
       coalesce(panel_at < structure_at OR panel_at < research_at, false) AS panel_stale
FROM times WHERE answer_stale OR panel_stale
"""


def invalid_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid refresh requests with their rejection reasons, so they can be fixed before a refresh."""
    requests = read_table(spark, data_dir, "refresh_requests")
    known_companies = companies(read_table(spark, data_dir, "firm_years"))
    invalid_requests = backlog.validate_refresh_requests(
        requests, known_companies
    ).where("reason IS NOT NULL")
    return invalid_requests.select("request_id", "bvd_id", "model", "stage", "reason")


INVALID_REFRESH_REQUESTS_SQL = """
SELECT request_id, bvd_id, coalesce(model, 'gpt-5') AS model, stage, reason FROM (
    SELECT *, CASE WHEN coalesce(bvd_id, '') = '' THEN 'missing_id'
                   WHEN NOT EXISTS (FROM firm_years WHERE bvd_id_number = bvd_id) THEN 'unknown_company'
                   WHEN coalesce(stage, '') NOT IN ('websearch', 'json') THEN 'unknown_stage'
                   WHEN model NOT IN ('gpt-5', 'gpt-5-mini', 'gpt-5-nano') THEN 'unpriced_model' END AS reason
    FROM refresh_requests)
WHERE reason IS NOT NULL
"""
