"""Enrichment jobs, with model responses replayed from the call log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ownerline.plans import enrichment, incremental, release
from ownerline.plans.master import MASTER_CSV, publish_master
from ownerline.plans.registry import MasterRegistry
from ownerline.queries.inputs import create_workspace, registry, create_replay_responder
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_table

_STATUS_COLUMNS = ["bvd_id", "status", "calls", "panel_rows"]


def _prepare_job_inputs(spark: SparkSession, data_dir: str) -> tuple:
    return (
        create_workspace(spark, data_dir),
        registry(spark, data_dir),
        create_replay_responder(spark, data_dir),
    )


def research_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each pending company's ownership history, store the responses and compute their cost."""
    return enrichment.research_companies(*_prepare_job_inputs(spark, data_dir))


RESEARCH_COMPANIES_SQL = """
WITH replies AS (
    FROM model_calls WHERE model = 'gpt-5' AND stage = 'websearch'
    QUALIFY row_number() OVER (PARTITION BY bvd_id ORDER BY call_id DESC) = 1
), companies AS (
    SELECT DISTINCT bvd_id_number AS id,
           CASE WHEN bvd_id_number || '_gpt-5_panel.csv' IN (SELECT file_name FROM panel_files) THEN 'skipped'
                WHEN bvd_id_number || '_gpt-5_websearch.json' IN (SELECT file_name FROM response_files) THEN 'reused'
           END AS spared
    FROM firm_years WHERE bvd_id_number <> ''
)
SELECT id AS bvd_id, coalesce(spared, if(call_id IS NOT NULL AND r.error IS NULL, 'stored', 'failed')) AS outcome,
       call_id, if(spared IS NULL AND call_id IS NULL, 'no_reply', r.error) AS error,
       if(outcome = 'stored', [item.content[1].text FOR item IN response.output IF item.content[1].text IS NOT NULL][1],
          NULL) AS research_text,
       if(outcome = 'stored', (coalesce(response.usage.input_tokens, 0) * 1.25
          + coalesce(response.usage.cached_tokens, 0) * 0.125
          + coalesce(response.usage.output_tokens, 0) * 10) / 1e6, NULL) AS cost_usd
FROM companies LEFT JOIN replies r ON r.bvd_id = id AND spared IS NULL
"""


def structure_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Have the model convert stored research and registry rows to yearly JSON records, and store the responses."""
    return enrichment.structure_research(*_prepare_job_inputs(spark, data_dir))


def run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the research, structuring and formatting stages for every company without a panel."""
    return (
        incremental.run_incremental(*_prepare_job_inputs(spark, data_dir))
        .statuses()
        .select(*_STATUS_COLUMNS)
    )


def run_from_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master table, process all pending companies from its CSV export and return their new panels."""
    workspace, raw_registry, responder = _prepare_job_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "master")
    publish_master(raw_registry.firm_years, raw_registry.control_links, output_dir)
    master_registry = MasterRegistry.from_csv(
        spark, f"{output_dir}/{MASTER_CSV}", raw_registry.ownership_names
    )
    incremental.run_incremental(workspace, master_registry, responder)
    panels = workspace.panels.read()
    return panels.join(master_registry.master_sizes(), "bvd_id").select(
        *panels.columns, "context_rows"
    )


def report_run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog and report this run's USD cost, call time and spend that produced no panel."""
    workspace, raw_registry, responder = _prepare_job_inputs(spark, data_dir)
    incremental.run_incremental(workspace, raw_registry, responder)
    return incremental.compute_run_cost(workspace, workspace.run_no)


def run_limited_batches(
    spark: SparkSession, data_dir: str, runs: int = 3, limit: int = 25
) -> DataFrame:
    """Process the backlog in batches of up to `limit` companies, each resuming from the last run's stored state."""
    inputs = _prepare_job_inputs(spark, data_dir)
    outcomes = [
        incremental.run_incremental(*inputs, limit=limit).outcomes.selectExpr(
            f"{run_no} AS run_no", *_STATUS_COLUMNS
        )
        for run_no in range(1, runs + 1)
    ]
    return reduce(DataFrame.unionByName, outcomes)


def refresh_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the stages listed in the refresh requests and replace only those companies' panels."""
    workspace, raw_registry, responder = _prepare_job_inputs(spark, data_dir)
    return incremental.refresh_companies(
        workspace,
        raw_registry,
        read_table(spark, data_dir, "refresh_requests"),
        responder,
    )


def build_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw tables and stored state, and publish one combined panel."""
    return release.build_release(
        *_prepare_job_inputs(spark, data_dir), new_scratch_path(spark, "release")
    )
