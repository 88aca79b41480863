"""Queries that ingest stored responses and parse them into answers and panels."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import answers, citations, panel, responses
from ownerline.plans import formatting, research
from ownerline.plans import responses as response_jobs
from ownerline.plans.workspace import Workspace
from ownerline.queries.inputs import registry, response_files
from ownerline.schemas import PANEL_KEY
from ownerline.settings import RESEARCH_STAGE, STRUCTURING_STAGE, DEFAULT_STUDY
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_for_parsing


def _create_workspace(
    spark: SparkSession, files_df: DataFrame | None = None
) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, "workspace"), files_df)


def _read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.parse_answers(
        responses.filter_stage_files(response_files(spark, data_dir), STRUCTURING_STAGE)
    )


def _read_research_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_response_texts(
        responses.filter_stage_files(response_files(spark, data_dir), RESEARCH_STAGE)
    )


def import_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder of response files into the response table, and report each file's status."""
    return response_jobs.import_responses(
        _create_workspace(spark), response_files(spark, data_dir)
    )


def upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the call log into the imported responses, keeping the latest successful response per key."""
    workspace = _create_workspace(spark)
    response_jobs.import_responses(workspace, response_files(spark, data_dir))
    return response_jobs.merge_calls(
        workspace, read_for_parsing(spark, data_dir, "model_calls")
    )


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer text from each stored response."""
    return responses.extract_response_texts(
        responses.with_response_key(response_files(spark, data_dir))
    )


def compute_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token cost of each stored response."""
    return responses.compute_response_costs(
        responses.with_response_key(response_files(spark, data_dir))
    )


def decode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored structuring answers, in any of the three supported JSON layouts, into typed per-year rows."""
    return answers.answer_rows(_read_answers(spark, data_dir))


def explode_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the decoded answers into one row per owner."""
    return answers.explode_owners(decode_answers(spark, data_dir))


def select_preferred_owner(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_STUDY.country
) -> DataFrame:
    """Select each year's ultimate owner, preferring ``country``, under both rules for ties between domestic owners."""
    preferred_cols = [
        panel.preferred_owner(country, tie_rule).alias(f"preferred_{tie_rule}")
        for tie_rule in ("last", "keep")
    ]
    return explode_owners(spark, data_dir).select(
        *PANEL_KEY, "row_pos", "slot", "year", "guo", "guo_country", *preferred_cols
    )


def format_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned company-year-owner panel, with resolved IDs, from all stored structuring answers."""
    workspace = _create_workspace(spark, response_files(spark, data_dir))
    return formatting.format_panels(workspace, registry(spark, data_dir)).panels


def find_rejected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored answers that produce no panel, with the rejection reason."""
    workspace = _create_workspace(spark, response_files(spark, data_dir))
    return formatting.quarantine_answers(workspace, registry(spark, data_dir)).drop(
        "content", "saved_at"
    )


def salvage_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from billed answers rejected only for their output position, a code fence or a wrapper."""
    recovered_df = answers.recover_answers(
        responses.filter_stage_files(response_files(spark, data_dir), STRUCTURING_STAGE)
    )
    return answers.answer_rows(recovered_df, carry=("item_pos",))


def unsupported_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs cited in an answer but absent from its research response."""
    return citations.find_unsupported_sources(
        _read_answers(spark, data_dir), _read_research_responses(spark, data_dir)
    )


def _read_research_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = responses.filter_stage_files(
        response_files(spark, data_dir), RESEARCH_STAGE
    )
    return research.get_research_texts(
        responses_df, read_for_parsing(spark, data_dir, "research_reports")
    )


def extract_research_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract owners, countries and periods from stored research responses and supplementary reports."""
    return research.extract_facts(
        _read_research_texts(spark, data_dir), new_scratch_path(spark, "facts")
    ).rows


def build_panel_from_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-year-owner panel directly from research texts, without structuring calls."""
    texts_df = _read_research_texts(spark, data_dir)
    output_dir = new_scratch_path(spark, "research-panel")
    return research.panel_from_research(
        texts_df, registry(spark, data_dir), output_dir
    ).rows
