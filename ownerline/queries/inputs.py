"""Helpers that build job inputs from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.plans.registry import Registry
from ownerline.plans.responders import ReplayResponder
from ownerline.plans.workspace import Workspace
from ownerline.session import prepare_session
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_for_parsing, read_table


def registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(
        *(
            read_table(spark, data_dir, name)
            for name in ("firm_years", "control_links", "ownership_names")
        )
    )


def response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored response files for queries that parse their JSON envelopes."""
    return read_for_parsing(prepare_session(spark), data_dir, "response_files")


def create_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create an empty workspace backed by the stored response and panel files."""
    file_tables = (
        read_table(spark, data_dir, name) for name in ("response_files", "panel_files")
    )
    return Workspace(spark, new_scratch_path(spark, "workspace"), *file_tables)


def create_replay_responder(spark: SparkSession, data_dir: str) -> ReplayResponder:
    return ReplayResponder(read_table(spark, data_dir, "model_calls"))
