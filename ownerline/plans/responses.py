"""Load response files and the service's call log into a workspace's response table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from ownerline.operators.frames import best_row
from ownerline.operators.responses import (
    validate_response_files,
    call_log_to_replies,
    merge_latest_records,
    replies_to_records,
)
from ownerline.plans.workspace import Workspace
from ownerline.schemas import RESPONSE_KEY
from ownerline.session import run_concurrently
from ownerline.sources.scratch import materialize


def import_responses(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Store the valid envelopes from a response folder, quarantine invalid files, and return each file's status.

    An envelope is timestamped with its file's ``modified_at``, and is skipped if a version at least as recent is
    already stored. A replaced file therefore becomes current, and the import is idempotent.
    """
    validated = materialize(validate_response_files(files))
    quarantine = workspace.rejected_files
    valid = validated.where("status = 'ok'").withColumn("saved_at", col("modified_at"))
    latest_timestamps = (
        workspace.replies()
        .groupBy(*RESPONSE_KEY)
        .agg(expr("max(saved_at) AS stored_at"))
    )
    new_valid = valid.join(latest_timestamps, RESPONSE_KEY, "left").where(
        "stored_at IS NULL OR saved_at > stored_at"
    )
    new_invalid = validated.where("status <> 'ok'").join(
        quarantine.read(), ["file_name", "content"], "left_anti"
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.responses.commit(new_valid),
        lambda: quarantine.commit(new_invalid),
    )
    return validated.drop("modified_at", "content")


def merge_calls(workspace: Workspace, model_calls: DataFrame) -> DataFrame:
    """Upsert the latest successful call per company, model and stage, and return each key's action and latest record.

    Only records that are not already stored are written, in one atomic commit. The merge is idempotent, and an
    interruption leaves the table unchanged.
    """
    successful_replies = workspace.responses.history().where("error IS NULL")
    current = best_row(
        successful_replies, RESPONSE_KEY, struct("saved_at", "commit_no")
    ).drop("commit_no")
    merged = merge_latest_records(
        current, replies_to_records(call_log_to_replies(model_calls))
    )
    merged = materialize(
        merged.withColumn("content", expr("if(action = 'kept', NULL, content)"))
    )
    workspace.responses.commit(merged.where("action <> 'kept'"))
    return merged.select(
        *RESPONSE_KEY, "action", "saved_at", "call_id", "output_tokens", "versions"
    )
