"""Reprocess companies whose response files have been deleted.

The job compares a response folder with the files that the workspace has tracked for it. A deleted file invalidates
the stored replies for its company, model and stage. The stage is then called again and the panel rebuilt. The new
reply is saved as a file, which can itself be deleted to trigger another rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from ownerline.operators.backlog import validate_refresh_requests, with_output_flags
from ownerline.operators.frames import best_row
from ownerline.operators.responses import response_file_name, with_response_key
from ownerline.plans.incremental import advance
from ownerline.plans.registry import AnyRegistry
from ownerline.plans.responders import Responder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import PANEL_KEY, RESPONSE_KEY
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.folders import list_files, with_contents, write_folder
from ownerline.sources.scratch import materialize


def _track_file_changes(workspace: Workspace) -> None:
    """Record deleted, new and restored files in a single commit.

    A file is known if a previous run of this job tracked it, or else if an import loaded or quarantined it.
    """
    imported = (
        workspace.responses.read()
        .where("run_no IS NULL AND call_id IS NULL")
        .select(*RESPONSE_KEY)
    )
    quarantined = with_response_key(workspace.rejected_files.read()).select(
        *RESPONSE_KEY
    )
    file_records = imported.union(quarantined).selectExpr("*", "false AS is_listed")
    file_records = file_records.union(
        with_response_key(workspace.response_files).selectExpr(*RESPONSE_KEY, "true")
    )
    files = file_records.groupBy(*RESPONSE_KEY).agg(
        expr("any(is_listed) AS is_listed"), expr("any(NOT is_listed) AS was_imported")
    )
    file_states = files.join(
        workspace.tracked_files.read(), RESPONSE_KEY, "full"
    ).fillna(False, ["is_listed"])
    workspace.tracked_files.commit(
        file_states.where("is_listed <> coalesce(is_present, was_imported)").selectExpr(
            *RESPONSE_KEY,
            "is_listed AS is_present",
            f"if(is_listed, withdrawn_before, {workspace.run_no}) AS withdrawn_before",
            "NOT is_listed OR awaits_redo IS TRUE AS awaits_redo",
        )
    )


def _save_replies(workspace: Workspace, companies: DataFrame, folder: str) -> DataFrame:
    """Write the missing files for the companies' current responses and return the keys written."""
    existing_keys = with_response_key(workspace.response_files).select(*RESPONSE_KEY)
    unsaved = workspace.replies(companies).join(
        existing_keys, RESPONSE_KEY, "left_anti"
    )
    latest = materialize(
        best_row(unsaved, RESPONSE_KEY, struct("saved_at", "commit_no"))
    )
    file_chunks = latest.select(
        response_file_name().alias("file_name"), lit(0).alias("position"), "content"
    )
    write_folder(file_chunks.withColumnRenamed("content", "text"), folder)
    return latest.select(*RESPONSE_KEY)


def reprocess_deleted(
    spark: SparkSession,
    workspace_folder: str,
    response_folder: str,
    registry: AnyRegistry,
    responder: Responder,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Reprocess companies whose response files were deleted, and return their outcomes and ``deleted`` stages.

    Each company runs through all stages with its own model, reusing existing files and calling the model for missing
    ones. The panel is only replaced by a successfully formatted answer. A deleted response is never reused, even if
    the new call fails; in that case the next run retries the company. A company that is not in the registry, or whose
    model has no price, is ``refused``. All work is derived from the folder and the stored state, so an interrupted
    job can safely be restarted.
    """
    # Snapshot the file listing first, because the job itself writes to the folder.
    files = with_contents(materialize(list_files(spark, response_folder)))
    workspace = Workspace(spark, workspace_folder, files)
    workspace.begin_run()
    _track_file_changes(workspace)

    pending = workspace.tracked_files.read().where("awaits_redo")
    affected = materialize(
        validate_refresh_requests(pending, registry.companies(), study)
        .groupBy(*PANEL_KEY)
        .agg(
            expr("sort_array(collect_set(stage)) AS deleted"),
            expr("max(reason) AS reason"),
        )
    )
    plan = with_output_flags(
        affected.where("reason IS NULL"), workspace.outputs()
    ).selectExpr(
        *PANEL_KEY,
        "NOT has_research AS needs_research",
        "NOT has_structure AS needs_structure",
    )
    outcomes = advance(workspace, registry, materialize(plan), responder, study)
    refused = affected.where("reason IS NOT NULL").selectExpr(
        "*", "'refused' AS status", "0 AS calls", "0 AS panel_rows"
    )
    outcomes = outcomes.unionByName(workspace.outcomes.commit(refused))

    saved = _save_replies(workspace, affected, response_folder).withColumn(
        "is_saved", lit(True)
    )
    tracked = workspace.tracked_files.read(matching=affected.select(*PANEL_KEY)).join(
        saved, RESPONSE_KEY, "full"
    )
    workspace.tracked_files.commit(
        tracked.join(outcomes, PANEL_KEY).selectExpr(
            *RESPONSE_KEY,
            "coalesce(is_saved, is_present) AS is_present",
            "withdrawn_before",
            "awaits_redo IS TRUE AND status IN ('research_failed', 'structure_failed') AS awaits_redo",
        )
    )
    return affected.select(*PANEL_KEY, "deleted").join(outcomes, PANEL_KEY)
