"""Tests for reprocessing companies whose response files were deleted. All responses are synthetic."""

import json

import pytest

from ownerline.plans import deletions
from ownerline.plans.formatting import reprocess_replaced
from ownerline.plans.registry import Registry
from ownerline.plans.responders import ReplayResponder
from ownerline.plans.workspace import Workspace
from tests.support import (
    make_answer_response,
    make_answer_row,
    frame,
    response,
    make_response_file,
    collect_tuples,
)


def test_deleted_responses_are_invalidated_and_refetched_once(
    spark, tmp_path, monkeypatch
):
    firms_df = frame(
        spark, "firm_years", [{"bvd_id_number": bvd_id} for bvd_id in ("A*", "B", "C")]
    )
    registry = Registry(
        firms_df, frame(spark, "control_links", []), frame(spark, "ownership_names", [])
    )
    responses_by_stage = {
        "websearch": response("A report."),
        "json": make_answer_response(make_answer_row(year=1995, GUO="Old")),
    }
    files = [
        make_response_file(bvd_id, stage, responses_by_stage[stage])
        for bvd_id in ("A*", "B", "C", "Z")
        for stage in responses_by_stage
    ]
    workspace = Workspace(spark, f"{tmp_path}/state")
    responses_dir = tmp_path / "responses"
    reprocess_replaced(workspace, registry, frame(spark, "response_files", files))
    responses_dir.mkdir()
    for file in files:
        if file["file_name"].startswith("C") or file["file_name"].endswith(
            "websearch.json"
        ):
            (responses_dir / file["file_name"]).write_text(file["content"])

    def reprocess(owner: str, *replay_ids: str) -> list[tuple]:
        call_fields = {
            "model": "gpt-5",
            "stage": "json",
            "response": make_answer_response(make_answer_row(year=1995, GUO=owner)),
        }
        responder = ReplayResponder(
            frame(
                spark,
                "model_calls",
                [{"bvd_id": bvd_id, **call_fields} for bvd_id in replay_ids],
            )
        )
        outcomes_df = deletions.reprocess_deleted(
            spark, workspace.folder, str(responses_dir), registry, responder
        )
        return collect_tuples(outcomes_df, "bvd_id", "deleted", "status", "calls")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deletions, "_save_replies", lambda *args: 1 / 0)
        reprocess("New", "A*")
    assert reprocess("Never asked", "A*") == [
        ("A*", ["json"], "formatted", 0),
        ("B", ["json"], "structure_failed", 1),
        ("Z", ["json"], "refused", 0),
    ]
    assert collect_tuples(workspace.panels.read(), "bvd_id", "guo") == [
        ("A*", "New"),
        ("B", "Old"),
        ("C", "Old"),
    ]
    assert collect_tuples(workspace.current_responses("json"), "bvd_id") == [
        ("A*",),
        ("C",),
    ]
    saved_envelope = json.loads((responses_dir / "A*_gpt-5_json.json").read_text())
    assert (
        saved_envelope["timestamp"]
        and "New" in saved_envelope["response"]["output"][1]["content"][0]["text"]
    )

    (responses_dir / "A*_gpt-5_json.json").unlink()
    assert reprocess("Newer", "A*", "B", "C") == [
        ("A*", ["json"], "formatted", 1),
        ("B", ["json"], "formatted", 1),
    ]
    assert collect_tuples(workspace.panels.read(), "bvd_id", "guo") == [
        ("A*", "Newer"),
        ("B", "Newer"),
        ("C", "Old"),
    ]
    pending_or_missing_df = workspace.tracked_files.read().where(
        "awaits_redo OR NOT is_present"
    )
    assert collect_tuples(pending_or_missing_df, "bvd_id", "awaits_redo") == [
        ("Z", False)
    ]
