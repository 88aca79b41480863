import re
from collections import defaultdict
from datetime import datetime, timedelta

from ownerline.operators.responses import compute_response_costs, with_response_key
from ownerline.plans.formatting import reprocess_replaced
from ownerline.plans.registry import Registry
from ownerline.plans.responses import import_responses, merge_calls
from ownerline.plans.workspace import Workspace
from ownerline.queries import responses as queries
from ownerline.queries.steps import get_stored_responses
from ownerline.schemas import BAD_FILES_SCHEMA, RESPONSE_KEY
from tests.brute_force import responses as slow
from tests.support import (
    BASE_TIMESTAMP,
    make_answer_response,
    make_answer_row,
    assert_same_rows,
    frame,
    response,
    make_response_file,
    collect_tuples,
)


def _has_response(envelope) -> bool:
    return isinstance(slow.get_nested(envelope, "response"), dict)


def _parse_saved_at(envelope):
    timestamp = str(envelope.get("timestamp"))
    try:
        return (
            datetime.fromisoformat(timestamp)
            if re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?", timestamp)
            else None
        )
    except ValueError:
        return None


def test_import_reports_every_file(spark, tables):
    expected = []
    for file in tables["response_files"]:
        key = slow.file_key(file["file_name"])
        envelope = slow.parse_json(file["content"])
        error_conditions = {
            "bad_name": not key,
            "unreadable": not isinstance(envelope, dict),
            "no_response": not _has_response(envelope),
        }
        status = next(
            (error for error, applies in error_conditions.items() if applies), "ok"
        )
        envelope = envelope if status == "ok" else {}
        output = slow.get_nested(envelope, "response", "output")
        metadata = {
            "saved_at": _parse_saved_at(envelope),
            "output_items": len(output) if isinstance(output, list) else None,
        }
        key_fields = dict(zip(RESPONSE_KEY, key or [None] * 3))
        expected.append(
            {"file_name": file["file_name"], "status": status}
            | key_fields
            | metadata
            | slow.usage(envelope)
        )
    assert_same_rows(queries.import_responses(spark, tables.folder), expected)


def test_valid_files_are_stored_verbatim(spark, tables):
    expected = [
        dict(zip(RESPONSE_KEY, key))
        | {"saved_at": file["modified_at"], "content": file["content"]}
        for file in tables["response_files"]
        if (key := slow.file_key(file["file_name"]))
        and _has_response(slow.parse_json(file["content"]))
    ]
    assert_same_rows(get_stored_responses(spark, tables.folder), expected)


def test_response_text(spark, tables):
    expected = [
        dict(zip(RESPONSE_KEY, key))
        | {
            "first_pos": next(
                (
                    pos
                    for pos, text in enumerate(slow.texts(envelope))
                    if text is not None
                ),
                None,
            ),
            "first_text": slow.first_text(envelope),
            "second_text": slow.get_nested(slow.texts(envelope), 1),
        }
        for key, envelope in slow.envelopes(tables).items()
    ]
    assert_same_rows(queries.extract_response_text(spark, tables.folder), expected)


def test_token_cost(spark, tables):
    expected = [
        dict(zip(RESPONSE_KEY, key))
        | {name: count or 0 for name, count in slow.usage(envelope).items()}
        | {"cost_usd": slow.cost(key[1], envelope)}
        for key, envelope in slow.envelopes(tables).items()
        if _has_response(envelope)
    ]
    assert_same_rows(queries.compute_token_cost(spark, tables.folder), expected)


def test_cached_tokens_are_billed_in_addition_to_input_tokens(spark):
    body = response(
        "text", input_tokens=20_000, cached_tokens=4_000, output_tokens=16_500
    )
    files_df = frame(
        spark,
        "response_files",
        [
            make_response_file("A", "json", body),
            make_response_file("A", "json", body, "other"),
        ],
    )
    assert collect_tuples(
        compute_response_costs(with_response_key(files_df)), "model", "cost_usd"
    ) == [("gpt-5", 0.1905), ("other", None)]


def test_upsert_keeps_latest_successful_response(spark, tables):
    versions = defaultdict(dict)
    for file in tables["response_files"]:
        key = slow.file_key(file["file_name"])
        envelope = slow.parse_json(file["content"])
        if key and _has_response(envelope):
            versions[key][file["modified_at"], False, None] = envelope
    for call in tables["model_calls"]:
        if call["error"] is None:
            versions[call["bvd_id"], call["model"], call["stage"]][
                call["logged_at"], True, call["call_id"]
            ] = call
    expected = []
    for key, candidates in versions.items():
        saved_at, is_call, call_id = latest_version = max(candidates)
        had_file = not all(from_call for _, from_call, _ in candidates)
        expected.append(
            dict(zip(RESPONSE_KEY, key))
            | {
                "action": (
                    "kept" if not is_call else "updated" if had_file else "inserted"
                ),
                "versions": len(candidates),
            }
            | {
                "saved_at": saved_at,
                "call_id": call_id,
                "output_tokens": slow.usage(candidates[latest_version])[
                    "output_tokens"
                ],
            }
        )
    assert_same_rows(queries.upsert_responses(spark, tables.folder), expected)


def test_import_and_merge_are_idempotent(spark, tmp_path):
    # Synthetic files; the second is intentionally truncated.
    valid_file = make_response_file("A", "websearch", response("from the file"))
    files_df = frame(
        spark,
        "response_files",
        [valid_file, {"file_name": "B_gpt-5_json.json", "content": '{"respo'}],
    )
    call = {
        "bvd_id": "A",
        "model": "gpt-5",
        "stage": "websearch",
        "response": response("from the call"),
    }
    calls_df = frame(
        spark,
        "model_calls",
        [call | {"logged_at": BASE_TIMESTAMP + timedelta(hours=1)}],
    )
    workspace = Workspace(spark, str(tmp_path))

    for _ in range(2):
        import_responses(workspace, files_df)
        assert collect_tuples(workspace.responses.read(), "content") == [
            (valid_file["content"],)
        ]
        assert collect_tuples(
            workspace.table("rejected_files", BAD_FILES_SCHEMA).read()
        ) == [("B_gpt-5_json.json", "unreadable", '{"respo')]
    for action in ("updated", "kept"):
        assert collect_tuples(
            merge_calls(workspace, calls_df), "action", "call_id"
        ) == [(action, 1)]
        assert workspace.responses.read().count() == 2
    assert "from the call" in workspace.current_responses("websearch").first().content


def test_replaced_file_reprocesses_company_and_clears_reject(spark, tmp_path):
    def ingest_answers(*answers: tuple) -> list[tuple]:
        files = [
            make_response_file(
                bvd_id,
                "json",
                (
                    make_answer_response(make_answer_row(GUO=owner))
                    if owner
                    else response("Sorry.")
                ),
            )
            | {"modified_at": BASE_TIMESTAMP + timedelta(days=day)}
            for bvd_id, day, owner in answers
        ]
        return collect_tuples(
            reprocess_replaced(
                workspace, registry, frame(spark, "response_files", files)
            ).panels,
            "bvd_id",
        )

    firms_df = frame(
        spark, "firm_years", [{"bvd_id_number": bvd_id} for bvd_id in "ABC"]
    )
    registry = Registry(
        firms_df, frame(spark, "control_links", []), frame(spark, "ownership_names", [])
    )
    workspace = Workspace(spark, str(tmp_path))
    # Synthetic answers; those without an owner are intentionally invalid.
    assert ingest_answers(("A", 1, None), ("B", 1, "Old"), ("C", 1, "Old")) == [
        ("B",),
        ("C",),
    ]
    for expected_formatted in ([("A",)], []):
        assert (
            ingest_answers(("A", 2, "New"), ("B", 2, None), ("C", 0, "Older"))
            == expected_formatted
        )
        assert collect_tuples(workspace.panels.read(), "bvd_id", "guo") == [
            ("A", "New"),
            ("B", "Old"),
            ("C", "Old"),
        ]
        assert collect_tuples(workspace.rejects.read(), "bvd_id", "reason") == [
            ("B", "no_answer")
        ]
        assert workspace.responses.read().count() == 5


def test_only_jobs_set_session_config_and_duplicate_json_key_uses_last_value(
    spark, settings, tmp_path
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    content = '{"response": null, "response": {"usage": {"input_tokens": 7}}}'
    files_df = frame(
        spark,
        "response_files",
        [{"file_name": "A_gpt-5_json.json", "content": content}],
    )
    compute_response_costs(with_response_key(files_df))
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert collect_tuples(
        import_responses(Workspace(spark, str(tmp_path)), files_df), "input_tokens"
    ) == [(7,)]
