"""Compare enrichment jobs replayed from the call log with a reference that processes one company at a time."""

import math
from collections import Counter, defaultdict

from ownerline.queries import enrichment as queries
from ownerline.queries.master import BUILD_MASTER_SQL
from ownerline.queries.steps import get_failed_companies
from ownerline.schemas import PANEL_SCHEMA, TOKEN_COUNT_COLUMNS
from ownerline.settings import CSV_NULL_TOKENS, PRICES
from tests.brute_force import responses as slow
from tests.brute_force.panel_files import consolidate_files
from tests.brute_force.runs import RunSimulator
from tests.support import assert_same_rows, collect_tuples

TABLES = ["awkward-1"]


def test_structure_research(spark, tables):
    simulator, expected = RunSimulator(tables), []
    master_row_counts = Counter(row["bvd_id"] for row in tables.sql(BUILD_MASTER_SQL))
    for bvd_id in simulator.companies:
        research_key, answer_key = (
            (bvd_id, "gpt-5", stage) for stage in ("websearch", "json")
        )
        if research_key not in simulator.stored:
            continue
        row = {"bvd_id": bvd_id} | dict.fromkeys(
            ["call_id", "context_rows", "answer_text", "cost_usd"]
        )
        skip_conditions = {
            "skipped": (bvd_id, "gpt-5") in simulator.old_panels,
            "reused": answer_key in simulator.stored,
            "no_text": slow.first_text(simulator.stored[research_key]) is None,
        }
        row["outcome"] = next(
            (outcome for outcome, applies in skip_conditions.items() if applies),
            "failed",
        )
        if row["outcome"] == "failed":
            reply = simulator.replies.get(
                answer_key, {"call_id": None, "error": "no_reply"}
            )
            row |= {
                "call_id": reply["call_id"],
                "context_rows": master_row_counts[bvd_id],
            }
            if reply["error"] is None:
                row |= {
                    "outcome": "stored",
                    "answer_text": slow.get_nested(slow.texts(reply), 1),
                }
                row |= {"cost_usd": slow.cost("gpt-5", reply)}
        expected.append(row)
    assert_same_rows(queries.structure_research(spark, tables.folder), expected)


def test_run_incremental(spark, tables):
    simulator = RunSimulator(tables)
    pending = set(simulator.pending())
    skipped = {"status": "skipped", "calls": 0, "panel_rows": 0}
    expected = [
        simulator.advance(bvd_id) if bvd_id in pending else skipped | {"bvd_id": bvd_id}
        for bvd_id in simulator.companies
    ]
    assert_same_rows(queries.run_incremental(spark, tables.folder), expected)


def test_failed_companies_have_a_reason(spark, tables):
    simulator = RunSimulator(tables)
    failed_df = get_failed_companies(spark, tables.folder)
    outcomes = [simulator.advance(bvd_id) for bvd_id in simulator.pending()]
    expected = [
        (row["bvd_id"], row["status"], row["calls"])
        for row in outcomes
        if row["status"] != "formatted"
    ]
    assert (
        collect_tuples(
            failed_df.where("reason IS NOT NULL"), "bvd_id", "status", "calls"
        )
        == expected
    )


def test_cost_report_includes_only_current_run_calls(spark, tables):
    simulator = RunSimulator(tables)
    totals = defaultdict(Counter, {(0, None, None): Counter()})
    statuses = {
        bvd_id: simulator.advance(bvd_id)["status"] for bvd_id in simulator.pending()
    }
    count_columns = ["calls", "failed_calls", *TOKEN_COUNT_COLUMNS]
    defaults = dict.fromkeys(count_columns, 0) | dict.fromkeys(
        ["cost_usd", "wasted_usd", "elapsed_s"], 0.0
    )
    for bvd_id, model, stage in simulator.called:
        reply = simulator.replies.get(
            (bvd_id, model, stage), {"error": "no_reply", "elapsed_s": None}
        )
        billed_reply, elapsed_s = reply if reply["error"] is None else {}, reply[
            "elapsed_s"
        ] or 0.0
        call_metrics = {
            name: count or 0 for name, count in slow.usage(billed_reply).items()
        } | {
            "calls": 1,
            "failed_calls": int(not billed_reply),
            "cost_usd": slow.cost(model, billed_reply),
            "wasted_usd": slow.cost(model, billed_reply)
            * (statuses[bvd_id] != "formatted"),
            "elapsed_s": 0.0 if math.isnan(elapsed_s) else elapsed_s,
        }
        for key in ((2, stage, bvd_id), (1, stage, None), (0, None, None)):
            totals[key].update(call_metrics)
    expected = [
        dict(zip(("level", "stage", "bvd_id"), key)) | defaults | dict(sums)
        for key, sums in totals.items()
    ]
    assert_same_rows(queries.report_run_cost(spark, tables.folder), expected)


def test_run_from_master_csv_produces_same_panels_except_null_tokens(spark, tables):
    simulator = RunSimulator(tables)
    master_row_counts = Counter(row["bvd_id"] for row in tables.sql(BUILD_MASTER_SQL))
    simulator.format.names = {
        key: None if name in CSV_NULL_TOKENS else name
        for key, name in simulator.format.names.items()
    }
    for bvd_id in set(simulator.pending()) - set(CSV_NULL_TOKENS):
        simulator.advance(bvd_id)
    expected = [
        row | {"context_rows": master_row_counts[row["bvd_id"]]}
        for rows in simulator.new_panels.values()
        for row in rows
    ]
    assert_same_rows(queries.run_from_master_csv(spark, tables.folder), expected)


def test_limited_runs_resume(spark, tables):
    simulator = RunSimulator(tables)
    expected = [
        simulator.advance(bvd_id) | {"run_no": run_no}
        for run_no in (1, 2, 3)
        for bvd_id in simulator.pending()[:25]
    ]
    assert_same_rows(queries.run_limited_batches(spark, tables.folder), expected)


def test_refresh_companies(spark, tables):
    simulator = RunSimulator(tables)
    requested_stages = defaultdict(set)
    expected = []
    for request in tables["refresh_requests"]:
        model = "gpt-5" if request["model"] is None else request["model"]
        if (
            request["bvd_id"] in simulator.format.names
            and request["stage"] in ("websearch", "json")
            and model in PRICES
        ):
            requested_stages[request["bvd_id"], model].add(request["stage"])
    for key, stages in requested_stages.items():
        outcome = simulator.advance(*key, redo=stages)
        flags = {
            "redo_research": "websearch" in stages,
            "redo_structure": "json" in stages,
        }
        replaced = outcome["status"] == "formatted" and key in simulator.old_panels
        expected.append(outcome | flags | {"model": key[1], "replaced": replaced})
    assert_same_rows(queries.refresh_companies(spark, tables.folder), expected)


def test_build_release(spark, tables):
    simulator = RunSimulator(tables)
    for bvd_id in simulator.pending():
        simulator.advance(bvd_id)
    new_rows = [
        {"file_name": f"{bvd_id}_{model}_panel.csv", "row_pos": row_pos, "is_new": True}
        | {
            name: None if row[name] in CSV_NULL_TOKENS else row[name]
            for name in PANEL_SCHEMA
        }
        for (bvd_id, model), rows in simulator.new_panels.items()
        for row_pos, row in enumerate(rows)
    ]
    old_rows = [row | {"is_new": False} for row in consolidate_files(tables)]
    assert_same_rows(queries.build_release(spark, tables.folder), old_rows + new_rows)
