"""Tests that streaming results are unaffected by arrival order, batching, redelivery or a mid-batch failure."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ownerline.queries import streams as queries
from ownerline.sources.tables import read_table, stream_table
from ownerline.streaming import job as stream_job
from ownerline.streaming.calls import (
    HourlySpendJob,
    RefreshStatusJob,
    StoreResponsesJob,
)
from ownerline.streaming.dictionary import NameDictionaryJob
from ownerline.streaming.panels import ConsolidatePanelsJob, FormatPanelsJob
from ownerline.streaming.sessions import CompanySessionsJob
from tests.brute_force import panel_files
from tests.brute_force import responses as slow
from tests.support import arrow_table, assert_same_rows, collect_tuples

TABLES = ["awkward-1"]


def run_with_interrupted_commit(
    spark,
    input_dir: Path,
    tables,
    create_job,
    *table_names: str,
    redeliver: bool = True,
):
    """Stream the tables in two randomly ordered batches and return the job after a failure and restart.

    The second batch fails after its output is written but before Spark commits it to the checkpoint.
    """
    rng, job = random.Random(0), create_job()
    shuffled_tables = {
        name: rng.sample(tables[name], len(tables[name])) for name in table_names
    }

    def deliver_batch(part: int) -> list:
        for name, rows in shuffled_tables.items():
            redelivered_rows = rows[::6] if part and redeliver else []
            (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows[part::2] + redelivered_rows),
                input_dir / f"{name}.parquet" / f"{part}.parquet",
            )
        return [stream_table(spark, str(input_dir), name) for name in table_names]

    def derive_and_fail(batch_df, batch_id, derive=job.derive):
        derive(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.catch_up(*deliver_batch(0))
    job.derive, streams = derive_and_fail, deliver_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(*streams)
    restarted_job = create_job()
    restarted_job.catch_up(*streams)
    return restarted_job


def test_store_responses(spark, tables, tmp_path):
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: StoreResponsesJob(spark, f"{tmp_path}/job"),
        "model_calls",
    )
    assert_same_rows(job.result(), tables.sql(queries.STREAM_STORE_RESPONSES_SQL))
    failed_calls = {
        (call["call_id"], call["error"])
        for call in tables["model_calls"]
        if call["error"] is not None
    }
    assert collect_tuples(job.rejects.read(), "call_id", "error") == sorted(
        failed_calls
    )


def test_hourly_spend(spark, tables, tmp_path):
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: HourlySpendJob(spark, f"{tmp_path}/job"),
        "model_calls",
    )
    assert_same_rows(job.result(), tables.sql(queries.STREAM_HOURLY_SPEND_SQL))


def test_company_sessions(spark, tables, tmp_path):
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: CompanySessionsJob(spark, f"{tmp_path}/job"),
        "model_calls",
    )
    assert_same_rows(job.result(), tables.sql(queries.STREAM_COMPANY_SESSIONS_SQL))


def test_refresh_status(spark, tables, tmp_path):
    inputs = ("refresh_requests", "model_calls")
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: RefreshStatusJob(spark, f"{tmp_path}/job"),
        *inputs,
    )
    assert_same_rows(job.result(), tables.sql(queries.STREAM_REFRESH_STATUS_SQL))


def test_name_dictionary_with_compaction(spark, tables, tmp_path, monkeypatch):
    def create_job():
        return NameDictionaryJob(spark, f"{tmp_path}/job")

    monkeypatch.setattr(stream_job, "BATCHES_PER_COMPACTION", 2)
    job = run_with_interrupted_commit(
        spark, tmp_path, tables, create_job, "ownership_names", redeliver=False
    )
    assert_same_rows(job.result(), tables.sql(queries.STREAM_NAME_DICTIONARY_SQL))
    assert len(job.dictionary.folders()) == 1


def test_format_panels(spark, tables, tmp_path):
    formatter = slow.PanelFormatter(tables)
    expected_panels = {}
    expected_rejects = set()
    for call in sorted(tables["model_calls"], key=lambda call: call["call_id"]):
        if call["stage"] == "json" and call["error"] is None:
            key = (call["bvd_id"], call["model"])
            try:
                expected_panels[key] = [
                    row | {"call_id": call["call_id"]} for row in formatter(*key, call)
                ]
            except slow.RejectedAnswerError as exc:
                expected_rejects.add((call["call_id"], exc.reason))
    static_dfs = [
        read_table(spark, tables.folder, name)
        for name in ("firm_years", "ownership_names")
    ]
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: FormatPanelsJob(spark, f"{tmp_path}/job", *static_dfs),
        "model_calls",
    )
    for result_df in (job.result(), queries.stream_format_panels(spark, tables.folder)):
        assert_same_rows(
            result_df, [row for rows in expected_panels.values() for row in rows]
        )
    assert collect_tuples(job.rejects.read(), "call_id", "reason") == sorted(
        expected_rejects
    )


def test_consolidate_panels(spark, tables, tmp_path):
    expected_rows = panel_files.consolidate_files(tables)
    groups = defaultdict(list)
    for row in expected_rows:
        key = slow.file_key(row["file_name"], ("panel.csv",))
        groups[key[1] if key else "unknown", row["year"]].append(row)
    expected_totals = [
        {
            "model": model,
            "year": year,
            "files": len({row["file_name"] for row in group}),
            "panel_rows": len(group),
            "companies": len({row["bvd_id"] for row in group} - {None}),
            "owned_rows": sum(bool(row["parent_company_name_orbis"]) for row in group),
            "resolved_rows": sum(
                bool(row["parent_company_name_orbis"] and row["parent_bvd_id"])
                for row in group
            ),
        }
        for (model, year), group in groups.items()
    ]
    job = run_with_interrupted_commit(
        spark,
        tmp_path,
        tables,
        lambda: ConsolidatePanelsJob(spark, f"{tmp_path}/job"),
        "panel_files",
    )
    for result_df in (
        job.result(),
        queries.stream_consolidate_panels(spark, tables.folder),
    ):
        assert_same_rows(result_df, expected_totals)
    assert_same_rows(job.panel(), expected_rows)
    malformed_files = [
        (name, status)
        for name, status, _ in panel_files.parse_csv_files(tables)
        if status != "ok"
    ]
    assert collect_tuples(job.quarantine.read(), "file_name", "status") == sorted(
        malformed_files
    )
