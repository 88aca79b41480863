"""Tests that a micro-batch of 10,000 keys triggers no full table scan. All calls and names are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ownerline.sources.tables import stream_table
from ownerline.streaming.calls import RefreshStatusJob
from ownerline.streaming.dictionary import NameDictionaryJob
from ownerline.streaming.sessions import CompanySessionsJob
from tests.support import arrow_table, collect_tuples

NUM_KEYS = 10_000
# One microsecond before a daylight saving time (DST) gap in the test time zone.
START_TIME = datetime(2025, 10, 5, 1, 59, 59, 999_999)


def write_stream_input(spark, input_dir: Path, table_name: str, rows: list[dict]):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return stream_table(spark, str(input_dir), table_name)


def corrupt_files(base_dir: Path, pattern: str) -> None:
    """Overwrite matching files with invalid bytes so that any attempt to read them fails."""
    files = list(base_dir.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"spoilt on purpose")


def events(id_column: str, id_block: int, event_time: datetime) -> list[dict]:
    common_fields = {"model": "gpt-5", "stage": "json", "requested_at": event_time}
    return [
        common_fields | {id_column: id_block * NUM_KEYS + key, "bvd_id": str(key)}
        for key in range(NUM_KEYS)
    ]


def test_late_call_merges_sessions_using_only_state(spark, tmp_path):
    job = CompanySessionsJob(spark, f"{tmp_path}/job")
    end_time = START_TIME + timedelta(minutes=30)
    job.catch_up(
        write_stream_input(
            spark,
            tmp_path,
            "model_calls",
            events("call_id", 0, START_TIME) + events("call_id", 1, end_time),
        )
    )
    assert job.result().count() == 2 * NUM_KEYS
    corrupt_files(tmp_path, "job/**/*.parquet")
    job.catch_up(
        write_stream_input(
            spark,
            tmp_path,
            "model_calls",
            events("call_id", 2, START_TIME + timedelta(microseconds=1)),
        )
    )
    change_counts_df = (
        job.journal.history(since=1)
        .groupBy("first_request", "last_request", "calls")
        .count()
    )
    assert collect_tuples(change_counts_df) == [(START_TIME, end_time, 3, NUM_KEYS)]


def test_late_row_updates_name_mapping_using_only_state(spark, tmp_path):
    def make_name_rows(id_block: int, bvd_id: str) -> list[dict]:
        return [
            {
                "row_no": id_block * NUM_KEYS + n,
                "companyname": str(n),
                "bvd_id_number": bvd_id,
            }
            for n in range(NUM_KEYS)
        ]

    job = NameDictionaryJob(spark, f"{tmp_path}/job")
    job.catch_up(
        write_stream_input(
            spark,
            tmp_path,
            "ownership_names",
            make_name_rows(1, "A") + make_name_rows(2, "B"),
        )
    )
    assert collect_tuples(job.result().groupBy("bvd_id").count()) == [("B", NUM_KEYS)]
    corrupt_files(tmp_path, "job/**/*.parquet")
    job.catch_up(
        write_stream_input(spark, tmp_path, "ownership_names", make_name_rows(0, "B"))
    )
    assert collect_tuples(
        job.dictionary.history(since=1).groupBy("bvd_id", "mentions").count()
    ) == [("A", 3, NUM_KEYS)]


def test_matching_calls_to_requests_prunes_out_of_range_partitions(spark, tmp_path):
    job = RefreshStatusJob(spark, f"{tmp_path}/job")
    week = timedelta(days=7)
    requests_df = write_stream_input(
        spark, tmp_path, "refresh_requests", events("request_id", 0, START_TIME)
    )
    job.catch_up(
        requests_df,
        write_stream_input(
            spark, tmp_path, "model_calls", events("call_id", 0, START_TIME - 2 * week)
        ),
    )
    corrupt_files(tmp_path, "job/events/*/day_part=2025-09-15/*.parquet")
    corrupt_files(tmp_path, "job/refresh_status/*/*.parquet")
    job.catch_up(
        requests_df,
        write_stream_input(
            spark, tmp_path, "model_calls", events("call_id", 1, START_TIME + week)
        ),
    )
    change_counts_df = job.statuses.history(since=1).groupBy("status", "wait_s").count()
    assert collect_tuples(change_counts_df) == [
        ("served", week.total_seconds(), NUM_KEYS)
    ]
