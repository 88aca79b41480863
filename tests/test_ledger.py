from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit

from ownerline.plans.workspace import Workspace
from ownerline.session import run_concurrently
from ownerline.sources import storage
from ownerline.sources.ledger import Ledger
from ownerline.sources.scratch import MaterializedTable, get_shared_folder
from tests.support import get_final_plan, collect_tuples


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger(spark, str(tmp_path), {"key": "string", "value": "int"}, keys=["key"])


def _rows(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS given(key, value)")


def test_commit_replaces_all_rows_per_key_and_compaction_preserves_data(spark, ledger):
    assert collect_tuples(ledger.read()) == []
    ledger.commit(_rows(spark, "('a', 1), ('a', 2), ('b', 3), (NULL, 4)"))
    snapshot_df = ledger.read()
    ledger.commit(_rows(spark, "('a', 5), (NULL, 6)"))
    assert snapshot_df.count() == ledger.read(until=1).count() == 4
    for _ in range(2):
        assert collect_tuples(ledger.read()) == [(None, 6), ("a", 5), ("b", 3)]
        assert collect_tuples(ledger.history(since=1), "value") == [(5,), (6,)]
        ledger.compact()
    assert len(ledger.folders()) == 1 and ledger.next_number() == 2


def test_ignores_incomplete_and_replayed_commits(spark, ledger):
    ledger.commit(_rows(spark, "('a', 1)"))
    incomplete_writer = (
        _rows(spark, "('a', 2)").withColumn("commit_no", lit(1).cast("bigint")).write
    )
    incomplete_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{ledger.path}/000000001-rows-0")
    assert (
        collect_tuples(ledger.commit(_rows(spark, "('a', 3)"), number=0))
        == collect_tuples(ledger.read())
        == [("a", 1)]
    )
    assert (
        collect_tuples(ledger.commit(_rows(spark, "('a', 4)")))
        == collect_tuples(ledger.read())
        == [("a", 4)]
    )


def test_appender_commits_without_relisting_table(spark, ledger, monkeypatch):
    ledger.commit(_rows(spark, "('a', 0)"))
    append = ledger.appender()
    with monkeypatch.context() as patch:
        patch.setattr(storage, "names_in", pytest.fail)
        run_concurrently(
            spark, *[partial(append, _rows(spark, f"('{key}', 1)")) for key in "abc"]
        )
    assert (
        collect_tuples(ledger.read()) == [("a", 1), ("b", 1), ("c", 1)]
        and ledger.next_number() == 4
    )


def test_commit_checks_only_latest_success_marker(spark, ledger, tmp_path, monkeypatch):
    for commit_no in range(2000):
        (commit_dir := tmp_path / f"{commit_no:09d}-rows-0").mkdir()
        (commit_dir / "_SUCCESS").touch()
    checked_paths, exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda session, path: checked_paths.append(path) or exists(session, path),
    )
    assert collect_tuples(ledger.commit(_rows(spark, "('a', 1)"))) == [("a", 1)]
    assert ledger.next_number() == 2001 and len(checked_paths) == 2


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    assert (
        storage.names_in(spark, str(tmp_path))
        == storage.names_in(spark, f"{tmp_path}/absent")
        == []
    )
    names = ["IN*1.csv", "a, b", "line\nbreak", "per%20cent", "trailing "]
    for name in names:
        (tmp_path / name).touch()
    assert storage.names_in(spark, str(tmp_path)) == names


def test_filter_on_sort_column_uses_data_skipping(spark, tmp_path):
    ledger = Ledger(
        spark, str(tmp_path), {"key": "string", "value": "int"}, sorted_by=["key"]
    )
    for _ in range(2):
        ledger.commit(
            spark.range(0, 200_000, 1, 1).selectExpr(
                "string(id % 4) AS key", "id AS value"
            )
        )
    for _ in range(2):
        result_df = ledger.read().where("key = '1'")
        assert len(result_df.collect()) == 100_000
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 200_000
        ledger.compact()


def test_key_lookup_avoids_full_table_scan(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    ledger = Ledger(
        spark, str(tmp_path), {"key": "string", "value": "int"}, lookup=["key"]
    )
    ledger.commit(spark.range(400_000).selectExpr("string(id) AS key", "id AS value"))
    ledger.commit(_rows(spark, "('7', -7)"))
    for _ in range(2):
        result_df = ledger.read(
            matching=spark.range(7, 19).selectExpr("string(id) AS key")
        )
        assert sorted(row.value for row in result_df.collect()) == [-7, *range(7, 19)]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 80_000
        ledger.compact()


def test_compaction_merges_only_recent_small_commits(spark, tmp_path):
    ledger = Ledger(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        partitions={"key": "left(key, 1)"},
    )
    ledger.commit(spark.range(50_000).selectExpr("'large' AS key", "hash(id) AS value"))
    retained_folders = ledger.folders()
    for start in (1, 4):
        for value in range(start, start + 3):
            ledger.compact(beyond=2, settled_bytes=100_000)
            ledger.commit(_rows(spark, f"('small', {value})"))
        assert len(ledger.folders()) == len(retained_folders) + 3
        ledger.compact(beyond=2, settled_bytes=100_000)
        assert ledger.folders()[:-1] == retained_folders
        retained_folders = ledger.folders()
    assert collect_tuples(ledger.history(since=3), "commit_no", "value") == [
        (i, i) for i in range(3, 7)
    ]
    assert (
        ledger.read().count(),
        ledger.read(until=6).count(),
        ledger.next_number(),
    ) == (50_006, 50_005, 7)


def test_filtered_response_reads_prune_partitions(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    models = ["gpt-5", "gpt-5-mini", "", "Ünsafe/" * 50]
    responses_df = spark.range(200).selectExpr(
        "string(id) AS bvd_id", "explode(array('websearch', 'json')) AS stage"
    )
    workspace.responses.commit(responses_df.withColumn("model", explode(lit(models))))
    unpartitioned_ledger = Ledger(
        spark, workspace.responses.path, workspace.responses.schema
    )
    unpartitioned_ledger.commit(
        spark.sql("SELECT 'older layout' AS bvd_id, 'gpt-5' AS model, 'json' AS stage")
    )

    def corrupt_partitions(pattern: str, exclude: str = "") -> None:
        for file in tmp_path.glob(f"responses/commit=*/{pattern}/*.parquet"):
            if file.parent.name != exclude:
                file.write_bytes(b"opening this fails")

    corrupt_partitions("stage_part=websearch/*/*")
    counts_df = workspace.current_responses("json").groupBy("model").count()
    assert dict(collect_tuples(counts_df)) == dict.fromkeys(models, 200) | {
        "gpt-5": 201
    }
    for partition_value in ("gpt-5-mini", "other"):
        corrupt_partitions(f"*/model_part={partition_value}/*")
    assert workspace.current_responses("json", model="gpt-5").count() == 201
    keys_df = spark.sql("SELECT '7' AS bvd_id, 'gpt-5' AS model")
    corrupt_partitions(
        "*/*/*",
        exclude=keys_df.selectExpr("'bvd_id_part=' || pmod(hash(bvd_id), 16)").first()[
            0
        ],
    )
    result_df = workspace.current_responses("json", keys_df)
    assert collect_tuples(result_df, "bvd_id") == [
        ("7",)
    ] and "PartitionFilters: [" in get_final_plan(result_df)


def test_stage_filter_lists_only_matching_partition(spark, tmp_path):
    responses = Workspace(spark, str(tmp_path)).responses
    response_df = spark.sql("SELECT 'A' AS bvd_id, 'gpt-5' AS model")
    for stages in (["websearch", "json"], ["websearch"]):
        responses.commit(response_df.withColumn("stage", explode(lit(stages))))
    result_df = responses.history(stage="json")
    assert collect_tuples(result_df, "stage", "commit_no") == [("json", 0)]
    assert ["/stage_part=json/" in file for file in result_df.inputFiles()] == [True]
    assert responses.history(stage="json", model="gpt-5-mini").collect() == []


def test_materialized_table_collects_metrics_on_write(spark):
    table = MaterializedTable(spark.range(10), small="count_if(id < 3)")
    assert (table.rows, table.measured["small"], table.frame.count()) == (10, 3, 10)
    assert MaterializedTable(spark.range(10).limit(0)).rows == 0


def _fake_spark_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            _fake_spark_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_fake_spark_session({}))
