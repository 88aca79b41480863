"""Tests that retrying a partially completed task neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext

from ownerline.sources.csv_files import read_csv, write_csv
from ownerline.sources.ledger import publish_table
from ownerline.sources.scratch import MaterializedTable
from ownerline.sources.stata import read_stata, write_stata
from tests.support import collect_tuples

ROWS = [(place,) for place in range(200)]


@pytest.fixture
def dying(spark, settings):
    """Return a DataFrame whose tasks emit some rows and then fail, on their first attempt only."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped on purpose")
            yield batch

    return (
        spark.range(len(ROWS), numPartitions=2)
        .selectExpr("int(id) AS place")
        .mapInArrow(fail_once, "place int")
    )


def test_exports_are_correct_after_task_retry(spark, dying, tmp_path):
    write_csv(dying, f"{tmp_path}/csv", rows_per_file=20)
    write_stata(dying, f"{tmp_path}/stata", bytes_per_file=1)
    assert collect_tuples(read_csv(spark, f"{tmp_path}/csv", {"place": "int"})) == ROWS
    assert (
        collect_tuples(read_stata(spark, f"{tmp_path}/stata", {"place": "int"})) == ROWS
    )


def test_tables_and_row_counts_are_correct_after_task_retry(dying, tmp_path):
    materialized = MaterializedTable(dying)
    assert materialized.rows == len(ROWS)
    assert (
        collect_tuples(materialized.frame)
        == collect_tuples(publish_table(dying, str(tmp_path)))
        == ROWS
    )
