"""Test helpers for building input tables and comparing results."""

import json
import math
from datetime import datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ownerline.schemas import (
    ANSWER_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    TOKEN_COUNT_COLUMNS,
    to_ddl,
)

BASE_TIMESTAMP = datetime(2025, 10, 1, 12)

_OUTPUT_ITEM_TYPE = pa.struct(
    {"type": pa.string(), "content": pa.list_(pa.struct({"text": pa.string()}))}
)
_RESPONSE_TYPE = pa.struct(
    {
        "output": pa.list_(_OUTPUT_ITEM_TYPE),
        "usage": pa.struct(dict.fromkeys(TOKEN_COUNT_COLUMNS, pa.int64())),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, defaulting to sequential IDs and BASE_TIMESTAMP."""
    schema = INPUT_TABLE_SCHEMAS[name]
    id_column = next(iter(schema))
    default_timestamps = {
        column: BASE_TIMESTAMP
        for column, dtype in schema.items()
        if dtype == "timestamp_ntz"
    }
    records = [
        {id_column: row_number, **default_timestamps, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {
                column: _ARROW_TYPES.get(dtype, _RESPONSE_TYPE)
                for column, dtype in schema.items()
            }
        ),
    )


def frame(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), to_ddl(INPUT_TABLE_SCHEMAS[name])
    )


class Tables:
    """A directory of Parquet input tables that can be read as Python rows or queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._rows = {}

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "Tables":
        for name in INPUT_TABLE_SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
        return cls(folder)

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self._rows:
            self._rows[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._rows[name]

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for file in Path(self.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection

    def sql(self, query: str) -> list[dict]:
        result = self._database.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""

    def sort_key(row: dict):
        values = [row[name] for name in sorted(row)]
        return repr(
            [f"{value:.5e}" if isinstance(value, float) else value for value in values]
        )

    actual = sorted(
        actual if isinstance(actual, list) else collect_dicts(actual), key=sort_key
    )
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        assert actual_row.keys() == expected_row.keys()
        if not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            raise AssertionError(
                f"{len(actual)} rows against {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
            )
    assert len(actual) == len(expected)


def make_answer_row(**cells) -> dict:
    """Build one row of a model answer, defaulting unspecified fields to null."""
    return {**dict.fromkeys(ANSWER_SCHEMA), **cells}


def response(*texts: str | None, **usage: int) -> dict:
    """Build a response with one output item per text; None produces an item with null content."""
    items = [
        {"type": "message", "content": None if text is None else [{"text": text}]}
        for text in texts
    ]
    return {"output": items, "usage": usage or None}


def make_answer_response(*rows: dict) -> dict:
    return response(None, json.dumps(rows))


def make_response_file(
    bvd_id: str, stage: str, body: dict, model: str = "gpt-5"
) -> dict:
    content = json.dumps(
        {"timestamp": BASE_TIMESTAMP.isoformat(), "response": body},
        indent=2,
        ensure_ascii=False,
    )
    return {"file_name": f"{bvd_id}_{model}_{stage}.json", "content": content}


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
