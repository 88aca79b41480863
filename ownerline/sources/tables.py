"""Read and write the input tables, each stored as a ``<name>.parquet`` file or folder in a common data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators.frames import conform_to_schema, require_columns
from ownerline.schemas import FILES_SCHEMA, INPUT_TABLE_SCHEMAS, to_ddl
from ownerline.sources import storage
from ownerline.sources.exports import resolve_current_export, new_export
from ownerline.sources.folders import read_folder
from ownerline.sources.ledger import Ledger
from ownerline.sources.stata import STATA_FILE_PATTERN, read_stata

# Columns that the batch jobs do not require.
_OPTIONAL_COLUMNS = {
    "firm_years": ("old_bvdidnumber", "companycode", "size_category"),
    "refresh_requests": ("request_id", "model", "requested_at", "note"),
}

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[table_name])).parquet(
        resolve_current_export(spark, table_path(data_dir, table_name))
    )


def write_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write a DataFrame as an input table in ``data_dir``, replacing any previous version."""
    with new_export(df.sparkSession, table_path(data_dir, table_name)) as folder:
        conform_to_schema(df, INPUT_TABLE_SCHEMAS[table_name]).write.parquet(folder)


def read_input(
    spark: SparkSession, path: str, table_name: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read an input table from an explicit path, with its declared schema.

    The path can be a ``.dta`` file or folder, a table published by a job, or Parquet. The two ``FILES_SCHEMA`` tables
    also accept a folder of raw files, optionally listed by an ``inventory``. Extra columns are ignored, and missing
    ones are null unless the jobs require them.
    """
    schema = INPUT_TABLE_SCHEMAS[table_name]
    path = path.rstrip("/")
    required = [
        column
        for column in schema
        if column not in _OPTIONAL_COLUMNS.get(table_name, ())
    ]
    if re.search(STATA_FILE_PATTERN, path):
        return read_stata(
            spark,
            path,
            schema,
            tuple(column for column in required if column != "row_no"),
        )
    if schema is FILES_SCHEMA and not path.endswith(".parquet"):
        return read_folder(spark, path, inventory)
    folders = Ledger(spark, path, schema).folders() or [
        resolve_current_export(spark, path)
    ]
    df = spark.read.parquet(*map(storage.literal, folders))
    require_columns(df, required, path)
    return conform_to_schema(df, schema)


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table for text parsing, repartitioning it if it is too small to use every core.

    The text compresses so well that a table with fewer splits than cores can still take minutes to parse.
    Only such tables are repartitioned; large tables are not shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = storage.size_in_bytes(
        spark, resolve_current_export(spark, table_path(data_dir, table_name))
    )
    return (
        df.repartition(num_cores, df.columns[0])
        if size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream an input table's existing and new files in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLE_SCHEMAS[table_name])).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Include files regardless of their modification time. The braces make the path a glob pattern, which the file
    # source accepts for a single file as well as for a folder.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, f"{{{table_name}}}")
    )
