"""Distributed reader and writer for Stata ``.dta`` files. Each Spark task encodes or decodes its own partition."""

import re
import uuid
from collections.abc import Container, Iterator
from itertools import count, takewhile

import pandas as pd
import pyarrow as pa
from pandas.io.stata import StataReader
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownerline.operators.skew import (
    prevent_broadcast,
    of_unknown_size,
    with_running_totals,
    splittable_join,
)
from ownerline.schemas import Schema, to_ddl
from ownerline.session import pickle_module_by_value
from ownerline.sources import storage
from ownerline.sources.compressed import COMPRESSED_SUFFIX, unpacked
from ownerline.sources.exports import resolve_current_export, new_export
from ownerline.sources.folders import (
    FileSystemClient,
    repartition_file_parts,
    coalesce_batches,
    list_files,
    open_file_system,
)
from ownerline.sources.scratch import MaterializedTable
from ownerline.sources.stata_encoding import MAX_FIXED_STRING_WIDTH, encode_dta
from ownerline.sources.stata_strings import StringRange, long_strings

pickle_module_by_value(__name__)

BYTES_PER_FILE = 128 << 20
STATA_FILE_PATTERN = rf"\.dta(?:{COMPRESSED_SUFFIX})?$"

_VARIABLE_NAME = re.compile(r"[^\W\d]\w{0,31}")
_ROWS_PER_FILE_BITS = 40
_ROWS_PER_BATCH = 10_000
_LAYOUT_DDL = (
    "rows bigint, row_bytes bigint, release int, byte_order string, long_columns array<string>, "
    "strings_start bigint, strings_end bigint"
)


def _part_name(partition_id: int, file_index: int) -> str:
    return f"part-{partition_id:06d}-{file_index:04d}.dta"


def _write_parts(
    uri: str, shards: Iterator[pa.Table], strl_columns: Container[str] = ()
) -> int:
    """Write a partition to temp files and rename them once all are complete, replacing any earlier attempt's output."""
    fs, folder = open_file_system(uri)
    partition_id = TaskContext.get().partitionId()
    temp_paths = []
    for shard in shards:
        temp_paths.append(f"{folder}/part-{uuid.uuid4().hex}.unfinished")
        with fs.open_output_stream(temp_paths[-1], buffer_size=1 << 16) as file:
            file.writelines(encode_dta(shard, strl_columns))
        # Release this shard so it does not stay in memory while the next one is buffered.
        del shard
        pa.default_memory_pool().release_unused()
    final_paths = (
        f"{folder}/{_part_name(partition_id, file_index)}" for file_index in count()
    )
    for temp_path, final_path in zip(temp_paths, final_paths):
        fs.move(temp_path, final_path)
    for stale_path in takewhile(
        lambda path: fs.get_file_info(path).is_file, final_paths
    ):
        fs.delete_file(stale_path)
    return len(temp_paths)


def write_stata_parts(
    table: DataFrame,
    folder: str,
    bytes_per_file: int = BYTES_PER_FILE,
    strl_columns: Container[str] = (),
) -> None:
    """Write a table to a new folder as format 118 part files with the same columns.

    Stata has no null string, so nulls are written as empty strings. A file is closed once its estimated maximum size
    reaches ``bytes_per_file``, which bounds task memory. String columns in ``strl_columns`` are written as ``strL``,
    which stores each distinct value once per file instead of padding it into every row.
    """
    if invalid_names := [
        name for name in table.columns if not _VARIABLE_NAME.fullmatch(name)
    ]:
        raise ValueError(
            f"Stata does not allow these column names: {', '.join(invalid_names)}"
        )
    spark = table.sparkSession
    storage.make_folder(spark, folder)
    uri = storage.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "files": [
                    _write_parts(
                        uri,
                        coalesce_batches(batches, bytes_per_file, _estimate_max_bytes),
                        strl_columns,
                    )
                ]
            }
        )

    if (
        not table.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
    ):
        empty_dta = b"".join(
            encode_dta(to_arrow_schema(table.schema).empty_table(), strl_columns)
        )
        storage.write_small_file(spark, f"{folder}/{_part_name(0, 0)}", empty_dta)


def write_stata(
    table: DataFrame, path: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Publish a table as the new version of an export."""
    with new_export(table.sparkSession, path) as folder:
        write_stata_parts(table, folder, bytes_per_file)


def _estimate_max_bytes(batch: pa.RecordBatch) -> int:
    return batch.nbytes + batch.num_rows * batch.num_columns * MAX_FIXED_STRING_WIDTH


class _RangeReader(StataReader):
    """A pandas ``StataReader`` that reads a row range and leaves strL references unresolved.

    pandas exposes the file layout only through private attributes. All access to them is confined to this class.
    """

    def layout(self) -> dict:
        """Return the ``_LAYOUT_DDL`` fields plus the ``names`` of all columns. Column names are lowercased."""
        names = [name.lower() for name in self.variable_labels()]
        strl_columns = [
            name for name, stata_type in zip(names, self._typlist) if stata_type == "Q"
        ]
        return {
            "names": names,
            "rows": self._nobs,
            "row_bytes": self._dtype.itemsize,
            "release": self._format_version,
            "byte_order": self._byteorder,
            "long_columns": strl_columns,
            "strings_start": self._seek_strls if strl_columns else 0,
            "strings_end": (
                self._seek_value_labels - len("</strls><value_labels>")
                if strl_columns
                else 0
            ),
        }

    def rows(self, start: int, stop: int, columns: Container[str]) -> pd.DataFrame:
        """Read a row range, decoding only the requested columns that exist in the file."""
        selected_columns = {
            name.lower(): name
            for name in self.variable_labels()
            if name.lower() in columns
        }
        self._lines_read = start
        return self.read(
            stop - start, columns=list(selected_columns.values()) or None
        ).rename(columns=str.lower)

    def _read_strls(self) -> None:
        """Skip loading strLs so that pandas leaves the references unresolved."""


def _read_layouts(
    files_df: DataFrame, columns: list[str], required: tuple[str, ...]
) -> DataFrame:
    """Read file headers on the executors and return each file's ``_LAYOUT_DDL`` fields for the requested columns."""
    schema = StructType.fromDDL(f"location string, {_LAYOUT_DDL}")
    arrow_schema = to_arrow_schema(schema)

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_client = FileSystemClient()
        for location in (
            location for batch in batches for location in batch["location"].to_pylist()
        ):
            with fs_client.open(location) as file, _RangeReader(file) as reader:
                layout = reader.layout()
            if missing := [name for name in required if name not in layout["names"]]:
                raise ValueError(
                    f"{location} lacks the required columns: {', '.join(missing)}"
                )
            layout["long_columns"] = [
                name for name in layout["long_columns"] if name in columns
            ]
            yield pa.RecordBatch.from_pylist(
                [{"location": location, **layout}], arrow_schema
            )

    return (
        files_df.select("location")
        .mapInArrow(read_headers, schema)
        .withColumn("file_key", xxhash64("location"))
    )


def _decode_batch(
    pdf: pd.DataFrame,
    split: dict,
    strl_lookup: dict[int, str],
    column_types: dict[str, str],
    joined_columns: list[str],
) -> pd.DataFrame:
    """Decode a batch of rows for Spark. A strL to be resolved by a join is left null and has a ``reference``."""
    references = {
        name: pdf.pop(name).to_numpy().view("int64") for name in split["long_columns"]
    }
    if not split["is_joined"]:
        for name in split["long_columns"]:
            pdf[name] = [
                strl_lookup[reference] for reference in references.pop(name).tolist()
            ]
    base_row_no = (split["file_no"] << _ROWS_PER_FILE_BITS) + 1
    return pd.DataFrame(
        {
            name: _decode_column(pdf.get(name), data_type)
            for name, data_type in column_types.items()
        }
        | {f"{name} reference": references.get(name) for name in joined_columns}
        | {
            "file key": split["file_key"],
            "file order": range(
                base_row_no + split["start"], base_row_no + split["stop"]
            ),
        }
    )


def _read_row_range(
    file: pa.NativeFile,
    split: dict,
    column_types: dict[str, str],
    joined_columns: list[str],
) -> Iterator[pd.DataFrame]:
    """Yield the decoded rows of one file split in batches."""
    strl_lookup = {0: ""}
    if split["long_columns"] and not split["is_joined"]:
        start = split["strings_start"]
        end = split["strings_end"]
        strl_lookup |= StringRange(
            file, start, end, end, split["release"], split["byte_order"]
        ).strings(start)
    file.seek(0)
    with _RangeReader(file, convert_dates=False) as reader:
        for start in range(split["start"], split["stop"], _ROWS_PER_BATCH):
            batch = split | {
                "start": start,
                "stop": min(start + _ROWS_PER_BATCH, split["stop"]),
            }
            yield _decode_batch(
                reader.rows(start, batch["stop"], column_types),
                batch,
                strl_lookup,
                column_types,
                joined_columns,
            )


def read_stata(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: tuple[str, ...] = (),
    rows_per_task: int = 250_000,
    bytes_per_task: int = 64 << 20,
) -> DataFrame:
    """Read a ``.dta`` file, or all ``.dta`` files in a folder or export, with a declared schema.

    Column names match case-insensitively. Extra columns are not decoded, and missing ones are null unless ``required``.
    Empty strings become null. A missing ``row_no`` is generated from the file and row order. Compressed files, such as
    ``firms.dta.gz``, are decompressed first.

    Each file is split into row ranges bounded by ``rows_per_task`` and ``bytes_per_task``. Any row may reference any
    long string (strL) in its file. If a file's strLs exceed ``bytes_per_task``, they are also split into ranges, read
    once, and joined to the rows.
    """
    path = resolve_current_export(spark, path)
    listing_df = unpacked(
        list_files(spark, path).where(col("file_name").rlike(STATA_FILE_PATTERN))
    )
    is_joined_expr = f"size(long_columns) > 0 AND strings_end - strings_start > {bytes_per_task} AS is_joined"
    layouts = MaterializedTable(
        _read_layouts(listing_df, list(schema), required).selectExpr(
            "*", is_joined_expr
        ),
        joined="sort_array(array_distinct(flatten(collect_set(if(is_joined, long_columns, NULL)))))",
    )
    joined_columns = layouts.measured["joined"]
    files_df = layouts.frame.withColumn("file_no", lit(0))
    if "row_no" in schema and layouts.rows > 1:
        files_df = with_running_totals(
            layouts.frame, ["location"], {"place": "1"}
        ).withColumn("file_no", F.expr("place - 1"))
    column_types = {
        name: "string" if data_type == "string" else "double"
        for name, data_type in schema.items()
    }

    def decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs_client = FileSystemClient()
        for split in (split for batch in batches for split in batch.to_dict("records")):
            with fs_client.open(split["location"]) as file:
                yield from _read_row_range(
                    file,
                    split | {"long_columns": list(split["long_columns"])},
                    column_types,
                    joined_columns,
                )

    rows_per_split = f"greatest(least({rows_per_task}, {bytes_per_task} DIV greatest(row_bytes, 1)), 1)"
    splits_df = files_df.where("rows > 0").selectExpr(
        "*", f"posexplode(sequence(0L, rows - 1, {rows_per_split})) AS (part_no, start)"
    )
    splits_df = repartition_file_parts(
        splits_df.selectExpr("*", f"least(start + {rows_per_split}, rows) AS stop"),
        "part_no",
    )
    helper_columns = [
        *(f"{name} reference" for name in joined_columns),
        "file key",
        "file order",
    ]
    # Spark would otherwise estimate the size of the decoded rows from the much smaller table of splits.
    rows_df = of_unknown_size(
        splits_df.mapInPandas(
            decode_partition,
            to_ddl(column_types | dict.fromkeys(helper_columns, "bigint")),
        )
    )

    strls_df = (
        long_strings(files_df.where("is_joined"), bytes_per_task)
        if joined_columns
        else None
    )
    for name in joined_columns:
        join_keys = ["file key", f"{name} reference"]
        rows_df = splittable_join(
            rows_df,
            prevent_broadcast(strls_df.toDF(*join_keys, "long text")),
            join_keys,
            "left",
        )
        rows_df = rows_df.withColumn(
            name, coalesce(name, col("long text").try_cast(column_types[name]))
        ).drop("long text")
    column_exprs = {
        name: (
            f"nullif(`{name}`, '')"
            if data_type == "string"
            else f"try_cast(`{name}` AS {data_type})"
        )
        for name, data_type in schema.items()
    }
    if "row_no" in column_exprs:
        column_exprs["row_no"] = f"coalesce({column_exprs['row_no']}, `file order`)"
    return rows_df.selectExpr(
        *[f"{expr} AS `{name}`" for name, expr in column_exprs.items()]
    )


def _decode_column(values: pd.Series | None, data_type: str):
    """Convert a column to strings or doubles. Labelled values are read as their labels, numeric codes as their digits."""
    if values is None:
        return None
    if data_type == "double":
        return pd.to_numeric(values, errors="coerce").to_numpy("float64")
    if values.dtype == object:
        return values.to_numpy()
    return (
        values.astype("string").str.removesuffix(".0").to_numpy(object, na_value=None)
    )
