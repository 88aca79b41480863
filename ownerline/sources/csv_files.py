"""Read and write CSV files with a header row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    lit,
    lower,
    size,
    transform,
)

from ownerline.functions.csv_text import csv_cells
from ownerline.operators.frames import (
    with_columns_evaluated_once,
    cast_string_columns,
    tokens_to_null,
)
from ownerline.operators.skew import of_unknown_size
from ownerline.schemas import Schema
from ownerline.settings import CSV_NULL_TOKENS
from ownerline.sources import storage
from ownerline.sources.compressed import unpacked
from ownerline.sources.csv_records import read_records, split_record_ranges
from ownerline.sources.exports import resolve_current_export, new_export
from ownerline.sources.folders import list_files
from ownerline.sources.scratch import MaterializedTable

ROWS_PER_FILE = 1_000_000

# Quotes are doubled, backslashes are literal and whitespace is preserved, as pandas and spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_parts(
    df: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    gzipped: bool = False,
) -> None:
    """Write ``.csv`` or ``.csv.gz`` part files to a new folder. By default, each file fits in a spreadsheet."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(folder, compression="gzip" if gzipped else None)


def write_csv(
    table: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    gzipped: bool = False,
) -> None:
    """Publish a table as the new version of an export."""
    with new_export(table.sparkSession, path) as folder:
        write_csv_parts(table, folder, rows_per_file, gzipped)


def _validate_ranges(
    ranges_df: DataFrame, columns: list[str], required: list[str]
) -> DataFrame:
    """Validate the ranges and add each file's header ``width`` and column ``positions``.

    Raises ``ValueError`` if a file has an unclosed quoted field or is missing a required column.
    """
    names = transform(csv_cells(col("header")), lambda name: lower(name))
    mapped_df = ranges_df.withColumns(
        {
            "width": size(names),
            "positions": transform(
                lit(columns), lambda name: array_position(names, name).cast("int") - 1
            ),
            "missing": array_join(
                array_except(lit(required).cast("array<string>"), names), ", "
            ),
        }
    )
    materialized = MaterializedTable(
        mapped_df.drop("header"),
        unclosed="min(if(is_unclosed, location || ' ends inside a quoted cell that is never closed', NULL))",
        lacking="min(if(missing <> '', location || ' lacks the required columns: ' || missing, NULL))",
    )
    if (
        error_message := materialized.measured["unclosed"]
        or materialized.measured["lacking"]
    ):
        raise ValueError(error_message)
    return materialized.frame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
    with_order: bool = False,
    required: Iterable[str] | None = None,
    bytes_per_task: int = 32 << 20,
) -> DataFrame:
    """Read the schema's columns from a CSV file, folder or export, splitting large files across tasks.

    Columns are matched case-insensitively by name against each file's header, and line endings may be mixed.
    Missing fields are null, as are missing columns unless ``required`` (by default, all are). The path is literal,
    with no glob expansion. Numbers are read as strings and then cast, because writers without nullable integers
    format years as ``1996.0``. ``with_order`` adds ``file_name`` and the zero-based ``row_pos`` within the file.
    Compressed files, such as ``master.csv.gz``, are decompressed first.

    To avoid dropping or misaligning rows, the read fails with an error naming the file if a quoted field is never
    closed or a row has non-empty values beyond the last header column.
    """
    path = resolve_current_export(spark, path)
    files_df = list_files(spark, path)
    if storage.is_folder(spark, path):
        files_df = files_df.where("left(file_name, 1) NOT IN ('.', '_')")
    required_cols = list(schema if required is None else required)
    ranges_df = _validate_ranges(
        split_record_ranges(unpacked(files_df), bytes_per_task),
        list(schema),
        required_cols,
    )
    records_df = read_records(
        ranges_df, bytes_per_task, carry=["file_name", "width", "positions"]
    )
    parsed_df = with_columns_evaluated_once(
        records_df.where("record_no > 0"), cells=csv_cells(col("record"))
    )
    fits_header = "size(cells) <= width OR array_join(slice(cells, width + 1, size(cells)), '') = ''"
    error_expr = "concat('row ', record_no, ' of ', file_name, ' has more values than its header has names')"
    raw_df = parsed_df.where(f"{fits_header} OR raise_error({error_expr})").selectExpr(
        *[
            f"get(cells, positions[{index}]) AS `{name}`"
            for index, name in enumerate(schema)
        ],
        *(["file_name", "record_no - 1 AS row_pos"] if with_order else []),
    )
    # Hide the size estimate, which Spark would otherwise derive from the much smaller ranges DataFrame.
    return of_unknown_size(
        cast_string_columns(tokens_to_null(raw_df, null_tokens, list(schema)), schema)
    )
