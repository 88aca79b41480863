"""Read and write the panel as one CSV file per company and model, named ``{bvd_id}_{model}_panel.csv``."""

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from ownerline.functions.csv_text import format_csv_line
from ownerline.operators.frames import conform_to_schema, tokens_to_null
from ownerline.operators.panel_files import panel_file_name, with_panel_key
from ownerline.schemas import PANEL_SCHEMA, to_ddl, published_header
from ownerline.session import pickle_module_by_value
from ownerline.sources.folders import FileSystemClient, list_files, write_folder

pickle_module_by_value(__name__)

_HEADERS = [published_header(name) for name in PANEL_SCHEMA]
_ROW_SCHEMA = {"model": "string", "row_pos": "int", **PANEL_SCHEMA}
_CHARACTERS_PER_BATCH = 1 << 20


def write_company_files(panel_df: DataFrame, output_dir: str, order: list[str]) -> int:
    """Write or overwrite one file per company and model in ``panel_df``, with rows sorted by the ``order`` columns."""
    string_values = expr(
        f"array({', '.join(f'string({name})' for name in PANEL_SCHEMA)})"
    )
    lines_df = panel_df.select(
        panel_file_name().alias("file_name"),
        struct(*order).alias("position"),
        format_csv_line(string_values).alias("text"),
    )
    return write_folder(lines_df, output_dir, ",".join(_HEADERS) + "\n")


def read_company_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported rows as written, with their position in the file as ``row_pos``. Only empty strings become null.

    Files are streamed, so a company's file need not fit in task memory. For files from other sources, which may be
    malformed or have different headers, use ``read_folder`` and ``parse_files``.
    """

    def iter_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        fs = FileSystemClient()
        csv.field_size_limit(sys.maxsize)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with io.TextIOWrapper(
                fs.open(file["location"]), "utf-8", newline=""
            ) as stream:
                reader = csv.reader(stream, strict=True)
                if next(reader, None) != _HEADERS:
                    raise ValueError(
                        f"{file['location']} does not have the header of an export"
                    )
                yield from (
                    [file["model"], str(row_pos), *values]
                    for row_pos, values in enumerate(reader)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(iter_file_rows(batches)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*rows, strict=True)],
                list(_ROW_SCHEMA),
            )

    files_df = with_panel_key(list_files(spark, input_dir)).select("location", "model")
    raw_df = files_df.mapInArrow(
        read_partition, to_ddl(dict.fromkeys(_ROW_SCHEMA, "string"))
    )
    return conform_to_schema(
        tokens_to_null(raw_df, [""], list(PANEL_SCHEMA)), _ROW_SCHEMA
    )


def _batch_rows(rows: Iterator[list[str]]) -> Iterator[list[list[str]]]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        if (char_count := char_count + sum(map(len, row))) >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
