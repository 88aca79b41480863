"""Split CSV files across tasks, with support for multiline fields.

Whether a line break ends a record depends on all preceding quotes. Files are therefore split into line-aligned byte
ranges, and each range is scanned for both initial quote states: inside and outside a quoted field. A prefix scan over
these small summaries then resolves each range's actual state and the number of its first record.

The dialect matches pandas: records end at any mix of LF, CRLF and CR; an opening quote is recognized only at the start
of a field; blank lines and a byte order mark are skipped.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownerline.session import pickle_module_by_value
from ownerline.sources.folders import FileSystemClient, repartition_file_parts

pickle_module_by_value(__name__)

_BYTE_ORDER_MARK = "\ufeff".encode()
_LINE_BREAK = re.compile(rb"[\r\n]")
_PEEK_BYTES = 1 << 16
_RECORDS_PER_BATCH = 10_000
_RANGE_SUMMARY_DDL = (
    "file_name string, location string, start bigint, stop bigint, header binary, "
    "open_if_outside boolean, records_if_outside bigint, open_if_inside boolean, records_if_inside bigint"
)


def _find_record_ends(block: bytes, inside: bool) -> tuple[np.ndarray, bool]:
    """The line breaks outside quotes in a block of whole lines, and whether the block ends inside a quoted cell.

    An even run of quotes changes nothing. An odd one at the start of a cell opens or closes it. An odd one elsewhere
    closes the cell or is plain text, so whatever came before, what follows it is outside.
    """
    byte_values = np.frombuffer(block, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) != 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    starts_field = (odd_run_offsets == 0) | np.isin(
        byte_values[odd_run_offsets - 1], list(b",\r\n")
    )
    toggles = np.cumsum(starts_field) + inside
    in_quotes = np.append(
        inside,
        (toggles - np.maximum.accumulate(np.where(starts_field, 0, toggles))) % 2 == 1,
    )
    line_breaks = np.flatnonzero(
        (byte_values == ord("\n")) | (byte_values == ord("\r"))
    )
    return line_breaks[~in_quotes[np.searchsorted(odd_run_offsets, line_breaks)]], bool(
        in_quotes[-1]
    )


def _find_record_bounds(block: bytes, inside: bool) -> tuple[np.ndarray, bool]:
    """The start and stop of each record that begins in a block, and whether the block ends inside a quoted cell."""
    ends, ends_in_quotes = _find_record_ends(block, inside)
    bounds = np.column_stack([np.append(0, ends + 1), np.append(ends, len(block))])[
        int(inside) :
    ]
    bounds = bounds[bounds[:, 0] < bounds[:, 1]]
    indented_rows = np.flatnonzero(
        np.isin(np.frombuffer(block, np.uint8)[bounds[:, 0]], list(b" \t"))
    )
    blank_rows = [
        row
        for row in indented_rows.tolist()
        if not block[slice(*bounds[row])].strip(b" \t")
    ]
    return np.delete(bounds, blank_rows, axis=0), ends_in_quotes


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none."""
    if offset == 0:
        return len(_BYTE_ORDER_MARK) * (
            file.read_at(len(_BYTE_ORDER_MARK), 0) == _BYTE_ORDER_MARK
        )
    for position in range(offset - 1, limit, _PEEK_BYTES):
        if match := _LINE_BREAK.search(
            file.read_at(min(_PEEK_BYTES, limit - position), position)
        ):
            return position + match.end()
    return limit


def _iter_blocks(file: pa.NativeFile, start: int) -> Iterator[tuple[int, int]]:
    while start < file.size():
        yield start, (start := _find_line_start(file, start + _PEEK_BYTES, file.size()))


def _read_record_remainder(file: pa.NativeFile, start: int) -> Iterator[bytes]:
    """Yield the rest of a record in chunks, from a line start inside a quoted field."""
    for block_start, block_stop in _iter_blocks(file, start):
        ends, _ = _find_record_ends(
            block := file.read_at(block_stop - block_start, block_start), inside=True
        )
        yield block[: ends[0]] if len(ends) else block
        if len(ends):
            return


def _read_range_records(
    file: pa.NativeFile, start: int, stop: int, inside: bool
) -> list[bytes]:
    """Read the records that start in a line-aligned range, continuing past ``stop`` to complete the last if needed."""
    bounds, ends_in_quotes = _find_record_bounds(
        block := file.read_at(stop - start, start), inside
    )
    records = [
        block[record_start:record_stop] for record_start, record_stop in bounds.tolist()
    ]
    if records and ends_in_quotes:
        records[-1] += b"".join(_read_record_remainder(file, stop))
    return records


def _header(file: pa.NativeFile) -> bytes | None:
    blocks = _iter_blocks(file, _find_line_start(file, 0, file.size()))
    return next(
        (
            record
            for block in blocks
            for record in _read_range_records(file, *block, inside=False)
        ),
        None,
    )


def _summarize_range(file: pa.NativeFile, offset: int, size: int) -> dict | None:
    """Summarize the lines starting in a byte range for both initial quote states. Return None if there are none."""
    limit = min(offset + size, file.size())
    start = _find_line_start(file, offset, limit)
    if offset and start >= limit:
        return None
    stop = _find_line_start(file, limit, file.size())
    block = file.read_at(stop - start, start)
    summary = {
        "start": start,
        "stop": stop,
        "header": None if offset else _header(file),
    }
    for state, inside in (("outside", False), ("inside", True)):
        bounds, ends_in_quotes = _find_record_bounds(block, inside)
        summary |= {
            f"open_if_{state}": ends_in_quotes,
            f"records_if_{state}": len(bounds),
        }
    return summary


def split_record_ranges(files_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Split the listed files into byte ranges from ``start`` to ``stop``, each with its file's ``header`` record.

    ``starts_inside`` indicates whether a range begins inside a quoted field, and ``first_record`` counts the records
    before it. ``is_unclosed`` marks the last range of a file that ends inside a quoted field.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RANGE_SUMMARY_DDL))

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileSystemClient()
        for split in (split for batch in batches for split in batch.to_pylist()):
            with client.open(split["location"]) as file:
                if summary := _summarize_range(
                    file, split.pop("start"), bytes_per_task
                ):
                    yield pa.RecordBatch.from_pylist([split | summary], schema)

    offsets = (
        f"explode(sequence(0L, greatest(size - 1, 0), {bytes_per_task}L)) AS start"
    )
    ranges_df = repartition_file_parts(
        files_df.selectExpr("file_name", "location", offsets),
        f"start DIV {bytes_per_task}",
    )
    file_window = "OVER (PARTITION BY location ORDER BY start)"
    # A range with the same end state for both initial states resets the quote state. Other ranges keep or flip it.
    flips_before_reset = (
        "if(open_if_outside = open_if_inside, flips - int(open_if_outside), 0)"
    )
    return (
        ranges_df.mapInArrow(summarize_ranges, _RANGE_SUMMARY_DDL)
        .selectExpr("*", f"sum(int(open_if_outside)) {file_window} AS flips")
        .selectExpr(
            "*",
            f"(flips - max({flips_before_reset}) {file_window}) % 2 = 1 AS ends_inside",
        )
        .selectExpr("*", f"lag(ends_inside, 1, false) {file_window} AS starts_inside")
        .selectExpr(
            "*", "if(starts_inside, records_if_inside, records_if_outside) AS records"
        )
        .selectExpr(
            "file_name",
            "location",
            "start",
            "stop",
            "starts_inside",
            f"make_valid_utf8(string(first(header) {file_window})) AS header",
            f"sum(records) {file_window} - records AS first_record",
            f"ends_inside AND lead(start) {file_window} IS NULL AS is_unclosed",
        )
    )


def read_records(
    ranges_df: DataFrame, bytes_per_task: int, carry: list[str]
) -> DataFrame:
    """Read each ``record`` as a string, with its per-file ``record_no`` and its range's ``carry`` columns."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileSystemClient()
        for batch, row_index, split in (
            (batch, *item) for batch in batches for item in enumerate(batch.to_pylist())
        ):
            with client.open(split["location"]) as file:
                records = _read_range_records(
                    file, split["start"], split["stop"], split["starts_inside"]
                )
            for offset in range(0, len(records), _RECORDS_PER_BATCH):
                chunk = pa.array(
                    records[offset : offset + _RECORDS_PER_BATCH], pa.binary()
                )
                record_numbers = pa.array(
                    np.arange(len(chunk)) + split["first_record"] + offset
                )
                passthrough = batch.select(carry).take(np.full(len(chunk), row_index))
                yield passthrough.append_column(
                    "record_no", record_numbers
                ).append_column("record", chunk)

    schema = (
        f"{ranges_df.select(*carry).schema.toDDL()}, record_no bigint, record binary"
    )
    records_df = repartition_file_parts(
        ranges_df, f"start DIV {bytes_per_task}"
    ).mapInArrow(read_ranges, schema)
    return records_df.withColumn("record", expr("make_valid_utf8(string(record))"))
