"""Read the long strings (strLs) of ``.dta`` files into a DataFrame in parallel.

Rows store only a reference to each strL. The strings follow the row data as length-prefixed entries, so an entry's
offset depends on all previous entries. Each task speculatively picks the first entry offset in its byte range and
records the offset at which parsing exits the range. A guess is confirmed if it matches the exit offset of the preceding
ranges. If string content that resembles entries causes a wrong guess, the range is rescanned from that exit offset.
"""

import re
import struct
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from ownerline.session import pickle_module_by_value
from ownerline.sources.folders import FileSystemClient, repartition_file_parts
from ownerline.sources.scratch import MaterializedTable, materialize

pickle_module_by_value(__name__)

_GSO_MARKER = b"GSO"
_BINARY, _TEXT = 129, 130
# Bytes of an eight-byte reference that hold the column number, by format release. The rest hold the row number.
_COLUMN_BYTES = {117: 4, 118: 2, 119: 3}
_STRINGS_PER_BATCH = 10_000


class StringRange:
    """Parser for the entries whose headers begin between ``start`` and ``stop``, in a strL section ending at ``end``."""

    def __init__(
        self,
        file: pa.NativeFile,
        start: int,
        stop: int,
        end: int,
        release: int,
        byte_order: str,
    ):
        self.start = start
        self.stop = stop
        self.end = end
        self._release = release
        self._order = "little" if byte_order == "<" else "big"
        self._header = struct.Struct(
            f"{byte_order}3sI{'I' if release == 117 else 'Q'}BI"
        )
        self._file, self._block = file, file.read_at(
            stop - start + self._header.size, start
        )

    def _following(self, offset: int) -> int | None:
        """Return the offset of the next entry, or None if no valid entry starts at ``offset``."""
        if offset + self._header.size > self.start + len(self._block):
            return None
        marker, _, _, entry_type, length = self._header.unpack_from(
            self._block, offset - self.start
        )
        next_offset = offset + self._header.size + length
        return (
            next_offset
            if marker == _GSO_MARKER
            and entry_type in (_BINARY, _TEXT)
            and next_offset <= self.end
            else None
        )

    def exit_from(self, offset: int | None) -> int | None:
        """Scan from ``offset`` and return the first entry boundary at or past ``stop``, or None on an invalid entry."""
        while offset is not None and offset < self.stop:
            offset = self._following(offset)
        return offset

    def likely_first(self) -> int:
        """Return the first offset from which entries parse to the end of the range, or ``stop`` if there is none."""
        visited = set()
        for match in re.finditer(_GSO_MARKER, self._block):
            offset = candidate = self.start + match.start()
            while offset is not None and offset < self.stop and offset not in visited:
                visited.add(offset)
                offset = self._following(offset)
            if offset is not None and offset >= self.stop:
                return min(candidate, self.stop)
        return self.stop

    def strings(self, offset: int) -> Iterator[tuple[int, str]]:
        """Yield ``(reference, text)`` for each entry in the range, starting at ``offset``."""
        column_bytes = _COLUMN_BYTES[self._release]
        encoding = "latin-1" if self._release == 117 else "utf-8"
        while offset < self.stop:
            if (next_offset := self._following(offset)) is None:
                raise ValueError(f"the long strings are damaged at byte {offset}")
            _, column, row, entry_type, length = self._header.unpack_from(
                self._block, offset - self.start
            )
            data = self._block[
                next_offset - length - self.start : next_offset - self.start
            ]
            data = (
                data
                if len(data) == length
                else self._file.read_at(length, next_offset - length)
            )
            reference_bytes = column.to_bytes(column_bytes, self._order) + row.to_bytes(
                8 - column_bytes, self._order
            )
            text = (data[:-1] if entry_type == _TEXT else data).decode(
                encoding, errors="replace"
            )
            yield int.from_bytes(reference_bytes, self._order, signed=True), text
            offset = next_offset


def _open_string_range(file: pa.NativeFile, split: dict) -> StringRange:
    return StringRange(
        file,
        *(
            split[name]
            for name in ("start", "stop", "strings_end", "release", "byte_order")
        ),
    )


def _with_first_entry_offsets(splits_df: DataFrame) -> DataFrame:
    """Add a ``first`` column with the offset of each split's first entry, or its ``stop`` if it has no entries."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_client = FileSystemClient()
        for batch in batches:
            splits = batch.to_pylist()
            for split in (split for split in splits if split["exit"] is None):
                with fs_client.open(split["location"]) as file:
                    string_range = _open_string_range(file, split)
                split["first"] = (
                    string_range.likely_first()
                    if split["first"] is None
                    else split["first"]
                )
                split["exit"] = string_range.exit_from(split["first"])
            yield pa.RecordBatch.from_pylist(splits, batch.schema)

    preceding_window = "PARTITION BY location ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_offset_expr = (
        f"least(greatest(max(exit) OVER ({preceding_window}), start), stop) AS led_to"
    )
    first_invalid_expr = "min(if(first <> led_to OR exit IS NULL, struct(location, start, first = led_to AS damaged), NULL))"
    columns = splits_df.columns
    splits_df = splits_df.selectExpr(
        "*", "bigint(NULL) AS first", "bigint(NULL) AS exit"
    )
    while True:
        scanned_df = repartition_file_parts(splits_df, "part_no").mapInArrow(
            scan_splits, splits_df.schema
        )
        validation = MaterializedTable(
            scanned_df.selectExpr("*", expected_offset_expr), doubt=first_invalid_expr
        )
        if not (invalid_split := validation.measured["doubt"]):
            return validation.frame
        if invalid_split.damaged:
            raise ValueError(
                f"the long strings of {invalid_split.location} are damaged after byte {invalid_split.start}"
            )
        splits_df = validation.frame.selectExpr(
            *columns, "led_to AS first", "if(first = led_to, exit, NULL) AS exit"
        )


def long_strings(files_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Return the ``file_key``, ``reference`` and ``text`` of every strL, materialized to avoid rereading the files.

    ``files_df`` must contain each file's ``file_key``, ``location``, ``release``, ``byte_order``, ``strings_start`` and
    ``strings_end``.
    """

    def read_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_client = FileSystemClient()
        for split in (split for batch in batches for split in batch.to_pylist()):
            with fs_client.open(split["location"]) as file:
                records = (
                    (split["file_key"], *entry)
                    for entry in _open_string_range(file, split).strings(split["first"])
                )
                while chunk := list(islice(records, _STRINGS_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), ["file_key", "reference", "text"]
                    )

    start_offsets_expr = f"posexplode(sequence(strings_start, strings_end - 1, {bytes_per_task}L)) AS (part_no, start)"
    splits_df = files_df.selectExpr(
        "file_key",
        "location",
        "release",
        "byte_order",
        "strings_end",
        start_offsets_expr,
    )
    splits_df = _with_first_entry_offsets(
        splits_df.selectExpr(
            "*", f"least(start + {bytes_per_task}, strings_end) AS stop"
        )
    )
    non_empty_df = repartition_file_parts(splits_df.where("first < stop"), "part_no")
    return materialize(
        non_empty_df.mapInArrow(
            read_strings, "file_key bigint, reference bigint, text string"
        )
    )
