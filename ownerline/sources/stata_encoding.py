"""Encode an Arrow table as a format 118 ``.dta`` file, one batch of rows at a time.

pandas would hold several Python objects per cell for the whole file in memory, so it is used only to generate the
column metadata. Rows are serialized directly from the Arrow table.
"""

import heapq
import io
import struct
from collections.abc import Container, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ownerline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Fixed-width strings are padded to the column's longest value; wider columns are stored as long strings (strL) instead.
MAX_FIXED_STRING_WIDTH = 80

_ROWS_PER_CHUNK = 2000
# Stata reserves integers above _MAX_INTEGER and doubles at or above _MISSING_DOUBLE for missing values.
_MAX_INTEGER = 2_147_483_620
_MISSING_DOUBLE = 2.0**1023
# A strL reference packs the column number into its low bits and the row number into the remaining bits.
_COLUMN_BITS = 16
_ENTRY, _TEXT_ENTRY = "<3sIQBI", 130


class _EncodedColumn(NamedTuple):
    """A column's encoded ``cells``, their NumPy dtype (``kind``), and an ``example`` value for pandas type inference.

    Each distinct value in ``long_strings`` is stored once, keyed by the first row it appears in.
    """

    cells: pa.Array | pa.ChunkedArray
    kind: str
    example: object
    long_strings: pa.Array | None = None
    first_rows: np.ndarray | None = None


def _encode_numeric_column(name: str, values: pa.ChunkedArray) -> _EncodedColumn:
    numbers = values.cast(pa.float64()).to_numpy()
    is_finite = np.isfinite(numbers)
    if (
        not pa.types.is_floating(values.type)
        and not (np.abs(numbers) > _MAX_INTEGER).any()
    ):
        return _EncodedColumn(
            pa.array(np.where(is_finite, numbers, _MAX_INTEGER + 1).astype("int32")),
            "<i4",
            np.int32(0),
        )
    if (numbers[is_finite] >= _MISSING_DOUBLE).any():
        raise ValueError(f"{name} has a value larger than Stata allows")
    return _EncodedColumn(
        pa.array(np.where(is_finite, numbers, _MISSING_DOUBLE)), "<f8", 0.0
    )


def _encode_string_column(
    number: int, values: pa.ChunkedArray, force_strl: bool
) -> _EncodedColumn:
    width = pc.max(pc.binary_length(values)).as_py() or 1
    # Values containing NUL also need strL, because a fixed-width string is truncated at its first NUL.
    if (
        not force_strl
        and width <= MAX_FIXED_STRING_WIDTH
        and not pc.any(pc.match_substring(values, "\0")).as_py()
    ):
        return _EncodedColumn(values, f"S{width}", "x" * width)
    distinct = pc.unique(values)
    distinct = distinct.filter(pc.not_equal(distinct, ""))
    codes = pc.index_in(values, distinct).fill_null(len(distinct)).to_numpy()
    first_rows = np.unique(codes, return_index=True)[1][: len(distinct)] + 1
    references = np.append(first_rows << _COLUMN_BITS | number, 0)
    return _EncodedColumn(pa.array(references[codes]), "<i8", "x", distinct, first_rows)


def _build_metadata_sections(columns: dict[str, _EncodedColumn]) -> list[bytes]:
    """Write a one-row sample file and use its offsets to extract the seven sections between ``<map>`` and ``<data>``."""
    buffer = io.BytesIO()
    strl_columns = [
        name for name, column in columns.items() if column.long_strings is not None
    ]
    sample_pdf = pd.DataFrame(
        {name: [column.example] for name, column in columns.items()}
    )
    sample_pdf.to_stata(
        buffer,
        version=118,
        write_index=False,
        convert_strl=strl_columns,
        byteorder="little",
    )
    dta_bytes = buffer.getvalue()
    offsets = struct.unpack_from(
        "<14Q", dta_bytes, dta_bytes.index(b"<map>") + len(b"<map>")
    )
    return [dta_bytes[start:stop] for start, stop in zip(offsets[2:9], offsets[3:10])]


def _rows(
    columns: dict[str, _EncodedColumn], row_dtype: np.dtype, start: int, stop: int
) -> bytes:
    rows = np.empty(stop - start, row_dtype)
    for name, column in columns.items():
        cells = column.cells[start:stop]
        cells = (
            cells.cast(pa.large_binary()).fill_null(b"")
            if row_dtype[name].kind == "S"
            else cells
        )
        rows[name] = cells.to_numpy(zero_copy_only=False)
    return rows.tobytes()


def _iter_strl_entries(
    number: int, column: _EncodedColumn
) -> Iterator[tuple[int, int, bytes]]:
    for row, text in zip(map(int, column.first_rows), column.long_strings):
        data = text.as_buffer().to_pybytes() + b"\0"
        yield row, number, struct.pack(
            _ENTRY, b"GSO", number, row, _TEXT_ENTRY, len(data)
        ) + data


def encode_dta(table: pa.Table, strl_columns: Container[str] = ()) -> Iterator[bytes]:
    """Encode a table of string and numeric columns, yielding the ``.dta`` file as consecutive byte chunks.

    String columns named in ``strl_columns`` are stored as strL regardless of their width.
    """
    string_types = (pa.string(), pa.large_string())
    columns = {
        name: (
            _encode_string_column(number, values, name in strl_columns)
            if values.type in string_types
            else _encode_numeric_column(name, values)
        )
        for number, (name, values) in enumerate(
            zip(table.column_names, table.columns), 1
        )
    }
    row_dtype = np.dtype([(name, column.kind) for name, column in columns.items()])
    encoded_strls = {
        number: column
        for number, column in enumerate(columns.values(), 1)
        if column.long_strings is not None
    }
    strl_bytes = sum(
        pc.sum(pc.binary_length(column.long_strings), min_count=0).as_py()
        + len(column.long_strings) * (struct.calcsize(_ENTRY) + 1)
        for column in encoded_strls.values()
    )
    header = (
        b"<stata_dta><header><release>118</release><byteorder>LSF</byteorder><K>%b</K><N>%b</N>"
        b"<label>\0\0</label><timestamp>\0</timestamp></header>"
    ) % (struct.pack("<H", len(columns)), struct.pack("<Q", len(table)))
    metadata_sections = _build_metadata_sections(columns)
    footer = [b"<value_labels></value_labels>", b"</stata_dta>"]
    section_sizes = [
        len(header),
        len("<map></map>") + struct.calcsize("<14Q"),
        *map(len, metadata_sections),
        len("<data></data>") + len(table) * row_dtype.itemsize,
        len("<strls></strls>") + strl_bytes,
        *map(len, footer),
    ]
    yield from (
        header,
        b"<map>%b</map>" % struct.pack("<14Q", 0, *np.cumsum(section_sizes)),
        *metadata_sections,
        b"<data>",
    )
    for start in range(0, len(table), _ROWS_PER_CHUNK):
        yield _rows(columns, row_dtype, start, min(start + _ROWS_PER_CHUNK, len(table)))
    yield b"</data><strls>"
    yield from (
        entry
        for _, _, entry in heapq.merge(
            *map(_iter_strl_entries, encoded_strls, encoded_strls.values())
        )
    )
    yield from (b"</strls>", *footer)
