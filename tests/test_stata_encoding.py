"""Tests for chunked ``.dta`` encoding, using the pandas Stata writer as the reference."""

import io
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ownerline.sources.stata_encoding import encode_dta


def test_encoded_sections_match_pandas_output():
    data = {
        "narrow": ["é", None, " a\n", ""],
        "wide": ["", "é" * 50, None, "x"],
        "with_nul": ["a\0b", "c", "a\0b", "d"],
        "whole": [1, None, -5, 2_147_483_620],
        "large": [2**31 - 1, None, 0, 1],
        "real": [0.5, np.inf, np.nan, None],
    }
    table = pa.concat_tables([pa.table(data)] * 1100)
    pdf = (
        table.to_pandas()
        .fillna({"narrow": "", "wide": "", "with_nul": ""})
        .astype({"whole": "Int32"})
    )
    pdf["real"] = pdf["real"].replace(np.inf, np.nan)
    pdf.to_stata(
        pandas_buffer := io.BytesIO(),
        version=118,
        write_index=False,
        convert_strl=["wide", "with_nul"],
    )
    encoded_files = [b"".join(encode_dta(table)), pandas_buffer.getvalue()]
    assert len({encoded.partition(b"</map>")[2] for encoded in encoded_files}) == 1
    pd.testing.assert_frame_equal(
        *(pd.read_stata(io.BytesIO(encoded)) for encoded in encoded_files)
    )


def test_short_and_empty_columns_can_be_encoded_as_strl():
    data = {
        "key": ["a", "b", "c"],
        "name": ["é", None, "é"],
        "empty": pa.array([None, "", None], pa.string()),
    }
    pdf = pa.table(data).to_pandas().fillna("")
    strl_columns = ["name", "empty"]
    pdf.to_stata(
        pandas_buffer := io.BytesIO(),
        version=118,
        write_index=False,
        convert_strl=strl_columns,
    )
    encoded = b"".join(encode_dta(pa.table(data), strl_columns))
    assert (
        encoded.partition(b"</map>")[2]
        == pandas_buffer.getvalue().partition(b"</map>")[2]
    )
    pd.testing.assert_frame_equal(pd.read_stata(io.BytesIO(encoded)), pdf)


def test_encoding_peak_memory_is_a_fraction_of_file_size():
    table = pa.table(
        {
            name: [f"{name} {i:040d}" for i in range(50_000)]
            for name in ("one", "two", "three")
        }
    )
    tracemalloc.start()
    file_size = sum(map(len, encode_dta(table)))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_memory < file_size / 4


def test_rejects_number_in_stata_missing_value_range():
    with pytest.raises(ValueError, match="larger than Stata allows"):
        list(encode_dta(pa.table({"real": [1e308]})))
