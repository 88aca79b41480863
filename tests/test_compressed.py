"""Tests for reading compressed inputs. The invalid archives are synthetic."""

import gzip
import zipfile

import pandas as pd
import pyarrow as pa
import pytest

from ownerline.sources.csv_files import read_csv
from ownerline.sources.tables import read_input
from tests.support import collect_tuples

SOURCE_DF = pd.DataFrame(
    {"place": range(200), "text": [f'line {i},\n"é"' for i in range(200)]}
)
SCHEMA = {"place": "int", "text": "string"}


def test_compressed_and_uncompressed_files_return_same_rows(spark, tmp_path):
    file_names = [
        "a.csv",
        "b.csv.bz2",
        "c.csv.gz",
        "d.csv.xz",
        "e*.CSV.ZIP",
        "f.csv.zst",
    ]
    for name in file_names[:-1]:
        SOURCE_DF.to_csv(tmp_path / name, index=False)
    (tmp_path / file_names[-1]).write_bytes(
        pa.compress((tmp_path / file_names[0]).read_bytes(), "zstd", asbytes=True)
    )
    df = read_csv(spark, str(tmp_path), SCHEMA, with_order=True, bytes_per_task=1000)
    expected = [
        (name, row_pos, row_pos, text)
        for name in file_names
        for row_pos, text in SOURCE_DF.to_numpy()
    ]
    assert collect_tuples(df, "file_name", "row_pos", *SCHEMA) == expected
    assert sorted(file.name for file in tmp_path.iterdir()) == file_names


def test_single_compressed_file_is_parsed_in_parallel(spark, tmp_path):
    SOURCE_DF.to_csv(tmp_path / "one.csv.gz", index=False)
    df = read_csv(spark, f"{tmp_path}/one.csv.gz", SCHEMA, bytes_per_task=500)
    assert df.selectExpr("spark_partition_id()").distinct().count() == 3


def test_read_input_supports_compressed_stata_files(spark, tmp_path):
    names_pdf = pd.DataFrame(
        {"bvd_id_number": ["A", "B"], "companyname": ["Acme " * 500, ""]}
    )
    names_pdf = names_pdf.assign(
        controlling_bvd_id="P", orbis_controlling_name="Parent"
    )
    names_pdf.to_stata(tmp_path / "names.dta.gz", version=118)
    df = read_input(spark, f"{tmp_path}/names.dta.gz", "ownership_names")
    assert collect_tuples(df, "row_no", "bvd_id_number", "companyname") == [
        (1, "A", "Acme " * 500),
        (2, "B", None),
    ]


def test_truncated_or_multi_file_archive_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(SOURCE_DF.to_csv(index=False).encode())[:-40]
    )
    with zipfile.ZipFile(tmp_path / "two.zip", "w") as archive:
        for name in ("a.csv", "b.csv"):
            archive.writestr(name, "place,text\n")
    for name in ("cut.csv.gz", "two.zip"):
        with pytest.raises(Exception, match=f"{name} cannot be unpacked"):
            read_csv(spark, f"{tmp_path}/{name}", SCHEMA)
