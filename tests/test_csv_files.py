"""Tests for reading CSV files split across tasks. The malformed and messy files are synthetic."""

import io
from random import Random

import pandas as pd
import pytest

from ownerline.plans.master import import_master
from ownerline.sources.csv_files import read_csv
from tests.support import collect_tuples

COLUMN_NAMES = ["a", "b", "c"]
STRING_SCHEMA = dict.fromkeys(COLUMN_NAMES, "string")


def generate_messy_csv(rng: Random, rows: int) -> tuple[bytes, list[tuple]]:
    """Return CSV bytes with random quoting, line endings, blank lines, BOM and column order, plus the expected rows."""

    def format_field(value: str) -> str:
        needs_quoting = value.startswith('"') or any(char in value for char in ",\r\n")
        return (
            '"{}"'.format(value.replace('"', '""'))
            if needs_quoting or rng.random() < 0.3
            else value
        )

    column_order = rng.sample(COLUMN_NAMES, 3)
    tokens = ['"', '"', '""', ",", "\n", "\r", "\r\n", "x", "é", "\\", "x y"]
    data_rows = [
        {
            name: "".join(rng.choices(tokens, k=rng.randint(0, 5)))
            for name in COLUMN_NAMES
        }
        for _ in range(rows)
    ]
    records = [
        [name.upper() for name in column_order],
        *([row[name] for name in column_order] for row in data_rows),
    ]
    line_endings = ["\n", "\r\n", "\r", "\n\n", "\r\n \t\r\n"]
    text = "".join(
        ",".join(map(format_field, record)) + rng.choice(line_endings)
        for record in records
    )
    text = rng.choice(["", "\ufeff", "\n"]) + (
        text if rng.random() < 0.5 else text.rstrip("\r\n \t")
    )
    return text.encode(), [
        tuple(row[name] or None for name in COLUMN_NAMES) for row in data_rows
    ]


@pytest.mark.parametrize("bytes_per_task", [13, 200, 1 << 20])
def test_messy_csv_matches_pandas_for_any_split_size(spark, tmp_path, bytes_per_task):
    rng, expected = Random(bytes_per_task), []
    for file_index in range(6):
        content, rows = generate_messy_csv(rng, rows=10 * file_index)
        reference_pdf = pd.read_csv(
            io.BytesIO(content), dtype=str, keep_default_na=False
        )[["A", "B", "C"]]
        assert [
            tuple(value or None for value in row) for row in reference_pdf.to_numpy()
        ] == rows
        (tmp_path / f"{file_index}.csv").write_bytes(content)
        expected += [
            (f"{file_index}.csv", row_pos, *row) for row_pos, row in enumerate(rows)
        ]
    for name in ("empty.csv", "_SUCCESS"):
        (tmp_path / name).touch()
    df = read_csv(
        spark,
        str(tmp_path),
        STRING_SCHEMA,
        with_order=True,
        bytes_per_task=bytes_per_task,
    )
    assert collect_tuples(df, "file_name", "row_pos", *COLUMN_NAMES) == expected


def test_single_file_with_long_header_and_fields_is_read_in_parallel(spark, tmp_path):
    multiline_field = 'not,a,row\n""' * 20_000
    single_line_field = "z" * 150_000
    csv_rows = "".join(f',{i},"two\nlines"\r\n' for i in range(1, 9000))
    (tmp_path / "_one.csv").write_bytes(
        f'"{multiline_field}",a,b\n,0,"{multiline_field}"\n{csv_rows},9000,{single_line_field}'.encode()
    )
    df = read_csv(
        spark,
        f"{tmp_path}/_one.csv",
        {"a": "int", "b": "string"},
        with_order=True,
        bytes_per_task=30_000,
    )
    actual = collect_tuples(
        df.selectExpr("row_pos", "a", "b", "spark_partition_id() AS task")
    )
    expected_values = [
        multiline_field.replace('""', '"'),
        *["two\nlines"] * 8999,
        single_line_field,
    ]
    assert [row[:3] for row in actual] == [
        (i, i, value) for i, value in enumerate(expected_values)
    ]
    assert len({row[3] for row in actual}) == 3


def test_import_master_allows_missing_fields_but_requires_id_column(spark, tmp_path):
    (tmp_path / "edited.csv").write_bytes(
        b'note,BVD_ID,year,company_name\r5" disk,A,1999.0,"Acme" Ltd,\r3" disk,B\r'
    )
    master_df = import_master(spark, str(tmp_path))
    assert collect_tuples(
        master_df, "bvd_id", "year", "company_name", "type_of_entity"
    ) == [
        ("A", 1999, "Acme Ltd", None),
        ("B", None, None, None),
    ]
    (tmp_path / "other.csv").write_bytes(b"year\n1999\n")
    with pytest.raises(
        ValueError, match="other.csv lacks the required columns: bvd_id"
    ):
        import_master(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        ('1,"open,3\n', "damaged.csv ends inside a quoted cell"),
        ("1,Acme, Ltd.,3\n", "row 2 of damaged.csv has more"),
    ],
)
def test_malformed_csv_raises_with_file_name(spark, tmp_path, damage, fault):
    (tmp_path / "damaged.csv").write_text("a,b,c\n1,2,3\n" + damage + "4,5,6\n" * 20)
    with pytest.raises(Exception, match=fault):
        read_csv(spark, str(tmp_path), STRING_SCHEMA, bytes_per_task=40).count()
