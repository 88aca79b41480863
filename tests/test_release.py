"""Tests for the contents and size of release exports. All companies and answers are synthetic."""

import gzip
from pathlib import Path

import pandas as pd
import pytest

from ownerline.plans.registry import Registry
from ownerline.plans.release import build_release, publish_release
from ownerline.plans.responders import ReplayResponder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import MASTER_SCHEMA, PANEL_SCHEMA
from ownerline.sources.csv_files import read_csv
from ownerline.sources.stata import read_stata
from tests.support import (
    make_answer_response,
    make_answer_row,
    get_final_plan,
    frame,
    response,
    make_response_file,
    collect_tuples,
)

NAME = 'Acme "Société" Bearings, Pvt. Ltd.'
OWNER = "Alpha Industrial and Financial Holdings (Overseas) Limited"
YEARS = range(1995, 2016)


def _list_part_files(export_dir: Path) -> list[Path]:
    return sorted(export_dir.glob("v*/part-*"))


def _export_size_bytes(export_dir: Path) -> int:
    return sum(part.stat().st_size for part in _list_part_files(export_dir))


def test_compact_release_matches_plain_release_and_is_smaller(spark, tmp_path):
    firms_df = frame(
        spark,
        "firm_years",
        [{"bvd_id_number": "A", "year": year, "companyname": NAME} for year in YEARS],
    )
    registry = Registry(
        firms_df, frame(spark, "control_links", []), frame(spark, "ownership_names", [])
    )
    owners = [f"{OWNER} {i}" for i in range(10)]
    answer = make_answer_response(
        *(make_answer_row(year=year, company_name=NAME, GUO=owners) for year in YEARS)
    )
    files = [
        make_response_file("A", "websearch", response("A report.")),
        make_response_file("A", "json", answer),
    ]
    workspace = Workspace(
        spark, f"{tmp_path}/state", frame(spark, "response_files", files)
    )
    inputs = workspace, registry, ReplayResponder(frame(spark, "model_calls", []))
    compact_dir = tmp_path / "compact"
    plain_dir = tmp_path / "plain"

    rows = collect_tuples(
        build_release(*inputs, str(compact_dir), "panel"), *PANEL_SCHEMA
    )
    assert len(rows) == len(YEARS) * len(owners)
    assert _export_size_bytes(compact_dir / "panel.csv") < len(rows) * len(OWNER) / 4
    assert (
        collect_tuples(read_csv(spark, f"{compact_dir}/panel.csv", PANEL_SCHEMA))
        == rows
    )
    assert (
        collect_tuples(read_stata(spark, f"{compact_dir}/panel.dta", PANEL_SCHEMA))
        == rows
    )
    assert collect_tuples(
        read_csv(spark, f"{compact_dir}/master.csv", MASTER_SCHEMA), "year"
    ) == [(year,) for year in YEARS]

    build_release(*inputs, str(plain_dir), "panel", plain=True)
    for export_name in ("panel.csv", "master.csv"):
        decompressed = [
            gzip.decompress(part.read_bytes())
            for part in _list_part_files(compact_dir / export_name)
        ]
        assert decompressed == [
            part.read_bytes() for part in _list_part_files(plain_dir / export_name)
        ]
    stata_pdfs = (
        pd.concat(map(pd.read_stata, _list_part_files(folder / "panel.dta")))
        for folder in (compact_dir, plain_dir)
    )
    pd.testing.assert_frame_equal(*stata_pdfs)
    assert (
        _export_size_bytes(compact_dir / "panel.dta")
        < _export_size_bytes(plain_dir / "panel.dta") * 0.6
    )


@pytest.mark.parametrize(("formatted", "kept"), [("A", ["B"]), ("C", ["A", "B"])])
def test_excludes_superseded_files_without_join_per_output(
    spark, tmp_path, formatted, kept
):
    files = [
        {"file_name": f"{bvd_id}_gpt-5_panel.csv", "content": "year\n1995\n1996\n"}
        for bvd_id in "AB"
    ]
    workspace = Workspace(
        spark, f"{tmp_path}/state", panel_files=frame(spark, "panel_files", files)
    )
    workspace.panels.commit(
        spark.range(1).selectExpr(
            f"'{formatted}' AS bvd_id", "'gpt-5' AS model", "2000 AS year"
        )
    )
    release_df = publish_release(workspace, f"{tmp_path}/output")
    old_rows = [
        (False, f"{bvd_id}_gpt-5_panel.csv", year)
        for bvd_id in kept
        for year in (1995, 1996)
    ]
    assert collect_tuples(release_df, "is_new", "file_name", "year") == [
        *old_rows,
        (True, f"{formatted}_gpt-5_panel.csv", 2000),
    ]
    assert "Join" not in get_final_plan(release_df)
