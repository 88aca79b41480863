import pandas as pd
import pytest

from ownerline.cli import main
from ownerline.sources.tables import read_table
from tests.support import (
    Tables,
    make_answer_response,
    make_answer_row,
    response,
    make_response_file,
)


def test_pipeline_publishes_panel_from_raw_tables(spark, tmp_path, capsys):
    # A synthetic company whose research response is stored as a file and whose answer is in the call log.
    answer = make_answer_response(
        make_answer_row(
            year=1995, GUO=["Alpha", "Beta"], GUO_country=["India", "Japan"]
        )
    )
    Tables.write(
        tmp_path,
        firm_years=[{"bvd_id_number": "IN*1", "year": 1995, "companyname": "Acme"}],
        model_calls=[
            {"bvd_id": "IN*1", "model": "gpt-5", "stage": "json", "response": answer}
        ],
    )
    research_file = make_response_file("IN*1", "websearch", response("A report."))
    (tmp_path / "responses").mkdir()
    (tmp_path / "responses" / research_file["file_name"]).write_text(
        research_file["content"]
    )
    table_names = ("firm_years", "control_links", "ownership_names", "model_calls")
    input_args = [
        f"--{name.replace('_', '-')}={tmp_path}/{name}.parquet" for name in table_names
    ]

    main(
        [
            "run",
            f"--workspace={tmp_path}/state",
            f"--response-files={tmp_path}/responses",
            "--country=Japan",
            *input_args,
        ]
    )
    main(["export", f"--workspace={tmp_path}/state", f"--output={tmp_path}/files"])
    main(
        [
            "consolidate",
            f"--panel-files={tmp_path}/files",
            f"--output={tmp_path}/output",
            "--name=panel",
        ]
    )

    assert "1 files merged" in capsys.readouterr().out
    published_pdf = pd.concat(
        pd.read_stata(file)
        for file in (tmp_path / "output" / "panel.dta").glob("v*/*.dta")
    )
    assert published_pdf[["BVD_ID", "GUO", "GUO_fav_India"]].to_numpy().tolist() == [
        ["IN*1", "Alpha", "Beta"],
        ["IN*1", "Beta", "Beta"],
    ]
    release_rows = (
        read_table(spark, f"{tmp_path}/output", "panel_release")
        .orderBy("row_no")
        .collect()
    )
    assert [(row.bvd_id, row.model, row.guo) for row in release_rows] == [
        ("IN*1", "gpt-5", name) for name in ("Alpha", "Beta")
    ]


def test_runs_query_by_name(spark, medium_tables, tmp_path):
    main(
        [
            "query",
            "progress_counts",
            medium_tables.folder,
            f"--output={tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_research_requires_endpoint_or_call_log(spark, medium_tables, tmp_path):
    with pytest.raises(SystemExit, match="--endpoint"):
        main(
            [
                "research",
                f"--workspace={tmp_path}",
                f"--firm-years={medium_tables.folder}/firm_years.parquet",
            ]
        )
