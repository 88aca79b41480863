from collections import defaultdict
from itertools import product

import pandas as pd

from ownerline.plans.release import consolidate_panels, update_release
from ownerline.queries import release as queries
from ownerline.queries.names import NAME_DICTIONARY_SQL
from ownerline.schemas import PANEL_SCHEMA
from ownerline.sources.folders import read_folder
from ownerline.sources.ledger import read_published
from tests.brute_force import panel_files as slow
from tests.support import assert_same_rows, frame, collect_tuples


def _published(tables) -> dict[tuple, list[dict]]:
    panels = defaultdict(list)
    for row in tables["panel_release"]:
        panels[row["bvd_id"], row["model"]].append(row)
    return panels


def test_consolidate_panels(spark, tables):
    assert_same_rows(
        queries.consolidate_panels(spark, tables.folder), slow.consolidate_files(tables)
    )


def test_audit_panel_files(spark, tables):
    expected = []
    for file_name, status, records in slow.parse_csv_files(tables):
        header, *body = records or [[]]
        columns = list(dict.fromkeys(column.lower() for column in header))
        findings = {
            "records": len(body),
            "short_records": sum(len(record) < len(header) for record in body),
            "missing_columns": sorted(PANEL_SCHEMA.keys() - columns),
            "extra_columns": sorted(columns - PANEL_SCHEMA.keys()),
            "reordered": [name for name in columns if name in PANEL_SCHEMA]
            != [name for name in PANEL_SCHEMA if name in columns],
        }
        expected.append(
            {"file_name": file_name, "status": status}
            | (findings if status == "ok" else dict.fromkeys(findings))
        )
    assert_same_rows(queries.audit_panel_files(spark, tables.folder), expected)


def test_upsert_release(spark, tables):
    expected = [
        {name: row[name] for name in PANEL_SCHEMA}
        | {
            "bvd_id": bvd_id,
            "model": model,
            "source_row": row.get("row_no", row.get("row_pos")),
        }
        | {"origin": "release" if "row_no" in row else "file"}
        for (bvd_id, model), rows in (
            _published(tables) | slow.group_by_company(tables)
        ).items()
        for row in rows
    ]
    assert_same_rows(queries.upsert_release(spark, tables.folder), expected)


def test_extend_registry_panel(spark, tables):
    def get_last_non_empty(rows: list[dict], column: str):
        return next((row[column] for row in reversed(rows) if row[column]), None)

    by_origin = {
        origin: defaultdict(lambda: defaultdict(list))
        for origin in ("registry", "model")
    }
    for row in sorted(tables["control_links"], key=lambda row: row["row_no"]):
        by_origin["registry"][row["bvd_id_number"], row["year_of_control"]][
            row["orbis_controlling_name"]
        ].append({"parent_bvd_id": row["controlling_bvd_id"]})
    for (bvd_id, model), rows in (
        _published(tables) | slow.group_by_company(tables)
    ).items():
        for row in (
            sorted(rows, key=lambda row: row.get("row_no", row.get("row_pos")))
            if model == "gpt-5"
            else ()
        ):
            by_origin["model"][bvd_id, row["year"]][
                row["parent_company_name_orbis"]
            ].append(row)
    ids_by_name = {
        row["name"]: row["bvd_id"] for row in tables.sql(NAME_DICTIONARY_SQL)
    }
    expected = []
    for key in product(
        {row["bvd_id_number"] for row in tables["firm_years"]} - {None, ""},
        range(1995, 2016),
    ):
        parent_names = {
            origin: set(filter(None, parents[key]))
            for origin, parents in by_origin.items()
        }
        origin = next(filter(parent_names.get, parent_names), "none")
        disputed = (
            all(parent_names.values())
            and parent_names["registry"] != parent_names["model"]
        )
        expected += [
            {
                "bvd_id": key[0],
                "year": key[1],
                "parent_name": name,
                "origin": origin,
                "disputed": disputed,
            }
            | {
                "parent_bvd_id": name
                and (
                    get_last_non_empty(by_origin[origin][key][name], "parent_bvd_id")
                    or ids_by_name.get(name)
                )
            }
            | {
                "parent_country": name
                and get_last_non_empty(
                    by_origin["model"][key][name], "parent_company_country"
                )
            }
            for name in parent_names.get(origin, [None])
        ]
    assert_same_rows(queries.extend_registry_panel(spark, tables.folder), expected)


def test_release_diff(spark, tables):
    def get_owners(rows: list[dict], year: int) -> list:
        rows = [row for row in rows if row["year"] == year]
        columns = ("parent_company_name_orbis", "guo")
        return [
            sorted({row[name] for row in rows if row[name]}) if rows else None
            for name in columns
        ]

    published = _published(tables)
    incoming = slow.group_by_company(tables)
    expected = []
    for key in published.keys() & incoming.keys():
        for year in {row["year"] for row in published[key] + incoming[key]} - {None}:
            old = get_owners(published[key], year)
            new = get_owners(incoming[key], year)
            if old != new:
                change = (
                    "added"
                    if old[0] is None
                    else "removed" if new[0] is None else "changed"
                )
                owner_lists = dict(
                    zip(
                        ["old_parents", "old_guos", "new_parents", "new_guos"],
                        old + new,
                    )
                )
                expected.append(
                    {"bvd_id": key[0], "model": key[1], "year": year, "change": change}
                    | owner_lists
                )
    assert_same_rows(queries.release_diff(spark, tables.folder), expected)


def test_consolidates_local_folder_to_csv_and_stata(spark, tmp_path):
    # Synthetic company files; the last two are intentionally malformed.
    contents = {
        "IN*1_gpt-5_panel.csv": "BVD_ID,year,GUO\nIN*1,1996.0,Acme\n",
        "IN991_gpt-5_panel.csv": 'guo,BVD_ID,year\r\n"Two\nLines",IN991,1997\r\n',
        "notes.txt": "BVD_ID\nignored\n",
        "IN2_gpt-5_panel.csv": "",
        "IN3_gpt-5_panel.csv": 'BVD_ID\n"IN3',
    }
    input_dir = tmp_path / "panels"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())

    assert (
        consolidate_panels(
            read_folder(spark, str(input_dir)), str(output_dir), "all"
        ).files_merged
        == 2
    )

    for suffix, reader in (("csv", pd.read_csv), ("dta", pd.read_stata)):
        export_pdf = pd.concat(
            reader(part)
            for part in (output_dir / f"all.{suffix}").glob(f"v*/*.{suffix}")
        )
        assert [name.lower() for name in export_pdf.columns] == list(PANEL_SCHEMA)
        rows = sorted(
            export_pdf[["BVD_ID", "year", "GUO"]].itertuples(index=False, name=None)
        )
        assert rows == [("IN*1", 1996, "Acme"), ("IN991", 1997, "Two\nLines")]
    assert collect_tuples(read_published(spark, f"{output_dir}/malformed_files")) == [
        ("IN2_gpt-5_panel.csv", "empty", ""),
        ("IN3_gpt-5_panel.csv", "unclosed_quote", 'BVD_ID\n"IN3'),
    ]


def test_update_release_is_idempotent(spark, tmp_path):
    published = [
        {"model": "gpt-5", "bvd_id": bvd_id, "year": year}
        for bvd_id in "AB"
        for year in (1995, 1996)
    ]
    release_df = frame(spark, "panel_release", published)
    files_df = frame(
        spark,
        "panel_files",
        [{"file_name": "A_gpt-5_panel.csv", "content": "year\n2001\n"}],
    )
    for _ in range(2):
        update_release(release_df, files_df, str(tmp_path))
        release_df = read_published(spark, f"{tmp_path}/release")
        assert collect_tuples(release_df, "bvd_id", "year", "origin", "source_row") == [
            ("A", 2001, "file", 0),
            ("B", 1995, "release", 3),
            ("B", 1996, "release", 4),
        ]
