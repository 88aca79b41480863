"""Tests for fact extraction from research reports. All reports are synthetic."""

from collections import defaultdict

from ownerline.operators.research_facts import parse_research_facts
from ownerline.plans import research
from ownerline.plans.registry import Registry
from ownerline.queries.names import NAME_DICTIONARY_SQL
from ownerline.queries.responses import (
    extract_research_facts,
    build_panel_from_research,
)
from ownerline.schemas import OWNER_ID_COLUMNS
from tests.brute_force import responses as slow
from tests.support import frame, collect_dicts, collect_tuples

_FACT_COLUMNS = ("role", "owner", "country", "start_year", "end_year")


def _extract_facts_by_report(spark, *reports: str | None) -> list[list[dict]]:
    facts_df = parse_research_facts(
        frame(spark, "research_reports", [{"text": text} for text in reports])
    )
    rows = sorted(
        collect_dicts(facts_df),
        key=lambda row: [row[name] for name in ("section_pos", "statement_pos")],
    )
    return [
        [row for row in rows if row["report_id"] == report_id]
        for report_id, _ in enumerate(reports, 1)
    ]


def _to_fact_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row[name] for name in _FACT_COLUMNS) for row in rows if row["role"]]


def test_extracts_facts_from_sentences(spark):
    cases = {
        "From 1995 to 2004 Acme was a subsidiary of Globex (Japan).": [
            ("parent", "Globex", "Japan", 1995, 2004)
        ],
        "Japan-based Globex Co. Ltd. and Iron and Wire Pvt. Ltd. (45%) (USA) controlled the firm until 2001. "
        "In that period it was ultimately owned by **Top Inc.**": [
            ("parent", "Globex Co. Ltd.", "Japan", None, 2001),
            ("parent", "Iron and Wire Pvt. Ltd.", "USA", None, 2001),
            ("guo", "Top Inc.", None, None, 2001),
        ],
        "Acme Ltd. has belonged to Initech Ltd. since 2005. Hooli S.A. (based in France) ultimately controlled "
        "Acme Ltd. between 2005 and 2009.": [
            ("parent", "Initech Ltd.", None, 2005, None),
            ("guo", "Hooli S.A.", "France", 2005, 2009),
        ],
        "In 1998, the company was taken over by Globex, who held it until 2003. Initech bought it in 2004.": [
            ("parent", "Globex", None, 1998, 2003),
            ("parent", "Initech", None, 2004, None),
        ],
        "During 1997, it had no parent company.": [("parent", None, None, 1997, 1997)],
        "- **1995 to 2015**: held by Two\nLines Ltd. (seat unknown); ultimate owner: Top Ltd..": [
            ("parent", "Two\nLines Ltd.", None, 1995, 2015),
            ("guo", "Top Ltd.", None, 1995, 2015),
        ],
        "Acme Ltd. owned Little Corp. from 1997 to 2005. From 1996 to 1999, Tiny AG was a subsidiary of the firm. "
        "Despite press reports, the firm was not owned by Globex from 2000 to 2001. Initech supplied it in 2002. "
        "Hooli bid for the firm in 2000, but the offer lapsed.": [],
    }
    facts_by_report = _extract_facts_by_report(
        spark, *[f"# Acme Ltd.: ownership history\n\n{text}" for text in cases]
    )
    assert list(map(_to_fact_tuples, facts_by_report)) == list(cases.values())


def test_parses_field_lists_and_tables_with_any_column_layout(spark):
    wide_table_facts, narrow_table_facts, field_list_facts = _extract_facts_by_report(
        spark,
        "Founded in 1980.\r\n\r\n| Legal name | Parent country | JV | Direct parent | GUO | Period |\r\n"
        "|---|:--|---|---|---|---|\r\n"
        "| Acme Ltd | Japan<br>USA | 1 | Globex<br>**Iron and Wire (India) Ltd.** | Top (Fiji) | 2000–2015+ |\r\n"
        "| Acme Ltd | — | 0 | Not applicable (standalone) | N/A | 1999 |\r\n\r\n"
        "| Year | Sales |\n|---|---|\n| 2001 | 5 |",
        "| parent_company_name_orbis | year |\n| --- | --- |\n| A Ltd. (India) / B Co., Limited | 2001 to present |",
        "### 1995–2003\n- Founding year: 1980\n- Country of GUO: India; unknown\n- Ultimate owner: X; Y\n\n"
        "### 2004\n- Parent company: None\n- Link: https://a.example",
    )
    assert _to_fact_tuples(wide_table_facts) == [
        ("parent", "Globex", "Japan", 2000, None),
        ("parent", "Iron and Wire (India) Ltd.", "USA", 2000, None),
        ("guo", "Top", "Fiji", 2000, None),
        ("parent", None, None, 1999, 1999),
        ("guo", None, None, 1999, 1999),
    ]
    assert [
        (row["status"], row["jv"], row["establishment_year"])
        for row in wide_table_facts[2:4]
    ] == [
        ("owner", 1, 1980),
        ("no_owner", 0, 1980),
    ]
    assert _to_fact_tuples(narrow_table_facts) == [
        ("parent", "A Ltd.", "India", 2001, None),
        ("parent", "B Co., Limited", None, 2001, None),
    ]
    assert _to_fact_tuples(field_list_facts) == [
        ("guo", "X", "India", 1995, 2003),
        ("guo", "Y", None, 1995, 2003),
        ("parent", None, None, 2004, 2004),
    ]


def test_period_and_negation_are_scoped_per_clause(spark):
    globex = ("parent", "Globex Ltd", None)
    initech = ("parent", "Initech Inc", None)
    cases = {
        "Acme was owned by Globex Ltd from 1995 to 2004 and by Initech Inc from 2005 to 2015": [
            (*globex, 1995, 2004),
            (*initech, 2005, 2015),
        ],
        "Acme belonged to Globex Ltd until 2004, when it was sold to Initech Inc": [
            (*globex, None, 2004),
            (*initech, 2004, None),
        ],
        "Acme, which was not listed, was owned by Globex Ltd, a mill founded in 1950, since 1999.": [
            (*globex, 1999, None)
        ],
        "From 2001 to 2002 it was not owned by Globex Ltd but by Initech Inc": [
            (*initech, 2001, 2002)
        ],
        "It was held by Globex Ltd in 1997 and was bought by Initech Inc in 1998.": [
            (*globex, 1997, 1997),
            (*initech, 1998, None),
        ],
        "In 1996 its owners were Port Authority of Nowhere and Bharat Iron and Wire Ltd": [
            ("parent", name, None, 1996, 1996)
            for name in ("Port Authority of Nowhere", "Bharat Iron and Wire Ltd")
        ],
    }
    facts_by_report = _extract_facts_by_report(
        spark,
        *cases,
        *[f"# Ownership of Acme Steel Ltd., 1995–2015\n\n{text}" for text in cases],
    )
    assert list(map(_to_fact_tuples, facts_by_report)) == 2 * list(cases.values())


def test_statements_without_facts_are_rejected_with_text_and_reason(spark, tmp_path):
    reasons = {
        "The annual meeting was held by video in 2010.": "unparsed",
        "It was owned by its founders in 1996.": "unparsed",
        "It was owned by Globex Ltd after the death of its founder.": "unparsed",
        "It was owned by Globex Ltd from 1995 to 1997 as well as from 2001 to 2003.": "unparsed",
        "Globex Ltd was bought by Hooli in 2001.": "other_company",
        "It was never owned by Hooli.": "denied",
    }
    reports = [
        {
            "bvd_id": "A",
            "model": "m",
            "text": f"# Acme Ltd.: ownership history\n\n{text}",
        }
        for text in reasons
    ]
    result = research.extract_facts(
        frame(spark, "research_reports", reports), str(tmp_path)
    )
    assert (
        result.rows.collect() == []
        and dict(collect_tuples(result.set_aside, "statement", "reason")) == reasons
    )


def test_panel_uses_one_report_with_facts_and_is_overwritten_on_rerun(spark, tmp_path):
    markdown_table = (
        "| Years | Parent | GUO | Founded |\n|---|---|---|---|\n| until 1997 | Zed (USA) | Top (India) | 1996 |\n"
        "| 1997-2015+ | Bee; Zed (Fiji) | | 1996 |"
    )
    report_rows = [
        ("A", None, markdown_table),
        ("A", 9, "It was owned by Later."),
        ("B", None, "Nothing."),
        ("B", 8, None),
    ]
    report_rows += [
        ("B", 7, "It was owned by Newest."),
        ("B", 6, "It was owned by Older."),
        ("C", 5, ""),
        ("Z", 4, markdown_table),
    ]
    reports = [
        dict(zip(("bvd_id", "report_id", "text"), row), model="m")
        for row in report_rows
    ]
    firms_df = frame(
        spark,
        "firm_years",
        [{"bvd_id_number": bvd_id, "companyname": "Firm"} for bvd_id in "ABC"],
    )
    names_df = frame(
        spark, "ownership_names", [{"companyname": "Zed", "bvd_id_number": "US1"}]
    )
    for _ in range(2):
        registry = Registry(firms_df, frame(spark, "control_links", []), names_df)
        result = research.panel_from_research(
            frame(spark, "research_reports", reports), registry, str(tmp_path)
        )
    assert collect_tuples(result.set_aside, "bvd_id", "reason") == [
        ("C", "no_facts"),
        ("Z", "unknown_company"),
    ]
    assert (
        collect_tuples(result.rows.where("bvd_id = 'B'"), "parent_company_name_orbis")
        == [("Newest",)] * 21
    )
    columns = "year slot jv parent_company_name_orbis parent_bvd_id parent_company_country guo_fav_india".split()
    assert collect_tuples(
        result.rows.where("bvd_id = 'A' AND year < 1999"), *columns
    ) == [
        (1995, 0, None, None, None, None, None),
        (1996, 0, 0, "Zed", "US1", "United States", "Top"),
        (1997, 0, 1, "Bee", None, None, "Top"),
        (1997, 1, 1, "Zed", "US1", "United States", "Top"),
        (1998, 0, 1, "Bee", None, None, None),
        (1998, 1, 1, "Zed", "US1", "Fiji", None),
    ]


def test_research_panels_cover_all_years_and_use_name_dictionary_ids(
    spark, medium_tables
):
    ids_by_name = {
        row["name"]: row["bvd_id"] for row in medium_tables.sql(NAME_DICTIONARY_SQL)
    }
    years_by_panel = defaultdict(set)
    for row in collect_dicts(build_panel_from_research(spark, medium_tables.folder)):
        years_by_panel[row["bvd_id"], row["model"]].add(row["year"])
        assert all(
            row[id_col] == ids_by_name.get(row[name_col])
            for name_col, id_col in OWNER_ID_COLUMNS.items()
        )
    assert len(years_by_panel) > 200 and all(
        years == set(range(1995, 2016)) for years in years_by_panel.values()
    )


def test_unrecognized_phrasing_is_reported_as_unparsed(spark):
    statement = "Globex built up a majority stake over 2001."
    unparsed, *empty_results = _extract_facts_by_report(
        spark, f"A mill opened. {statement}", "Nothing is known.", "", None
    )
    assert [(row["status"], row["statement"]) for row in unparsed] == [
        ("unparsed", statement)
    ]
    assert empty_results == [[], [], []]


def test_extracted_owners_appear_in_source_report(spark, medium_tables):
    extra_reports = medium_tables["research_reports"]
    reports = {
        (row["report_id"], row["bvd_id"], row["model"]): row["text"]
        for row in extra_reports
    }
    for key, envelope in slow.envelopes(medium_tables, "websearch").items():
        reports[None, *key[:2]] = slow.first_text(envelope)
    facts_by_report = defaultdict(set)
    for fact in collect_dicts(extract_research_facts(spark, medium_tables.folder)):
        report_key = fact["report_id"], fact["bvd_id"], fact["model"]
        assert fact["owner"] in reports[report_key].replace("\r\n", "\n")
        assert "|" not in fact["owner"] and (fact["start_year"] or fact["end_year"])
        facts_by_report[report_key].add(tuple(fact[name] for name in _FACT_COLUMNS))
    assert len(facts_by_report) > 0.8 * len(reports)
    facts_by_text = {
        text: facts_by_report[report_key] for report_key, text in reports.items()
    }
    assert all(
        facts_by_report[report_key] == facts_by_text[text]
        for report_key, text in reports.items()
    )
