import json
from collections import defaultdict

from ownerline.operators.context import CONTEXT_COLUMNS
from ownerline.queries import master as queries
from ownerline.schemas import ANSWER_SCHEMA
from tests.brute_force import responses as slow
from tests.support import collect_dicts


def test_context_json_contains_all_rows_in_order(spark, tables):
    rows_by_company = defaultdict(list)
    for row in tables.sql(
        f"FROM ({queries.COMPANY_CONTEXT_SQL}) ORDER BY year NULLS LAST, firm_row_no, control_row_no"
    ):
        rows_by_company[row["bvd_id"]].append(row)
    documents = collect_dicts(queries.context_json(spark, tables.folder))
    assert sorted(document["bvd_id"] for document in documents) == sorted(
        rows_by_company
    )
    for document in documents:
        rows = rows_by_company[document["bvd_id"]]
        expected = [
            (name, [(str(index), row[name]) for index, row in enumerate(rows)])
            for name in CONTEXT_COLUMNS
        ]
        assert json.loads(document["context"], object_pairs_hook=list) == expected
        assert document["row_count"] == len(rows)


def test_research_prompts_depend_only_on_company_names(spark, tables):
    prompts = {}
    rows = collect_dicts(queries.research_prompts(spark, tables.folder))
    assert len(rows) == len(tables.sql(queries.FIRST_NAMES_SQL))
    for row in rows:
        names = (row["company_name"], row["company_international_name"])
        assert all(
            part in row["prompt"]
            for part in [
                *filter(None, names),
                "1995",
                "2015",
                "India",
                "markdown",
                *ANSWER_SCHEMA,
            ]
        )
        assert prompts.setdefault(names, row["prompt"]) == row["prompt"]


def test_structuring_prompts_include_full_research_and_context(spark, tables):
    documents = {
        row["bvd_id"]: row
        for row in collect_dicts(queries.context_json(spark, tables.folder))
    }
    research = {
        key[:2]: slow.first_text(envelope)
        for key, envelope in slow.envelopes(tables, "websearch").items()
    }
    rows = collect_dicts(queries.structuring_prompts(spark, tables.folder))
    expected_keys = [
        key
        for key, text in research.items()
        if text is not None and key[0] in documents
    ]
    assert sorted((row["bvd_id"], row["model"]) for row in rows) == sorted(
        expected_keys
    )
    for row in rows:
        text, document = research[row["bvd_id"], row["model"]], documents[row["bvd_id"]]
        assert (row["research_chars"], row["context_rows"]) == (
            len(text),
            document["row_count"],
        )
        assert all(
            part in row["prompt"]
            for part in [text, document["context"], "1995", "2015", *ANSWER_SCHEMA]
        )
