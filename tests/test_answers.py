import json
from random import Random

import pytest

from ownerline.functions.json_text import parse_strict_json
from ownerline.operators.answers import answer_rows, explode_owners, parse_answers
from ownerline.operators.panel import preferred_owner
from ownerline.operators.responses import parse_envelopes, with_response_key
from ownerline.plans.formatting import format_panels
from ownerline.plans.registry import Registry
from ownerline.plans.workspace import Workspace
from ownerline.queries import responses as queries
from ownerline.queries import steps
from ownerline.schemas import ANSWER_SCHEMA, PANEL_SCHEMA
from ownerline.sources.tables import read_table
from tests.brute_force import responses as slow
from tests.support import (
    make_answer_response,
    make_answer_row,
    assert_same_rows,
    frame,
    response,
    make_response_file,
    collect_dicts,
    collect_tuples,
)


def _parse_answers(spark, **texts_by_id: str):
    files = [
        make_response_file(bvd_id, "json", response(None, text))
        for bvd_id, text in texts_by_id.items()
    ]
    return parse_answers(with_response_key(frame(spark, "response_files", files)))


def test_decode_answers(spark, tables):
    assert_same_rows(
        queries.decode_answers(spark, tables.folder),
        slow.flat_map_answers(tables, slow.answer_rows),
    )


def test_explode_owners(spark, tables):
    assert_same_rows(
        queries.explode_owners(spark, tables.folder),
        slow.flat_map_answers(tables, slow.owner_rows),
    )


def test_recover_answers(spark, tables):
    assert_same_rows(
        queries.salvage_answers(spark, tables.folder),
        slow.flat_map_answers(tables, slow.salvaged_rows),
    )


def test_select_preferred_owner(spark, tables):
    def build_expected_rows(envelope):
        rows = slow.owner_rows(envelope)
        return [
            {
                name: row[name]
                for name in ("row_pos", "slot", "year", "guo", "guo_country")
            }
            | {"preferred_last": slow.select_preferred_guo(rows, row)}
            | {
                "preferred_keep": (
                    row["guo"]
                    if row["guo_country"] == "India"
                    else slow.select_preferred_guo(rows, row)
                )
            }
            for row in rows
        ]

    assert_same_rows(
        queries.select_preferred_owner(spark, tables.folder),
        slow.flat_map_answers(tables, build_expected_rows),
    )


def test_each_answer_is_formatted_or_rejected(spark, tables):
    formatter = slow.PanelFormatter(tables)
    expected_panel = []
    expected_rejects = []
    for (bvd_id, model, _), envelope in slow.envelopes(tables, "json").items():
        try:
            expected_panel += formatter(bvd_id, model, envelope)
        except slow.RejectedAnswerError as error:
            expected_rejects.append(
                {
                    "bvd_id": bvd_id,
                    "model": model,
                    "reason": error.reason,
                    "missing": error.missing,
                }
            )
    assert_same_rows(queries.format_panel(spark, tables.folder), expected_panel)
    assert_same_rows(
        queries.find_rejected_answers(spark, tables.folder), expected_rejects
    )


def test_pre_cleaning_steps_match_reference(spark, tables):
    formatter = slow.PanelFormatter(tables)
    panels = {
        key[:2]: slow.empty_if_rejected(formatter.uncleaned, *key[:2], envelope)
        for key, envelope in slow.envelopes(tables, "json").items()
    }
    assert_same_rows(
        steps.build_uncleaned_panel(spark, tables.folder),
        [row for rows in panels.values() for row in rows],
    )
    expected_answers = [
        {
            "bvd_id": bvd_id,
            "model": model,
            "company_name_orbis": formatter.names[bvd_id],
            "answer_rows": rows[-1]["row_pos"] + 1,
        }
        for (bvd_id, model), rows in panels.items()
        if rows
    ]
    assert_same_rows(steps.identify_answers(spark, tables.folder), expected_answers)


def test_all_json_orientations_decode_to_same_rows(spark):
    records = [
        make_answer_row(year=1995 + offset, GUO=["A", "B"]) for offset in range(21)
    ]
    column_lists = {key: [record[key] for record in records] for key in ANSWER_SCHEMA}
    indexed_columns = {
        key: {str(index): values[index] for index in reversed(range(21))}
        for key, values in column_lists.items()
    }
    answers_df = _parse_answers(
        spark,
        records=json.dumps(records),
        lists=json.dumps(column_lists),
        labelled=json.dumps(indexed_columns),
    )
    expected = [
        (offset, 1995 + offset, ["A", "B"]) for offset in range(21) for _ in range(3)
    ]
    assert collect_tuples(answer_rows(answers_df), "row_pos", "year", "guo") == expected


def test_rejects_invalid_json_and_schema_mismatches(spark):
    # Synthetic answers, each deliberately malformed.
    valid_json = json.dumps([make_answer_row(year=1995)])
    answers_df = _parse_answers(
        spark,
        fenced=f"```json\n{valid_json}\n```",
        followed=f"{valid_json} Hope this helps!",
        marked=f'{valid_json},{{"end_of_text":"0"}}] junk',
        nan=valid_json.replace("1995", "NaN"),
        lowercase=valid_json.replace('"GUO"', '"guo"'),
        ragged=json.dumps(make_answer_row(year=[1995, 1996], GUO=["A"])),
        scalars=json.dumps(make_answer_row(year=1995)),
    )
    assert collect_tuples(answers_df, "bvd_id", "reason", "missing") == [
        ("fenced", "invalid_json", None),
        ("followed", "invalid_json", None),
        ("lowercase", "missing_keys", ["GUO"]),
        ("marked", "invalid_json", None),
        ("nan", "invalid_json", None),
        ("ragged", "bad_shape", None),
        ("scalars", "bad_shape", None),
    ]


def test_json_validation_matches_python_on_fuzzed_input(spark):
    # Fuzz a valid JSON document with random insertions, deletions and truncations.
    rng = Random(1)
    valid_json = r'{"a": [1, -0.5e+3, true, null, "x\"\\ 1"], "": {"7": false}}'
    texts = ['"open', "1", ""]
    for _ in range(3000):
        text = valid_json
        for position in rng.sample(range(len(valid_json)), rng.randint(1, 2)):
            inserted = rng.choice(["", *'"\\:,[]{}01-.e \n'])
            num_deleted = rng.choice([0, 1, 1, 3, 99])
            text = text[:position] + inserted + text[position + num_deleted :]
        texts.append(text)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = df.selectExpr(
        "text", f"{parse_strict_json('text')} IS NOT NULL"
    ).collect()
    assert [
        text
        for text, is_json in results
        if is_json != (slow.parse_json(text) is not slow.INVALID)
    ] == []


def test_envelope_parsing_is_independent_of_size_threshold(spark, tables):
    # Synthetic envelopes covering every JSON type at every nesting level.
    values = [
        None,
        5,
        5.0,
        2.5,
        1e30,
        True,
        "7",
        "",
        "[{}]",
        '{"text": "x"}',
        [],
        [3],
        {},
    ]
    values.append({"b": [1.0, "é\U0001f600"], "a": 0})
    valid_item = {"content": [{"text": "answer"}]}

    def make_envelopes(value) -> list:
        outputs = [
            value,
            [value, valid_item],
            *(
                [{"content": variant}, valid_item]
                for variant in (value, [value], [{"text": value}])
            ),
        ]
        responses = [value, *({"output": output} for output in outputs)]
        responses += [{"usage": value}, {"usage": {"input_tokens": value}}]
        return [
            value,
            {"timestamp": value},
            *({"response": variant} for variant in responses),
        ]

    contents = [
        json.dumps(envelope) for value in values for envelope in make_envelopes(value)
    ] + ['{"response": 1, "response": {}}']
    synthetic_df = frame(
        spark,
        "response_files",
        [{"file_name": "x", "content": content} for content in contents],
    )
    files_df = read_table(spark, tables.folder, "response_files").unionByName(
        synthetic_df
    )
    assert_same_rows(
        parse_envelopes(files_df, at_once_bytes=0),
        collect_dicts(parse_envelopes(files_df)),
    )


def test_decodes_json_like_strings_and_duplicate_index_labels(spark):
    fields = {
        "year": {"0": "true", "1": True},
        "GUO": {"0": '["x"]', "1": "null"},
        "sources": {"1": ["a:", ":", 1e2]},
    }
    text = json.dumps(make_answer_row(**fields, company_name="{}")).replace(
        '{"0": "true"', '{"1": 5, "0": "true"'
    )
    assert collect_tuples(
        answer_rows(_parse_answers(spark, one=text)),
        "row_pos",
        "year",
        "company_name",
        "sources",
        "guo",
    ) == [
        (0, None, "{}", None, ['["x"]']),
        (1, 1, "{}", '["a:",":",100]', ["null"]),
    ]


def test_non_string_values_are_serialized_as_canonical_json(spark):
    text = json.dumps(
        [
            make_answer_row(
                company_name=1996.0,
                sources={"b": 1, "a": [2.0, 2.5]},
                GUO=[True, ["x"]],
            )
        ]
    )
    decoded_df = answer_rows(_parse_answers(spark, one=text)).drop("bvd_id", "model")
    assert collect_tuples(decoded_df, "company_name", "sources", "guo") == [
        ("1996", '{"a":[2,2.5],"b":1}', ["true", '["x"]'])
    ]
    assert_same_rows(decoded_df, slow.decode(slow.parse_json(text)))


def test_explode_owners_cycles_shorter_arrays(spark):
    ragged_row = make_answer_row(
        parent_company_name_orbis=["A", "B", "C"], GUO=["x", "y"], GUO_country=[]
    )
    empty_row = {
        key: [] if dtype.startswith("array") else None
        for key, dtype in ANSWER_SCHEMA.items()
    }
    owners_df = explode_owners(
        answer_rows(_parse_answers(spark, one=json.dumps([ragged_row, empty_row])))
    )
    assert collect_tuples(
        owners_df, "row_pos", "slot", "parent_company_name_orbis", "guo", "guo_country"
    ) == [
        (0, 0, "A", "x", None),
        (0, 1, "B", "y", None),
        (0, 2, "C", "x", None),
        (1, 0, None, None, None),
    ]


def test_preferred_country_and_tie_breaking_are_configurable(spark):
    row = make_answer_row(
        year=1995, GUO=["J1", "I", "J2"], GUO_country=["Japan", "India", "Japan"]
    )
    owners_df = explode_owners(
        answer_rows(_parse_answers(spark, one=json.dumps([row])))
    )
    preferred_df = owners_df.select(
        "slot",
        preferred_owner("Japan").alias("last"),
        preferred_owner("Japan", "keep").alias("keep"),
    )
    assert collect_tuples(preferred_df) == [
        (0, "J2", "J1"),
        (1, "J2", "J2"),
        (2, "J2", "J2"),
    ]
    with pytest.raises(ValueError, match="ties"):
        preferred_owner(ties="first")


def test_formats_selected_company_idempotently(spark, tmp_path):
    def make_year_row(year, owners, countries, period, jv):
        company_fields = {
            "company_name": "Acme",
            "company_international_name": "ACME",
            "sources": "u",
        }
        owner_fields = {
            "parent_company_name_orbis": owners,
            "GUO": owners,
            "parent_company_ownership_years": period,
        }
        country_fields = {"parent_company_country": countries, "GUO_country": countries}
        return make_answer_row(
            year=year,
            establishment_year=1996,
            JV=jv,
            **company_fields,
            **owner_fields,
            **country_fields,
        )

    answer = make_answer_response(
        make_year_row(1995, "N/A (not yet incorporated)", None, None, 0),
        make_year_row(1996, ["Globex", "Bharat Co"], ["USA", "India"], "1996-1996", 1),
        make_year_row(1997, "Initech", "USA", "1997-2015+", 0),
    )
    owners = [("Bharat Co", "IN2"), ("Globex", "US3")]
    registry = Registry(
        frame(
            spark,
            "firm_years",
            [
                {"bvd_id_number": bvd_id, "companyname": "Acme Ltd."}
                for bvd_id in ("IN*1", "IN91")
            ],
        ),
        frame(spark, "control_links", []),
        frame(
            spark,
            "ownership_names",
            [{"companyname": name, "bvd_id_number": bvd_id} for name, bvd_id in owners],
        ),
    )
    files = [
        make_response_file(bvd_id, "json", answer, model)
        for bvd_id in ("IN*1", "IN91")
        for model in ("gpt-5", "other")
    ]
    workspace = Workspace(spark, str(tmp_path), frame(spark, "response_files", files))
    for _ in range(2):
        format_panels(workspace, registry, model="gpt-5", company_ids=["IN*1"])

    rows = (
        workspace.panels.read()
        .orderBy("row_pos", "slot")
        .select(*PANEL_SCHEMA)
        .collect()
    )
    assert [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ] == [
        "IN*1,1995,1996,,,,,,,,,,,,,,u",
        "IN*1,1996,1996,Acme Ltd.,Acme,ACME,Globex,US3,1996-1996,United States,1,Globex,US3,United States,"
        "Bharat Co,IN2,u",
        "IN*1,1996,1996,Acme Ltd.,Acme,ACME,Bharat Co,IN2,1996-1996,India,1,Bharat Co,IN2,India,Bharat Co,IN2,u",
        "IN*1,1997,1996,Acme Ltd.,Acme,ACME,Initech,,1997-2015+,United States,0,Initech,,United States,Initech,,u",
    ]
