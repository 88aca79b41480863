"""Test that multi-megabyte texts are processed without truncation. All test data is synthetic."""

import json

from pyspark.sql.functions import concat, repeat, split, substring

from ownerline.operators.answers import answer_rows, parse_answers, recover_answers
from ownerline.operators.citations import summarize_source_hosts
from ownerline.operators.panel_files import parse_files
from ownerline.operators.research_facts import parse_research_facts
from ownerline.operators.responses import extract_response_texts, with_response_key
from ownerline.sources.company_files import read_company_files, write_company_files
from tests.support import (
    make_answer_response,
    make_answer_row,
    frame,
    response,
    make_response_file,
    collect_tuples,
)

LONG_TEXT = 'a "quoted" word, then\r\na new line. ' * 60_000


def test_parses_long_csv_field(spark):
    escaped_text = LONG_TEXT.replace('"', '""')
    contents = {
        "closed.csv": f'sources,year\n"{escaped_text}",1996\n',
        "open.csv": f'sources,year\n"{escaped_text}',
    }
    files_df = frame(
        spark,
        "panel_files",
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    assert collect_tuples(parse_files(files_df), "status", "year", "sources") == [
        ("ok", 1996, LONG_TEXT),
        ("unclosed_quote", None, None),
    ]


def test_recovers_long_answer_from_code_fence(spark):
    answer_json = json.dumps(
        [make_answer_row(year=year) for year in range(5000)]
        + [make_answer_row(sources=LONG_TEXT)]
    )
    files_df = frame(
        spark,
        "response_files",
        [make_response_file("A", "json", response(f"```json\n{answer_json}\n```"))],
    )
    rows_df = answer_rows(recover_answers(with_response_key(files_df)))
    assert collect_tuples(rows_df.where("row_pos >= 4999"), "year", "sources") == [
        (None, LONG_TEXT),
        (4999, None),
    ]


def test_extracts_facts_and_hosts_at_end_of_long_text(spark):
    report = f"{LONG_TEXT}\n\n- **1995 to 2015**: held by Acme (India); ultimate owner: Acme."
    facts_df = parse_research_facts(
        frame(spark, "research_reports", [{"text": report}])
    )
    assert collect_tuples(facts_df, "role", "owner") == [
        ("guo", "Acme"),
        ("parent", "Acme"),
    ]
    panel_df = frame(
        spark,
        "panel_release",
        [
            {
                "bvd_id": "A",
                "sources": f"{LONG_TEXT} https://last.example/{'x' * 100_000}",
            }
        ],
    )
    assert collect_tuples(summarize_source_hosts(panel_df), "host") == [
        ("last.example",)
    ]


def _pad_response_files(files_df, padding_length: int):
    parts = split("content", "FILLER")
    padding = repeat(substring("file_name", 1, 1), padding_length)
    return with_response_key(
        files_df.withColumn("content", concat(parts[0], padding, parts[1]))
    )


def test_parses_response_exceeding_fast_json_parser_limit(spark):
    valid_file = make_response_file(
        "A", "json", make_answer_response(make_answer_row(year=1995, sources="FILLER"))
    )
    malformed_file = {
        "file_name": "B_gpt-5_json.json",
        "content": valid_file["content"] + "]",
    }
    answers_df = parse_answers(
        _pad_response_files(
            frame(spark, "response_files", [valid_file, malformed_file]), 21_000_000
        )
    )
    actual = answers_df.selectExpr(
        "bvd_id", "reason", "length(rows[0].sources)"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("A", None, 21_000_000),
        ("B", "bad_envelope", None),
    ]


def test_parses_response_exceeding_variant_size_limit(spark):
    files_df = frame(
        spark,
        "response_files",
        [make_response_file("A", "websearch", response("FILLER", output_tokens=5))],
    )
    texts_df = extract_response_texts(
        _pad_response_files(files_df, 135_000_000), carry=("output_tokens",)
    )
    assert tuple(
        texts_df.selectExpr("length(first_text)", "output_tokens").first()
    ) == (135_000_000, 5)


def test_parses_answer_exceeding_variant_size_limit(spark):
    answer = make_answer_response(
        make_answer_row(year=1995, sources="FILLER"),
        make_answer_row(year="1996", GUO=["x", "y"]),
    )
    files_df = frame(spark, "response_files", [make_response_file("A", "json", answer)])
    rows_df = answer_rows(parse_answers(_pad_response_files(files_df, 135_000_000)))
    actual = rows_df.selectExpr("year", "length(sources)", "guo").collect()
    assert list(map(tuple, actual)) == [
        (1995, 135_000_000, [None]),
        (1996, None, ["x", "y"]),
    ]


def test_aligns_large_answer_with_sparse_unordered_row_labels(spark):
    years = {str(i): i for i in reversed(range(60_000))}
    owners = {str(i): "x" for i in range(0, 60_000, 3)}
    answer_json = json.dumps(make_answer_row(year=years, GUO=owners))
    files_df = with_response_key(
        frame(
            spark,
            "response_files",
            [make_response_file("A", "json", response(None, answer_json))],
        )
    )
    is_aligned = "year = row_pos AND (guo[0] IS NOT NULL) = (year % 3 = 0)"
    assert answer_rows(parse_answers(files_df)).where(is_aligned).count() == 60_000


def test_company_files_round_trip_40_mb_row(spark, tmp_path):
    panel_df = frame(
        spark, "panel_release", [{"bvd_id": "A", "model": "m", "sources": 'four "\n"'}]
    )
    write_company_files(
        panel_df.withColumn("sources", repeat("sources", 5_000_000)),
        str(tmp_path),
        ["row_no"],
    )
    assert (
        read_company_files(spark, str(tmp_path))
        .selectExpr("length(sources)")
        .collect()[0][0]
        == 40_000_000
    )
