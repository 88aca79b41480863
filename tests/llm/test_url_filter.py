"""All URLs here are synthetic test data."""

import math
import re
from functools import cache
from itertools import product

import pytest
from pyspark.ml.feature import HashingTF

from ownerline.llm import queries
from ownerline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    fit_url_model,
    classify_urls,
    label_examples_by_rules,
)
from tests.llm.corpus import documents, to_sorted_tuples
from tests.support import get_final_plan, collect_tuples

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "com", "/de/"),
    UrlRule(ALLOW, "ab.com"),
]
TOPIC_VERDICTS = {
    "casino": BLOCK,
    "poker": BLOCK,
    "library": ALLOW,
    "garden": ALLOW,
    "weather": ALLOW,
}


def _create_pages_df(spark, urls: list):
    return documents(spark, list(enumerate(urls)), "page_id", "url")


def _create_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, verdict string").coalesce(1)


def _expected_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else ALLOW,
    )


def test_longest_matching_rule_takes_precedence(spark, medium_tables):
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "https://EXAMPLE.org",
        "https://É.example.ORG/es/x?u=http://a.com/de/#f",
        "x://notexample.org/es/",
        "a://org/",
        "a://example.org/ES/",
        "a://x.com:80/de/",
        "a://x.com?/de/",
        "://",
        "a://ab.com/de/",
        "a://x.org/a\nb",
        f"a://x.com/de/{'y' * 200_000}",
    ]
    rows = [
        *enumerate(edge_case_urls + [page["url"] for page in medium_tables["pages"]]),
        (None, edge_case_urls[4]),
        (None, edge_case_urls[4]),
    ]
    classified_df = classify_urls(
        documents(spark, rows, "page_id", "url"), UrlModel(None, 0.0), RULES
    ).drop("block_score")
    assert to_sorted_tuples(classified_df.collect()) == to_sorted_tuples(
        (page_id, *_expected_rule_match(url)) for page_id, url in rows
    )


def test_model_classifies_unseen_sites_when_no_rule_matches(spark):
    templates = [
        "{}{}.example.net/a",
        "www.{1}-{0}.example.com/",
        "{1}.example.org/{0}/1",
    ]
    rows = [
        (f"https://{template.format(topic, filler)}", verdict)
        for (topic, verdict), template, filler in product(
            TOPIC_VERDICTS.items(), templates, ["my", "top", "24", "hub"]
        )
    ]
    model = fit_url_model(
        _create_labelled_df(
            spark,
            [*rows, (None, BLOCK), ("a://casino/", None), ("a://casino/", "maybe")],
        )
    )
    expected_verdicts = {
        "http://royalcasino.example/x": BLOCK,
        "http://games.example/poker/9": BLOCK,
        "http://city-library.example/x": ALLOW,
        f"http://rosegarden.example/{'z' * 100_000}": ALLOW,
        "http://casino.example.org/": ALLOW,
        None: ALLOW,
    }
    classified_df = classify_urls(
        _create_pages_df(spark, list(expected_verdicts)), model, RULES
    )
    assert collect_tuples(classified_df, "page_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )
    assert not any(
        node in get_final_plan(classified_df) for node in ("Exchange", "Python")
    )
    assert classify_urls(_create_pages_df(spark, []), model, RULES).collect() == []


def test_query_trains_on_provided_labels_and_matches_reference_scores(
    spark, medium_tables, tmp_path
):
    rows = [
        (f"https://{topic}{n}.example/a", verdict)
        for topic, verdict in TOPIC_VERDICTS.items()
        for n in range(4)
    ]
    _create_labelled_df(spark, rows).write.parquet(f"{tmp_path}/url_labels.parquet")
    urls = [
        "https://Poker.example/é",
        *(page["url"] for page in medium_tables["pages"][:20]),
    ]
    _create_pages_df(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    regression = fit_url_model(_create_labelled_df(spark, rows)).regression
    get_bucket = cache(HashingTF(numFeatures=1 << 16).indexOf)
    weights = regression.coefficients.toArray()
    results = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    for row in results:
        parts = {part: f"^{row[part].lower()}$" for part in ("host", "path")}
        ngram_spans = [
            (part, i, i + n)
            for part in parts
            for n in (3, 4, 5)
            for i in range(len(parts[part]) - n + 1)
        ]
        buckets = {
            get_bucket(f"{part} {parts[part][start:end]}")
            for part, start, end in ngram_spans
        }
        margin = regression.intercept + sum(weights[bucket] for bucket in buckets)
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)
    assert len(results) == len(urls) and results[0].verdict == BLOCK


def test_model_trained_on_rule_labels_generalises_to_unseen_hosts(spark):
    def generate_pages(hosts: range):
        url_parts = product(hosts, ("com", "org"), ("de", "es", "fr"))
        return _create_pages_df(
            spark,
            [
                f"https://{host * 7919:x}.example.{tld}/{path}/{host}"
                for host, tld, path in url_parts
            ],
        )

    training_df = label_examples_by_rules(
        generate_pages(range(60)), queries.URL_RULES, size=200
    )
    assert training_df.count() == 200
    results = (
        classify_urls(
            generate_pages(range(100, 140)),
            fit_url_model(training_df),
            queries.URL_RULES,
        )
        .dropna()
        .collect()
    )
    assert (
        sum((row.block_score > 0.5) == (row.verdict == BLOCK) for row in results)
        >= 0.95 * len(results)
        > 0
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (ALLOW, 0.5)), ([("a://b/", BLOCK)], (BLOCK, 1.0))]
)
def test_insufficient_labels_give_constant_verdict(spark, rows, expected):
    classified_df = classify_urls(
        _create_pages_df(spark, ["a://c/"]),
        fit_url_model(_create_labelled_df(spark, rows)),
    )
    assert collect_tuples(classified_df, "verdict", "block_score") == [expected]
