"""Tests for stratified sampling, source verification and latency quantile sketches."""

import math
from collections import Counter, defaultdict

from ownerline.operators.calls import compute_latency_quantiles
from ownerline.operators.citations import verify_claims
from ownerline.operators.quality import review_sample
from ownerline.operators.remote import RateLimit
from ownerline.plans.checking import (
    draw_review_sample,
    fetch_cited_pages,
    verify_source_claims,
)
from ownerline.plans.incremental import refresh_companies
from ownerline.plans.registry import Registry
from ownerline.plans.responders import ReplayResponder
from ownerline.plans.workspace import Workspace
from ownerline.queries import calls, quality, responses
from ownerline.schemas import REFRESH_REQUESTS_SCHEMA
from ownerline.sources.ledger import read_published
from ownerline.sources.tables import read_table
from tests.brute_force import responses as slow
from tests.brute_force.pages import verdicts
from tests.support import (
    Tables,
    make_answer_response,
    make_answer_row,
    assert_same_rows,
    frame,
    response,
    make_response_file,
    collect_dicts,
    collect_tuples,
)


def test_review_sample_takes_exact_fraction_per_stratum(spark, tables, tmp_path):
    panels, strata = defaultdict(list), {}
    for row in tables["panel_release"]:
        panels[row["model"], row["bvd_id"]].append(row)
    for key, rows in panels.items():
        ownership_type = (
            "subsidiary"
            if any(row["parent_company_name_orbis"] for row in rows)
            else "independent"
        )
        strata[key] = (
            key[0],
            "joint_venture" if any(row["jv"] == 1 for row in rows) else ownership_type,
        )
    stratum_sizes = Counter(strata.values())

    sample_rows = collect_dicts(
        draw_review_sample(
            read_table(spark, tables.folder, "panel_release"), str(tmp_path)
        )
    )

    sample_keys = [(row["model"], row["bvd_id"]) for row in sample_rows]
    assert Counter(strata[key] for key in set(sample_keys)) == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    for key, row in zip(sample_keys, sample_rows):
        size = stratum_sizes[strata[key]]
        expected = (strata[key][1], size, size / math.ceil(size / 20), len(panels[key]))
        assert (
            row["stratum"],
            row["stratum_size"],
            row["weight"],
            row["panel_rows"],
        ) == expected
    published_rows = collect_tuples(
        read_published(spark, f"{tmp_path}/review_sample"), "row_no", "sources"
    )
    assert published_rows == sorted(
        (row["row_no"], row["sources"]) for key in sample_keys for row in panels[key]
    )


def test_review_sample_is_deterministic_per_seed_and_uniform(spark):
    panel_df = spark.range(20_000).selectExpr(
        "'m' AS model",
        "string(id) AS bvd_id",
        "0 AS jv",
        "'' AS parent_company_name_orbis",
    )
    baseline = collect_tuples(review_sample(panel_df, seed=1), "bvd_id")
    assert baseline == collect_tuples(
        review_sample(panel_df.repartition(7), seed=1), "bvd_id"
    )
    assert (
        len(
            set(baseline)
            & set(collect_tuples(review_sample(panel_df, seed=2), "bvd_id"))
        )
        < 100
    )
    assert all(
        200 < count < 300
        for count in Counter(int(bvd_id) // 5000 for (bvd_id,) in baseline).values()
    )


def _assert_quantiles(row: dict, latencies: list[float]) -> None:
    assert (row["calls"], row["max_s"]) == (len(latencies), latencies[-1])
    for column, quantile in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
        min_rank = math.floor((quantile - 0.005) * len(latencies))
        max_rank = math.ceil((quantile + 0.005) * len(latencies))
        assert row[column] in latencies[max(min_rank, 1) - 1 : max_rank]


def test_latency_quantiles(spark, tables):
    latencies_by_group = defaultdict(dict)
    for call in tables["model_calls"]:
        if (
            call["error"] is None
            and call["elapsed_s"] is not None
            and not math.isnan(call["elapsed_s"])
        ):
            latencies_by_group[call["model"], call["stage"]][call["call_id"]] = call[
                "elapsed_s"
            ]
    rows = collect_dicts(calls.call_latency_quantiles(spark, tables.folder))
    assert len(rows) == len(latencies_by_group)
    for row in rows:
        _assert_quantiles(
            row, sorted(latencies_by_group[row["model"], row["stage"]].values())
        )


def test_latency_quantiles_beyond_sketch_capacity(spark):
    columns = [
        "id AS call_id",
        "'m' AS model",
        "'json' AS stage",
        "string(NULL) AS error",
        "double(id * id) AS elapsed_s",
    ]
    (row,) = collect_dicts(
        compute_latency_quantiles(spark.range(200_000).selectExpr(*columns))
    )
    _assert_quantiles(row, [float(i * i) for i in range(200_000)])


def test_find_unsupported_sources(spark, tables):
    envelopes = slow.envelopes(tables)
    years_by_citation = defaultdict(list)
    research_urls = {
        key[:2]: slow.urls(text)
        for key in envelopes
        if key[2] == "websearch"
        and (text := slow.first_text(envelopes[key])) is not None
    }
    for row in slow.flat_map_answers(tables, slow.answer_rows):
        key = (row["bvd_id"], row["model"])
        for url in (
            slow.urls(row["sources"]) - research_urls[key]
            if key in research_urls
            else ()
        ):
            years_by_citation[(*key, url)].append(row["year"])
    expected = []
    for (bvd_id, model, url), years in years_by_citation.items():
        non_null_years = [year for year in years if year is not None]
        year_range = {
            "first_year": min(non_null_years, default=None),
            "last_year": max(non_null_years, default=None),
        }
        expected.append(
            {"bvd_id": bvd_id, "model": model, "url": url, "answer_rows": len(years)}
            | year_range
        )
    assert_same_rows(responses.unsupported_sources(spark, tables.folder), expected)


def test_verdicts_match_reference_html_parser(spark, medium_tables):
    assert_same_rows(
        quality.verify_source_claims(spark, medium_tables.folder),
        verdicts(medium_tables),
    )


def test_verifies_each_citation_and_refreshes_flagged_panel(spark, tmp_path):
    # Synthetic pages on reserved example domains, and synthetic model responses.
    valid_url, off_topic_url, unreachable_url = (
        f"https://{host}.example" for host in ("a", "b", "c")
    )
    pages = {
        valid_url: "<h1>Acme</h1><p>MÜLLER &amp;<br>Sons\n<b>Limited</b> owned it from 1995 to 1997.</p>"
        "<p>A mill opened in 2001.</p><script>Hidden Ltd. 1996</script><li>Since 2005: Globex</li>",
        off_topic_url: "<p>Globex, since 1990</p>",
    }
    claims = [
        (
            "A",
            1996,
            "Müller and Sons Ltd.",
            f"{unreachable_url}, {valid_url}",
            ["supported", "unreachable"],
        ),
        (
            "A",
            2010,
            "Globex Inc.",
            f"{valid_url} {off_topic_url}",
            ["off_topic", "supported"],
        ),
        ("A", 2010, "Globex Inc.", None, []),
        ("B", 1996, "Hidden Ltd.", valid_url, ["owner_absent"]),
        ("B", 2001, "Müller & Sons", valid_url, ["year_unconfirmed"]),
        ("B", 2006, "Globe", valid_url, ["owner_absent"]),
        ("C", 1996, "Globex", unreachable_url, ["unreachable"]),
        ("C", 1997, "Globex", None, ["uncited"]),
    ]
    columns = ("bvd_id", "year", "guo", "sources")
    common_fields = {"model": "gpt-5", "company_name": "Acme Ltd."}
    panel_df = frame(
        spark,
        "panel_release",
        [dict(zip(columns, claim), **common_fields) for claim in claims * 2],
    )
    pages_df = fetch_cited_pages(
        panel_df,
        str(tmp_path),
        lambda request: pages[request["url"]],
        RateLimit(calls_per_minute=1e6),
    )

    verification = verify_source_claims(panel_df, pages_df, str(tmp_path))

    expected = [(*claim[:2], verdict) for claim in claims for verdict in claim[4]]
    for verdicts_df in (
        verification.verdicts,
        verify_claims(panel_df, pages_df, tile_rows=2),
    ):
        assert collect_tuples(verdicts_df, "bvd_id", "year", "verdict") == expected
    assert verification.refresh_requests.dtypes == list(REFRESH_REQUESTS_SCHEMA.items())
    stored_files = [
        make_response_file(
            "B",
            "json",
            make_answer_response(make_answer_row(year=1996, GUO="Hidden Ltd.")),
        )
    ]
    workspace = Workspace(
        spark, f"{tmp_path}/state", frame(spark, "response_files", stored_files)
    )
    responses_by_stage = {
        "websearch": response("A report."),
        "json": make_answer_response(make_answer_row(year=1996, GUO="Müller")),
    }
    call_log = [
        {"bvd_id": "B", "model": "gpt-5", "stage": stage, "response": body}
        for stage, body in responses_by_stage.items()
    ]
    firms_df = frame(
        spark, "firm_years", [{"bvd_id_number": bvd_id} for bvd_id in "ABC"]
    )
    registry = Registry(
        firms_df, frame(spark, "control_links", []), frame(spark, "ownership_names", [])
    )
    refresh_companies(
        workspace,
        registry,
        verification.refresh_requests,
        ReplayResponder(frame(spark, "model_calls", call_log)),
    )
    assert collect_tuples(workspace.outcomes.read(), "bvd_id", "calls") == [("B", 2)]
    assert collect_tuples(workspace.panels.read(), "guo") == [("Müller",)]


def test_verification_uses_visible_text_of_latest_successful_fetch(spark, tmp_path):
    # Synthetic fetches of one URL: a stale version, the current version, then an error page and an empty body.
    current_html = (
        "<h1>Acme</h1>"
        "<P>Held 1995&#8211;1996 by M&uuml;l<b>ler</b>&nbsp;&#x26; S&#246;hne<p>Globex made a bid.<p>In 1999, rain."
        "<a title='a > Initech 1995'>Home</a><!-- Initech 1995 -->"
    )
    fetches = [
        (200, "Globex, 1999"),
        (200, current_html),
        (404, "Initech, 1995"),
        (200, ""),
    ]
    expected = [
        (1995, "Initech", "owner_absent"),
        (1996, "Müller & Söhne", "supported"),
        (1999, "Globex", "year_unconfirmed"),
    ]
    common_fields = {
        "bvd_id": "A",
        "model": "gpt-5",
        "company_name": "Acme",
        "sources": "https://a.example",
    }
    tables = Tables.write(
        tmp_path,
        source_pages=[
            {"url": common_fields["sources"], "status": status, "html": html}
            for status, html in fetches
        ],
        panel_release=[
            common_fields | {"year": year, "parent_company_name_orbis": owner}
            for year, owner, _ in expected
        ],
    )
    assert (
        collect_tuples(
            quality.verify_source_claims(spark, tables.folder),
            "year",
            "owner",
            "verdict",
        )
        == expected
    )
