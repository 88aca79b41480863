"""Analysis and verification of the web pages cited in the panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    col,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from ownerline.functions.cells import non_empty, bind_once
from ownerline.functions.names import normalize_nfc, normal_name, normalize_words
from ownerline.functions.ownership_prose import PARENT, ULTIMATE, parse_period_years
from ownerline.functions.urls import url_host, extract_urls, extract_visible_text
from ownerline.operators.frames import best_row, with_columns_evaluated_once
from ownerline.operators.skew import (
    TILE_ROWS,
    many_to_many_join,
    prevent_broadcast,
    splittable_join,
)
from ownerline.schemas import COMPANY_YEAR_KEY, PANEL_KEY
from ownerline.session import get_task_count
from ownerline.settings import STAGE_TOOLS
from ownerline.sources.scratch import materialize

CLAIM_KEY = [*COMPANY_YEAR_KEY, "role", "owner"]

# Match a single year, a closed year range or an open-ended range.
_YEAR_PATTERN = r"(?:18|19|20)\d\d"
_YEAR_RANGE_PATTERN = (
    rf"(?i)\bbetween {_YEAR_PATTERN} and {_YEAR_PATTERN}\b"
    rf"|\b(?:(?:since|from|until) )?{_YEAR_PATTERN}\b(?: ?(?:-|–|—|to|until) ?(?:{_YEAR_PATTERN}|present)\b| onwards)?\+?"
)


def summarize_source_hosts(panel: DataFrame) -> DataFrame:
    """Count the citing rows, distinct URLs and companies per host, and the rows that cite no other host."""
    # A company's sources repeat across years, so group first to parse each distinct value once.
    source_counts = (
        panel.where("sources LIKE '%://%'")
        .groupBy("bvd_id", "sources")
        .agg(expr("count(*) AS copies"))
    )
    links = transform(
        extract_urls(col("sources")),
        lambda url: struct(url.alias("url"), url_host(url).alias("host")),
    )
    citations = with_columns_evaluated_once(
        source_counts, links=F.filter(links, lambda link: link["host"] != "")
    )
    citations = with_columns_evaluated_once(
        citations, hosts=expr("array_distinct(links.host)")
    ).selectExpr(
        "bvd_id",
        "copies",
        "size(hosts) = 1 AS is_sole",
        # One row per host counts the citing rows; the per-URL rows only feed the distinct counts.
        "inline(concat(links, transform(hosts, host -> struct(string(NULL) AS url, host AS host))))",
    )
    return citations.groupBy("host").agg(
        expr("sum(if(url IS NULL, copies, 0)) AS citing_rows"),
        expr("count(DISTINCT url) AS urls"),
        expr("count(DISTINCT bvd_id) AS companies"),
        expr("sum(if(url IS NULL AND is_sole, copies, 0)) AS sole_source_rows"),
    )


def find_unsupported_sources(answers: DataFrame, research: DataFrame) -> DataFrame:
    """Find URLs that are cited in a decoded answer but absent from its research text."""
    research_urls = research.select(
        *PANEL_KEY, extract_urls(col("first_text")).alias("mentioned")
    )
    citations = answers.where("reason IS NULL").selectExpr(
        *PANEL_KEY, "arrays_zip(rows.year, rows.sources) AS rows"
    )
    unsupported_urls = transform(
        "rows",
        lambda row: struct(
            row["year"].alias("year"),
            array_except(extract_urls(row["sources"]), "mentioned").alias("urls"),
        ),
    )
    answer_rows = citations.join(prevent_broadcast(research_urls), PANEL_KEY).select(
        *PANEL_KEY, inline(unsupported_urls)
    )
    return (
        answer_rows.selectExpr(*PANEL_KEY, "year", "explode(urls) AS url")
        .groupBy(*PANEL_KEY, "url")
        .agg(
            expr("count(*) AS answer_rows"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
        )
    )


def extract_ownership_claims(panel: DataFrame) -> DataFrame:
    """Return one row per company-year, parent or ultimate owner, and cited URL. Uncited claims get a null URL."""
    owners_expr = f"stack(2, '{PARENT}', parent_company_name_orbis, '{ULTIMATE}', guo) AS (role, owner)"
    panel_with_urls = panel.where("year IS NOT NULL").withColumn(
        "urls", extract_urls(col("sources"))
    )
    claims = panel_with_urls.selectExpr(*COMPANY_YEAR_KEY, "urls", owners_expr).where(
        non_empty("owner")
    )
    cited_claims = claims.select(*CLAIM_KEY, explode("urls").alias("url")).distinct()
    uncited_claims = (
        claims.groupBy(*CLAIM_KEY)
        .agg(expr("max(get(urls, 0)) AS url"))
        .where("url IS NULL")
    )
    return cited_claims.union(uncited_claims)


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` and ``html`` of each URL's latest non-empty HTTP 200 fetch.

    Error pages are excluded because they provide no evidence.
    """
    successful_fetches = (
        fetches.where("status = 200")
        .where(non_empty("html"))
        .select("url", "fetch_id", "fetched_at", "html")
    )
    return best_row(successful_fetches, ["url"], struct("fetched_at", "fetch_id")).drop(
        "fetched_at"
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _extract_page_text(pages: DataFrame) -> DataFrame:
    """Extract each page's normalized ``text`` and its ``dated`` passages with their year ranges (``spans``)."""

    def parse_passage(line: Column) -> Column:
        def parse_span(period: Column) -> Column:
            return struct(
                *[
                    year.alias(bound)
                    for bound, year in parse_period_years(period).items()
                ]
            )

        spans = transform(
            regexp_extract_all(line, lit(_YEAR_RANGE_PATTERN), 0), parse_span
        )
        return struct(normalize_words(line).alias("text"), spans.alias("spans"))

    repartitioned = pages.repartition(get_task_count(pages.sparkSession), "fetch_id")
    page_texts = with_columns_evaluated_once(
        repartitioned, shown=extract_visible_text(col("html"))
    ).withColumn("shown", normalize_nfc(col("shown")))
    passages = F.filter(
        transform(split("shown", "\n"), parse_passage),
        lambda passage: passage["text"] != "",
    )
    return with_columns_evaluated_once(page_texts, passages=passages).selectExpr(
        "url",
        "concat(' ', array_join(passages.text, ' '), ' ') AS text",
        "array_distinct(filter(passages, each -> size(each.spans) > 0)) AS dated",
    )


def _find_mentions(
    candidates: DataFrame, pages: DataFrame, tile_rows: int
) -> DataFrame:
    """Return each ``url`` and ``name`` where the page mentions the name, with the matching passages' ``spans``.

    Each page's candidate names are hashed into tiles, so the search of a heavily cited page is split across tasks.
    Names are prefiltered on whether their first word appears on the page.
    """
    normalized_names = with_columns_evaluated_once(
        candidates, form=normal_name(col("name"))
    ).where("form <> ''")
    names_with_counts = splittable_join(
        normalized_names, candidates.groupBy("url").count(), ["url"]
    )
    tiles = names_with_counts.groupBy(
        "url", expr(f"pmod(hash(name), ceil(count / {tile_rows})) AS tile")
    ).agg(
        expr(
            "collect_list(struct(name, form, split_part(form, ' ', 1) AS first_word)) AS names"
        )
    )

    def match_names(first_words: Column) -> Column:
        def is_on_page(name: Column) -> Column:
            return array_contains(first_words, name["first_word"]) & col(
                "text"
            ).contains(_pad_with_spaces(name["form"]))

        def with_spans(name: Column) -> Column:
            passages = F.filter(
                "dated",
                lambda passage: _pad_with_spaces(passage["text"]).contains(
                    _pad_with_spaces(name["form"])
                ),
            )
            return struct(
                name["name"].alias("name"),
                array_distinct(flatten(passages["spans"])).alias("spans"),
            )

        return transform(F.filter("names", is_on_page), with_spans)

    matches = bind_once(
        array_intersect(split("text", " "), "names.first_word"), match_names
    )
    return splittable_join(
        prevent_broadcast(tiles), _extract_page_text(pages), ["url"]
    ).select("url", inline(matches))


def verify_claims(
    panel: DataFrame, pages: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``fetch_id`` and ``verdict`` for each claim in the panel and each URL cited for it.

    ``pages`` has one ``fetch_id`` and ``html`` per successfully fetched ``url``. A page mentions a name if its
    normalized visible text contains the normalized name as consecutive words. The first matching verdict applies:

    * ``uncited``: the claim has no URL.
    * ``unreachable``: the URL has no fetched page.
    * ``off_topic``: the page mentions none of the company's names in the panel.
    * ``owner_absent``: the page does not mention the owner.
    * ``supported``: a passage mentions the owner, in any role, and a period that includes the year.
    * ``year_unconfirmed`` otherwise.
    """
    claims = materialize(
        splittable_join(
            extract_ownership_claims(panel),
            pages.select("url", "fetch_id"),
            ["url"],
            "left",
        )
    )
    fetched_claims = claims.where("fetch_id IS NOT NULL")
    company_names = (
        panel.where(non_empty("company_name"))
        .selectExpr("bvd_id", "company_name AS name")
        .distinct()
    )
    company_candidates = many_to_many_join(
        fetched_claims.select("bvd_id", "url").distinct(), company_names, ["bvd_id"]
    )
    candidates = (
        company_candidates.select("url", "name")
        .union(fetched_claims.select("url", "owner"))
        .distinct()
    )
    mentions = materialize(_find_mentions(candidates, pages, tile_rows))

    on_topic = splittable_join(
        company_candidates, mentions, ["url", "name"]
    ).selectExpr("bvd_id", "url", "true AS is_on_topic")
    claim_evidence = splittable_join(
        claims, on_topic.distinct(), ["bvd_id", "url"], "left"
    )
    claim_evidence = splittable_join(
        claim_evidence,
        mentions.withColumnRenamed("name", "owner"),
        ["url", "owner"],
        "left",
    )
    includes_year = (
        "year BETWEEN coalesce(span.start_year, year) AND coalesce(span.end_year, year)"
    )
    return claim_evidence.selectExpr(
        *CLAIM_KEY,
        "url",
        "fetch_id",
        f"""CASE WHEN url IS NULL THEN 'uncited' WHEN fetch_id IS NULL THEN 'unreachable'
                 WHEN is_on_topic IS NULL THEN 'off_topic' WHEN spans IS NULL THEN 'owner_absent'
                 WHEN exists(spans, span -> {includes_year}) THEN 'supported'
                 ELSE 'year_unconfirmed' END AS verdict""",
    )


def build_refresh_requests(verdicts: DataFrame) -> DataFrame:
    """Build refresh requests for each panel with a claim that has fetched pages but is supported by none of them.

    Both stages are requested, since rerunning only the research would leave the unsupported answer in use.
    """
    claims = (
        verdicts.where("fetch_id IS NOT NULL")
        .groupBy(*CLAIM_KEY)
        .agg(expr("any(verdict = 'supported') AS holds"))
    )
    panels = (
        claims.where("NOT holds")
        .groupBy(*PANEL_KEY)
        .agg(expr("count(*) AS doubted"), expr("min(struct(year, owner)) AS first"))
    )
    return panels.withColumn("stage", explode(lit(list(STAGE_TOOLS)))).selectExpr(
        "xxhash64(bvd_id, model, stage) AS request_id",
        *PANEL_KEY,
        "stage",
        "convert_timezone('UTC', localtimestamp()) AS requested_at",
        "concat(doubted, ' unsupported, the first: ', first.owner, ' as owner in ', first.year) AS note",
    )
