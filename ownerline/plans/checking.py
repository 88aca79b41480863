"""Manual review sampling and automated source verification for the published panel."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ownerline.operators.citations import (
    build_refresh_requests,
    verify_claims,
    extract_ownership_claims,
)
from ownerline.operators.quality import review_sample
from ownerline.operators.remote import OUTCOME_SCHEMA, RateLimit, call_in_batches
from ownerline.operators.skew import splittable_join
from ownerline.schemas import PANEL_KEY
from ownerline.sources.ledger import Ledger, publish_table
from ownerline.sources.receipts import recover_receipts
from ownerline.sources.scratch import materialize
from ownerline.sources.web import PageClient

PAGES_SCHEMA = {
    "url": "string",
    "html": "string",
    "error": "string",
    "fetched_at": "timestamp_ntz",
}
PAGES_PER_COMMIT = 10_000


class SourceCheck(NamedTuple):
    verdicts: DataFrame
    refresh_requests: DataFrame


def draw_review_sample(release: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Write all rows of a stratified sample of company panels to ``review_sample`` and return the sampled units."""
    sampled_units = materialize(review_sample(release, seed))
    publish_table(
        splittable_join(release, sampled_units, PANEL_KEY),
        f"{output_dir}/review_sample",
    )
    return sampled_units


def fetch_cited_pages(
    release: DataFrame,
    output_dir: str,
    fetch=PageClient(),
    pace: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch each cited URL that has no content in the ``pages`` table yet, and return all pages fetched so far."""
    pages_ledger = Ledger(release.sparkSession, f"{output_dir}/pages", PAGES_SCHEMA)
    receipts_dir = f"{output_dir}/receipts"
    append = pages_ledger.appender()

    def filter_unfetched(urls: DataFrame) -> DataFrame:
        return urls.join(pages_ledger.read().where("html <> ''"), "url", "left_anti")

    def save_pages(fetched: DataFrame) -> None:
        append(
            fetched.selectExpr(
                "url", "result AS html", "error", "finished_at AS fetched_at"
            )
        )

    recover_receipts(
        release.sparkSession,
        receipts_dir,
        f"url string, {OUTCOME_SCHEMA}",
        lambda recovered: save_pages(filter_unfetched(recovered)),
    )
    cited_urls = extract_ownership_claims(release).select("url").dropna().distinct()
    call_in_batches(
        filter_unfetched(cited_urls),
        fetch,
        pace,
        ["url"],
        save_pages,
        PAGES_PER_COMMIT,
        receipts_dir,
    )
    return (
        pages_ledger.read()
        .where("html <> ''")
        .selectExpr("url", "xxhash64(url, fetched_at) AS fetch_id", "html")
    )


def verify_source_claims(
    release: DataFrame, pages: DataFrame, output_dir: str
) -> SourceCheck:
    """Verify each ownership claim against the cited ``pages``, writing ``claim_verdicts`` and ``refresh_requests``.

    ``pages`` comes from ``fetch_cited_pages``, or from ``get_latest_pages`` applied to stored fetches. The refresh
    requests can be passed directly to ``refresh_companies``.
    """
    verdicts = publish_table(
        verify_claims(release, pages), f"{output_dir}/claim_verdicts"
    )
    return SourceCheck(
        verdicts,
        publish_table(
            build_refresh_requests(verdicts), f"{output_dir}/refresh_requests"
        ),
    )
