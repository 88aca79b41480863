"""Queries that run each streaming job from a new checkpoint over all available input."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.queries.calls import PRICED_CALLS_SQL
from ownerline.queries.names import NAME_PAIRS_SQL
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_table, stream_table
from ownerline.streaming.calls import (
    HourlySpendJob,
    RefreshStatusJob,
    StoreResponsesJob,
)
from ownerline.streaming.dictionary import NameDictionaryJob
from ownerline.streaming.panels import ConsolidatePanelsJob, FormatPanelsJob
from ownerline.streaming.sessions import CompanySessionsJob


def stream_store_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming responses into the response store, handling failed calls, redeliveries and late data."""
    return StoreResponsesJob(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "model_calls")
    )


STREAM_STORE_RESPONSES_SQL = """
SELECT bvd_id, model, stage, call_id, logged_at,
       [item.content[1].text FOR item IN response.output IF item.content[1].text IS NOT NULL][1] AS first_text,
       count(DISTINCT call_id) FILTER (error IS NULL) OVER k AS successes,
       count(DISTINCT call_id) FILTER (error IS NOT NULL) OVER k AS failures
FROM model_calls WINDOW k AS (PARTITION BY bvd_id, model, stage)
QUALIFY error IS NULL AND row_number() OVER (k ORDER BY error IS NOT NULL, call_id DESC) = 1
"""


def stream_format_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format incoming structuring responses, rebuilding each company's panel from its latest valid answer."""
    static_tables = (
        read_table(spark, data_dir, name) for name in ("firm_years", "ownership_names")
    )
    job = FormatPanelsJob(spark, new_scratch_path(spark, "stream"), *static_tables)
    return job.catch_up(stream_table(spark, data_dir, "model_calls"))


def stream_consolidate_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add incoming company files to the consolidated panel, keeping running totals per model and year."""
    job = ConsolidatePanelsJob(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "panel_files"))


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures and cost per hour and model to monitor an active run."""
    return HourlySpendJob(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "model_calls")
    )


STREAM_HOURLY_SPEND_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, model, count(*) AS calls, count(error) AS failed_calls,
       sum(input_tokens + cached_tokens + output_tokens)::BIGINT AS tokens, sum(cost) AS cost_usd,
       max(elapsed_s) AS max_elapsed_s
FROM ({PRICED_CALLS_SQL}) GROUP BY ALL
"""


def stream_company_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's calls to show processing time and where processing stopped."""
    job = CompanySessionsJob(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "model_calls"))


STREAM_COMPANY_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, requested_at >= lag(requested_at) OVER (PARTITION BY bvd_id, model ORDER BY requested_at)
                              + INTERVAL 30 MINUTE AS after_pause
    FROM ({PRICED_CALLS_SQL})
)
SELECT bvd_id, model, min(requested_at) AS first_request, max(requested_at) AS last_request, count(*) AS calls,
       count(error) AS failures, coalesce(sum(elapsed_s), 0) AS busy_s,
       bool_or(error IS NULL AND stage = 'websearch') AS researched,
       bool_or(error IS NULL AND stage = 'json') AS structured
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bvd_id, model ORDER BY requested_at) AS pauses
      FROM paused)
GROUP BY bvd_id, model, pauses
"""


def stream_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join refresh requests to the responses that fulfill them, and flag requests that are still pending."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("refresh_requests", "model_calls")
    )
    return RefreshStatusJob(spark, new_scratch_path(spark, "stream")).catch_up(*streams)


STREAM_REFRESH_STATUS_SQL = """
SELECT request_id, r.bvd_id, r.model, r.stage,
       CASE WHEN is_valid IS NOT TRUE THEN 'invalid' WHEN call_id IS NULL THEN 'waiting' ELSE 'served' END AS status,
       call_id, (epoch_us(c.requested_at) - epoch_us(r.requested_at)) / 1e6 AS wait_s
FROM (SELECT * REPLACE (coalesce(model, 'gpt-5') AS model), bvd_id <> '' AND stage IN ('websearch', 'json') AS is_valid
      FROM refresh_requests) r
LEFT JOIN model_calls c ON is_valid AND c.error IS NULL AND c.bvd_id = r.bvd_id AND c.model = r.model
    AND c.stage = r.stage AND c.requested_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.requested_at, call_id) = 1
"""


def stream_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the name dictionary incrementally as ownership rows arrive, avoiding a full rebuild."""
    job = NameDictionaryJob(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "ownership_names"))


STREAM_NAME_DICTIONARY_SQL = f"""
SELECT name, bvd_id, origin, since_row, (sum(mentions) OVER (PARTITION BY name))::BIGINT AS mentions
FROM ({NAME_PAIRS_SQL})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY origin = 'company', since_row DESC) = 1
"""
