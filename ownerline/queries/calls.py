"""Cost, retry and latency reports from the model call log."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import calls
from ownerline.sources.tables import read_table

PRICED_CALLS_SQL = """
SELECT DISTINCT ON (call_id) call_id, bvd_id, model, stage, requested_at, error,
       if(isnan(elapsed_s), NULL, elapsed_s) AS elapsed_s,
       coalesce(response.usage.input_tokens, 0) AS input_tokens,
       coalesce(response.usage.cached_tokens, 0) AS cached_tokens,
       coalesce(response.usage.output_tokens, 0) AS output_tokens,
       (input_tokens * input_rate + cached_tokens * cached_rate + output_tokens * output_rate) / 1e6 AS cost
FROM model_calls LEFT JOIN (
    VALUES ('gpt-5', 1.25, 0.125, 10.0), ('gpt-5-mini', 0.25, 0.025, 2.0), ('gpt-5-nano', 0.05, 0.005, 0.4)
) prices(model, input_rate, cached_rate, output_rate) USING (model)
"""


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts, token usage and USD cost by model, stage and day, with rollup subtotals."""
    return calls.aggregate_spend(read_table(spark, data_dir, "model_calls"))


SPEND_TOTALS_SQL = f"""
SELECT (3 - grouping(model) - grouping(stage) - grouping(call_date))::INT AS level, model, stage, call_date,
       count(*) AS calls, count(error) AS failed_calls, count(DISTINCT bvd_id) AS companies,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(cached_tokens), 0)::BIGINT AS cached_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens, coalesce(sum(cost), 0) AS cost_usd,
       count(*) FILTER (cost IS NULL) AS unpriced_calls
FROM (SELECT *, requested_at::DATE AS call_date FROM ({PRICED_CALLS_SQL}))
GROUP BY ROLLUP (model, stage, call_date)
"""


def call_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts per company, model and stage to identify repeated failures and duplicate paid calls."""
    return calls.summarize_retries(read_table(spark, data_dir, "model_calls"))


CALL_RETRIES_SQL = f"""
SELECT bvd_id, model, stage, count(*) AS attempts, count(error) AS failures,
       min(attempt) FILTER (error IS NULL) AS first_success,
       greatest(count(*) FILTER (error IS NULL) - 1, 0) AS extra_successes, last(error ORDER BY call_id) AS last_error,
       (epoch_us(first(requested_at ORDER BY call_id) FILTER (error IS NULL))
           - epoch_us(first(requested_at ORDER BY call_id))) / 1e6 AS wait_s,
       coalesce(sum(elapsed_s), 0) AS total_elapsed_s
FROM (SELECT *, row_number() OVER (PARTITION BY bvd_id, model, stage ORDER BY call_id) AS attempt
      FROM ({PRICED_CALLS_SQL}))
GROUP BY ALL
"""


def call_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call latency quantiles per model and stage, for tuning concurrency and timeouts."""
    return calls.compute_latency_quantiles(read_table(spark, data_dir, "model_calls"))
