"""Reports on the model call log: spend, retries, latency and refresh request status."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, percentile_approx, when, window

from ownerline.functions.cells import seconds_between, nan_to_null
from ownerline.functions.costs import cost_usd
from ownerline.operators.skew import splittable_join
from ownerline.schemas import PANEL_KEY, RESPONSE_KEY, TOKEN_COUNT_COLUMNS
from ownerline.settings import DEFAULT_MODEL, PRICES, STAGE_TOOLS, TokenRates

SERVICE_DAYS = 7


def deduplicate_calls(model_calls: DataFrame) -> DataFrame:
    """Return one row per call, with token counts but no response text. Supports streaming input."""
    token_exprs = [
        f"coalesce(response.usage.{name}, 0) AS {name}" for name in TOKEN_COUNT_COLUMNS
    ]
    calls = model_calls.selectExpr(
        "call_id", *RESPONSE_KEY, "requested_at", "elapsed_s", "error", *token_exprs
    )
    calls = calls.withColumn("elapsed_s", nan_to_null("elapsed_s"))
    # Redelivered calls are exact duplicates. Keep only the ID in streaming state; a batch can hash the whole row.
    return calls.dropDuplicates(["call_id"]) if calls.isStreaming else calls.distinct()


def aggregate_spend(
    model_calls: DataFrame, prices: Mapping[str, TokenRates] = PRICES
) -> DataFrame:
    """Roll up calls, tokens and cost from model, stage and day (level 3) to the grand total (level 0)."""
    calls = deduplicate_calls(model_calls).withColumns(
        {"call_date": col("requested_at").cast("date"), "cost": cost_usd(prices)}
    )
    # A rollup of empty input returns no rows. A placeholder row ensures an empty log still has a grand total.
    placeholder = calls.sparkSession.range(1, numPartitions=1).selectExpr(
        *[f"0L AS {name}" for name in TOKEN_COUNT_COLUMNS]
    )
    totals = (
        calls.unionByName(placeholder, allowMissingColumns=True)
        .rollup("model", "stage", "call_date")
        .agg(
            expr("3 - bit_count(grouping_id()) AS level"),
            expr("count(call_id) AS calls"),
            expr("count(error) AS failed_calls"),
            expr("count(DISTINCT bvd_id) AS companies"),
            *[expr(f"sum({name}) AS {name}") for name in TOKEN_COUNT_COLUMNS],
            expr("coalesce(sum(cost), 0) AS cost_usd"),
            expr("count(call_id) - count(cost) AS unpriced_calls"),
        )
    )
    return totals.where("calls > 0 OR level = 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def hourly_spend(
    model_calls: DataFrame, prices: Mapping[str, TokenRates] = PRICES
) -> DataFrame:
    """Aggregate calls, failures, tokens and cost by clock hour and model. Supports streaming input."""
    hourly_totals = (
        deduplicate_calls(model_calls)
        .groupBy(window("requested_at", "1 hour"), "model")
        .agg(
            expr("count(*) AS calls"),
            expr("count(error) AS failed_calls"),
            *[expr(f"sum({name}) AS {name}") for name in TOKEN_COUNT_COLUMNS],
            expr("max(elapsed_s) AS max_elapsed_s"),
        )
    )
    # Sum the integer token counts before pricing them, so the cost does not depend on arrival order.
    return hourly_totals.withColumn("cost_usd", cost_usd(prices)).selectExpr(
        "window.start AS hour_start",
        "model",
        "calls",
        "failed_calls",
        f"{' + '.join(TOKEN_COUNT_COLUMNS)} AS tokens",
        "cost_usd",
        "max_elapsed_s",
    )


def summarize_retries(model_calls: DataFrame) -> DataFrame:
    """Summarize attempts per company, model and stage, including the first success and extra billed successes."""
    attempts = deduplicate_calls(model_calls).select(
        *RESPONSE_KEY, "call_id", "requested_at", "elapsed_s", "error"
    )
    successes = (
        model_calls.where("error IS NULL")
        .groupBy(*RESPONSE_KEY)
        .agg(expr("min(call_id) AS success_id"))
    )
    succeeded_at = expr("min(if(call_id = success_id, requested_at, NULL))")
    return (
        splittable_join(attempts, successes, RESPONSE_KEY, "left")
        .groupBy(*RESPONSE_KEY)
        .agg(
            expr("count(*) AS attempts"),
            expr("count(error) AS failures"),
            expr("nullif(count_if(call_id <= success_id), 0) AS first_success"),
            expr("count_if(error IS NULL AND call_id > success_id) AS extra_successes"),
            expr("max_by(error, call_id) AS last_error"),
            seconds_between(expr("min_by(requested_at, call_id)"), succeeded_at).alias(
                "wait_s"
            ),
            expr("coalesce(sum(elapsed_s), 0) AS total_elapsed_s"),
        )
    )


def compute_latency_quantiles(
    model_calls: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency quantiles of successful calls using mergeable sketches with rank error ``1 / accuracy``."""
    timed_calls = model_calls.where(
        "error IS NULL AND elapsed_s IS NOT NULL AND NOT isnan(elapsed_s)"
    )
    latency_stats = (
        timed_calls.select("call_id", "model", "stage", "elapsed_s")
        .distinct()
        .groupBy("model", "stage")
        .agg(
            expr("count(*) AS calls"),
            percentile_approx("elapsed_s", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            expr("max(elapsed_s) AS max_s"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}"
        for index, name in enumerate(["p50_s", "p90_s", "p99_s"])
    ]
    return latency_stats.selectExpr("model", "stage", "calls", *quantile_exprs, "max_s")


def build_refresh_events(
    refresh_requests: DataFrame, model_calls: DataFrame
) -> DataFrame:
    """Union requests (with a ``request_id``) and successful calls (with a ``call_id``) into one event table."""
    requests = refresh_requests.select(
        "request_id", *RESPONSE_KEY, "requested_at"
    ).fillna(DEFAULT_MODEL, ["model"])
    successful_calls = model_calls.where("error IS NULL").select(
        "call_id", *RESPONSE_KEY, "requested_at"
    )
    return requests.unionByName(successful_calls, allowMissingColumns=True)


def refresh_status(events: DataFrame, service_days: int = SERVICE_DAYS) -> DataFrame:
    """Match each request with the earliest call for its company, model and stage within ``service_days`` after it.

    This forward as-of join never builds request-call pairs. Each timestamp takes the next call in its hourly bucket,
    falling back to the first call in a later bucket. A window partition therefore holds at most one hour of a key's
    events, or one row per hour for that key.
    """
    is_valid = expr(f"(bvd_id <> '' AND stage IN {tuple(STAGE_TOOLS)}) IS TRUE")
    timestamp_key = [*RESPONSE_KEY, "requested_at"]
    hour_key = [*RESPONSE_KEY, "hour_no"]
    event_times = (
        events.where(is_valid)
        .groupBy(*timestamp_key)
        .agg(expr("min(call_id) AS call_id"))
        .selectExpr(
            *timestamp_key,
            "unix_date(date(requested_at)) * 24 + hour(requested_at) AS hour_no",
            "if(call_id IS NULL, NULL, struct(requested_at AS called_at, call_id)) AS reply",
        )
    )
    later_hours_window = (
        Window.partitionBy(*RESPONSE_KEY)
        .orderBy(desc("hour_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_call_per_hour = event_times.groupBy(*hour_key).agg(
        F.min("reply").alias("reply")
    )
    next_call_after_hour = first_call_per_hour.select(
        *hour_key, F.min("reply").over(later_hours_window).alias("later")
    )
    next_call_in_hour = F.min("reply").over(
        Window.partitionBy(*hour_key).orderBy(desc("requested_at"))
    )
    next_calls = event_times.withColumn("sooner", next_call_in_hour).join(
        next_call_after_hour, hour_key
    )
    next_calls = next_calls.selectExpr(
        *timestamp_key, "coalesce(sooner, later) AS reply"
    ).selectExpr(*timestamp_key, "reply.*")
    served = next_calls.withColumn(
        "wait_s", seconds_between(col("requested_at"), col("called_at"))
    ).where(col("wait_s") <= service_days * 86_400)
    requests = splittable_join(
        events.where("request_id IS NOT NULL").drop("call_id"),
        served,
        timestamp_key,
        "left",
    )
    status = (
        when(~is_valid, "invalid")
        .when(col("call_id").isNull(), "waiting")
        .otherwise("served")
    )
    return requests.select(
        "request_id", *RESPONSE_KEY, status.alias("status"), "call_id", "wait_s"
    )


def build_cost_report(
    responses: DataFrame,
    formatted: DataFrame,
    prices: Mapping[str, TokenRates] = PRICES,
) -> DataFrame:
    """Aggregate calls, tokens, cost and elapsed time by stage and company (``level`` 2), stage (1) and overall (0).

    The grand total is always present. Failed calls count toward elapsed time but cost nothing. ``wasted_usd`` is the
    spend on companies missing from ``formatted``.
    """
    billable_usage = responses.withColumns(
        {
            name: expr(f"if(error IS NULL, coalesce({name}, 0), 0)")
            for name in TOKEN_COUNT_COLUMNS
        }
    )
    flagged_usage = billable_usage.join(
        formatted.selectExpr(*PANEL_KEY, "true AS has_panel"), PANEL_KEY, "left"
    )
    metrics = flagged_usage.withColumn("cost_usd", cost_usd(prices)).selectExpr(
        "stage",
        "bvd_id",
        "1L AS calls",
        "bigint(error IS NOT NULL) AS failed_calls",
        *TOKEN_COUNT_COLUMNS,
        "cost_usd",
        "if(has_panel, 0, cost_usd) AS wasted_usd",
        "nanvl(elapsed_s, NULL) AS elapsed_s",
    )
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[2:]]
    level = expr("int(2 - grouping(stage) - grouping(bvd_id)) AS level")
    subtotals = metrics.groupingSets(
        [["stage", "bvd_id"], ["stage"]], "stage", "bvd_id"
    ).agg(level, *sums)
    grand_total = metrics.agg(lit(0).alias("level"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *metrics.columns
    )
