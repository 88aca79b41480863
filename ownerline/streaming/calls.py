"""Streaming jobs that consume the model call log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ownerline.operators import calls
from ownerline.operators.responses import (
    call_log_to_replies,
    replies_to_records,
    extract_response_texts,
)
from ownerline.operators.skew import splittable_join
from ownerline.schemas import RESPONSE_KEY, RESPONSES_SCHEMA
from ownerline.session import run_concurrently
from ownerline.settings import PRICES, TokenRates
from ownerline.sources.scratch import MaterializedTable
from ownerline.streaming.job import StreamJob

_KEY_SCHEMA = dict.fromkeys(RESPONSE_KEY, "string")

COUNTED_RESPONSES_SCHEMA = {
    **RESPONSES_SCHEMA,
    "successes": "bigint",
    "failures": "bigint",
}
FAILED_CALLS_SCHEMA = {
    "call_id": "bigint",
    **_KEY_SCHEMA,
    "saved_at": "timestamp_ntz",
    "elapsed_s": "double",
    "error": "string",
}
HOURLY_SPEND_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "model": "string",
    "calls": "bigint",
    "failed_calls": "bigint",
    "tokens": "bigint",
    "cost_usd": "double",
    "max_elapsed_s": "double",
}
REFRESH_EVENTS_SCHEMA = {
    "request_id": "bigint",
    "call_id": "bigint",
    **_KEY_SCHEMA,
    "requested_at": "timestamp_ntz",
    "day": "date",
}
REFRESH_STATUS_SCHEMA = {
    "request_id": "bigint",
    **_KEY_SCHEMA,
    "status": "string",
    "call_id": "bigint",
    "wait_s": "double",
}


class StoreResponsesJob(StreamJob):
    """Stores the latest successful response (by call ID) per company, model and stage, plus deduplicated failed calls.

    Spark's state store holds each key's response and counts, so micro-batches do not read any stored table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.journal = self.table(
            "updates", {**COUNTED_RESPONSES_SCHEMA, "failed_call": "bigint"}
        )
        self.current = self.table("responses", COUNTED_RESPONSES_SCHEMA, RESPONSE_KEY)
        self.rejects = self.table("failed_calls", FAILED_CALLS_SCHEMA)

    def prepare(self, model_calls: DataFrame) -> DataFrame:
        responses = replies_to_records(
            call_log_to_replies(model_calls.dropDuplicates(["call_id"]))
        )
        # A failed call counts toward its key and also gets its own group, so it is emitted exactly once.
        exploded = responses.selectExpr(
            "*",
            "explode(if(error IS NULL, array(NULL), array(NULL, call_id))) AS failed_call",
        )
        value_columns_sql = ", ".join(
            name for name in RESPONSES_SCHEMA if name not in RESPONSE_KEY
        )
        aggregated = exploded.groupBy(*RESPONSE_KEY, "failed_call").agg(
            expr(
                f"max_by(struct({value_columns_sql}), struct(error IS NULL, call_id)) AS reply"
            ),
            expr("count_if(error IS NULL) AS successes"),
            expr("count(error) AS failures"),
        )
        return aggregated.selectExpr("* EXCEPT (reply)", "reply.*")

    def derive(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.current.commit(batch.where("failed_call IS NULL"), batch_id),
            lambda: self.rejects.commit(
                batch.where("failed_call IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        successful = self.current.read().where("error IS NULL")
        return extract_response_texts(
            successful, carry=("call_id", "saved_at", "successes", "failures")
        ).selectExpr(
            *RESPONSE_KEY,
            "call_id",
            "saved_at AS logged_at",
            "first_text",
            "successes",
            "failures",
        )


class HourlySpendJob(StreamJob):
    """Aggregates call counts, failure counts and USD cost per hour and model."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        prices: Mapping[str, TokenRates] = PRICES,
    ):
        super().__init__(spark, base_dir)
        self.prices = prices
        self.journal = self.table(
            "hourly_spend", HOURLY_SPEND_SCHEMA, ["hour_start", "model"]
        )

    def prepare(self, model_calls: DataFrame) -> DataFrame:
        return calls.hourly_spend(model_calls, self.prices)

    def result(self) -> DataFrame:
        return self.journal.read()


def _explode_day_window(
    events: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    days = events.select(*RESPONSE_KEY, "day").distinct()
    return days.selectExpr(
        *RESPONSE_KEY,
        f"explode(sequence({-days_before}, {days_after})) AS shift",
        "day",
    ).selectExpr(*RESPONSE_KEY, "date_add(day, shift) AS day")


class RefreshStatusJob(StreamJob):
    """Matches each refresh request to the call that served it, regardless of arrival order.

    Late data can affect any request or call, and a hot key's events would not fit in a single state store value.
    Events are stored in weekly partitions instead, and a micro-batch reads only those within ``service_days`` of its rows.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, service_days: int = calls.SERVICE_DAYS
    ):
        super().__init__(spark, base_dir)
        self.service_days = service_days
        weekly_partitions = {"day": "trunc(day, 'week')"}
        self.journal = self.table(
            "events",
            REFRESH_EVENTS_SCHEMA,
            lookup=RESPONSE_KEY,
            partitions=weekly_partitions,
        )
        self.statuses = self.table(
            "refresh_status", REFRESH_STATUS_SCHEMA, ["request_id"]
        )

    def prepare(self, refresh_requests: DataFrame, model_calls: DataFrame) -> DataFrame:
        events = calls.build_refresh_events(
            refresh_requests, model_calls
        ).dropDuplicates(["request_id", "call_id"])
        return events.selectExpr("*", "date(requested_at) AS day")

    def derive(self, batch: DataFrame, batch_id: int) -> None:
        events = MaterializedTable(
            self._concerned(batch, batch_id) if batch_id else batch
        )
        self.statuses.commit(
            calls.refresh_status(events.frame, self.service_days), batch_id
        )
        events.discard()

    def _concerned(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the requests whose status the micro-batch may change, plus all calls that could serve them."""
        window_events = self.journal.read(
            batch_id + 1,
            matching=_explode_day_window(batch, self.service_days, self.service_days),
        )
        lookback_keys = _explode_day_window(batch, self.service_days, 0).distinct()
        requests = splittable_join(
            window_events.where("request_id IS NOT NULL"),
            lookback_keys,
            lookback_keys.columns,
            "left_semi",
        )
        return requests.unionByName(window_events.where("request_id IS NULL"))

    def result(self) -> DataFrame:
        return self.statuses.read()
