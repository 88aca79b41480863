"""Streaming sessionization of model calls per company."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ownerline.operators.calls import deduplicate_calls
from ownerline.schemas import PANEL_KEY
from ownerline.session import pickle_module_by_value
from ownerline.settings import RESEARCH_STAGE, STRUCTURING_STAGE
from ownerline.streaming.job import StreamJob
from ownerline.streaming.state import merge_state_by_key

pickle_module_by_value(__name__)

SESSION_GAP_MINUTES = 30

SESSIONS_SCHEMA = {
    "bvd_id": "string",
    "model": "string",
    "first_request": "timestamp_ntz",
    "last_request": "timestamp_ntz",
    "calls": "bigint",
    "failures": "bigint",
    "busy_s": "double",
    "researched": "boolean",
    "structured": "boolean",
}

# State timestamps are stored as microseconds since this epoch, so they are independent of the time zone.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class _Session(NamedTuple):
    first_request: int
    last_request: int
    calls: int
    failures: int
    busy_s: float
    researched: bool
    structured: bool


def _merge_session_pair(earlier: _Session, later: _Session) -> _Session:
    return _Session(
        earlier.first_request,
        max(earlier.last_request, later.last_request),
        earlier.calls + later.calls,
        earlier.failures + later.failures,
        earlier.busy_s + later.busy_s,
        earlier.researched or later.researched,
        earlier.structured or later.structured,
    )


def _merge_sessions(parts: list[tuple], gap: int) -> list[tuple]:
    """Merge sessions that are less than ``gap`` microseconds apart."""
    sessions = []
    for session in map(_Session._make, sorted(parts)):
        within_gap = (
            sessions and session.first_request - sessions[-1].last_request < gap
        )
        sessions.append(
            _merge_session_pair(sessions.pop(), session) if within_gap else session
        )
    return list(map(tuple, sessions))


class CompanySessionsJob(StreamJob):
    """Groups each company's calls into sessions. A late call can merge two existing sessions.

    Spark's session windows either require a watermark or emit every session in every micro-batch. Instead, the state
    store holds a list of sessions per company, with at most one per gap interval regardless of call volume.
    Each micro-batch replaces the sessions of the affected companies without reading any stored table.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, base_dir)
        self.gap_minutes = gap_minutes
        self.journal = self.table("sessions", SESSIONS_SCHEMA, PANEL_KEY)

    def prepare(self, model_calls: DataFrame) -> DataFrame:
        request_micros_sql = (
            f"bigint(cast(requested_at - {_EPOCH} AS decimal(24, 6)) * 1000000)"
        )
        single_call_sessions = deduplicate_calls(model_calls).selectExpr(
            *PANEL_KEY,
            f"{request_micros_sql} AS first_request",
            f"{request_micros_sql} AS last_request",
            "1L AS calls",
            "bigint(error IS NOT NULL) AS failures",
            "coalesce(elapsed_s, 0) AS busy_s",
            f"error IS NULL AND stage = '{RESEARCH_STAGE}' AS researched",
            f"error IS NULL AND stage = '{STRUCTURING_STAGE}' AS structured",
        )
        sessions = merge_state_by_key(
            single_call_sessions,
            PANEL_KEY,
            partial(_merge_sessions, gap=self.gap_minutes * 60_000_000),
        )
        timestamp_columns = ("first_request", "last_request")
        return sessions.withColumns(
            {
                name: expr(f"{_EPOCH} + {name} * INTERVAL 1 MICROSECOND")
                for name in timestamp_columns
            }
        )

    def result(self) -> DataFrame:
        return self.journal.read()
