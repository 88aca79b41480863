"""Run research, structuring and formatting incrementally, without repeating paid calls."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ownerline.operators.backlog import (
    validate_refresh_requests,
    get_next_pending,
    build_refresh_plan,
)
from ownerline.operators.calls import build_cost_report
from ownerline.operators.frames import conform_to_schema
from ownerline.operators.skew import splittable_join
from ownerline.plans.enrichment import request_research, request_structuring, begin_run
from ownerline.plans.formatting import format_responses
from ownerline.plans.registry import AnyRegistry
from ownerline.plans.responders import Responder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import PANEL_KEY, REFRESH_REQUESTS_SCHEMA, RESPONSE_KEY
from ownerline.settings import (
    DEFAULT_MODEL,
    STRUCTURING_STAGE,
    DEFAULT_STUDY,
    StudyConfig,
)
from ownerline.sources.scratch import MaterializedTable, materialize

log = logging.getLogger(__name__)


class IncrementalRun(NamedTuple):
    """The result of an incremental run: the companies processed and those skipped as already complete."""

    outcomes: DataFrame
    skipped: DataFrame
    done_before: int
    companies: int

    def statuses(self) -> DataFrame:
        """Return the statuses of both processed and skipped companies."""
        skipped_statuses = self.skipped.selectExpr(
            *PANEL_KEY, "'skipped' AS status", "0 AS calls", "0L AS panel_rows"
        )
        return self.outcomes.unionByName(skipped_statuses, allowMissingColumns=True)


def enrich(
    workspace: Workspace,
    registry: AnyRegistry,
    plan: DataFrame,
    responder: Responder,
    study: StudyConfig,
) -> DataFrame:
    """Make the calls flagged by the plan's ``needs_research`` and ``needs_structure`` columns.

    Returns each company's number of ``calls``, with a ``status`` and ``reason`` if a stage failed. A research failure
    skips structuring for that company only. The plan is materialized after each stage so that Spark knows its size,
    which lets a small run filter the large tables during the scan instead of shuffling them.
    """
    research_replies = request_research(
        workspace, registry, plan.where("needs_research"), responder, study
    )
    plan = materialize(
        plan.join(
            research_replies.selectExpr(*PANEL_KEY, "error AS research_error"),
            PANEL_KEY,
            "left",
        )
    )
    pending = plan.where("needs_structure AND research_error IS NULL")
    structuring_replies = request_structuring(
        workspace, registry, pending, responder, study
    )
    plan = plan.join(
        structuring_replies.selectExpr(*PANEL_KEY, "error", "true AS was_called"),
        PANEL_KEY,
        "left",
    )
    structure_error_expr = (
        "if(needs_structure AND was_called IS NULL, 'no_text', error)"
    )
    progress = plan.selectExpr(
        *PANEL_KEY,
        "CASE WHEN research_error IS NOT NULL THEN 'research_failed' "
        f"WHEN {structure_error_expr} IS NOT NULL THEN 'structure_failed' END AS status",
        f"coalesce(research_error, {structure_error_expr}) AS reason",
        "int(needs_research) + int(was_called IS NOT NULL) AS calls",
    )
    return materialize(progress)


def advance(
    workspace: Workspace,
    registry: AnyRegistry,
    plan: DataFrame,
    responder: Responder,
    study: StudyConfig,
) -> DataFrame:
    """Enrich and format the planned companies, and record each company's outcome."""
    enriched = enrich(workspace, registry, plan, responder, study)
    succeeded = enriched.where("status IS NULL")
    answers = workspace.current_responses(STRUCTURING_STAGE, succeeded)
    panels, rejects = format_responses(
        workspace, registry.of(succeeded), answers, study
    )
    results = (
        panels.groupBy(*PANEL_KEY)
        .count()
        .unionByName(
            rejects.selectExpr(*PANEL_KEY, "reason AS rejection"),
            allowMissingColumns=True,
        )
    )
    return workspace.outcomes.commit(
        enriched.join(results, PANEL_KEY, "left").selectExpr(
            *PANEL_KEY,
            "coalesce(status, if(rejection IS NULL, 'formatted', 'format_failed')) AS status",
            "coalesce(reason, rejection) AS reason",
            "calls",
            "coalesce(count, 0) AS panel_rows",
        )
    )


def run_incremental(
    workspace: Workspace,
    registry: AnyRegistry,
    responder: Responder,
    model: str = DEFAULT_MODEL,
    limit: int | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> IncrementalRun:
    """Build a panel for every company that has none, or for the first ``limit`` of them.

    Pending work is derived from stored state alone, so rerunning resumes an interrupted run: stored replies are
    reused and failed companies are retried.
    """
    states = MaterializedTable(
        begin_run(workspace, registry, model, study), done="count_if(has_panel)"
    )
    log.info(
        "%d of %d companies have a %s panel",
        states.measured["done"],
        states.rows,
        model,
    )
    outcomes = advance(
        workspace, registry, get_next_pending(states.frame, limit), responder, study
    )
    return IncrementalRun(
        outcomes,
        states.frame.where("has_panel").select(*PANEL_KEY),
        states.measured["done"],
        states.rows,
    )


def enrich_pending(
    workspace: Workspace,
    registry: AnyRegistry,
    responder: Responder,
    model: str = DEFAULT_MODEL,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Make the paid calls for all companies without a panel, deferring the formatting step."""
    plan = materialize(
        get_next_pending(begin_run(workspace, registry, model, study), None)
    )
    return enrich(workspace, registry, plan, responder, study).fillna(
        "answered", ["status"]
    )


def compute_run_cost(
    workspace: Workspace, run_no: int | None = None, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return the cost report for one run or all runs. Imported replies are excluded as they were paid for elsewhere."""
    run_filter = (
        col("run_no").isNotNull() if run_no is None else col("run_no") == run_no
    )
    formatted = workspace.outcomes.read().where("status = 'formatted'")
    # A run's number is that of its first commit, so earlier commits can be skipped.
    return build_cost_report(
        workspace.responses.history(since=run_no or 0).where(run_filter),
        formatted,
        study.prices,
    )


def _track_refresh_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Record new requests, and flag each request ``is_served`` if a successful reply was stored since it was recorded."""
    join_keys = list(REFRESH_REQUESTS_SCHEMA)
    accepted_table = workspace.table(
        "accepted_requests", {**REFRESH_REQUESTS_SCHEMA, "first_run": "bigint"}
    )
    distinct_requests = conform_to_schema(requests, REFRESH_REQUESTS_SCHEMA).distinct()
    new_requests = splittable_join(
        distinct_requests, accepted_table.read(), join_keys, "left_anti"
    )
    accepted_table.commit(new_requests.withColumn("first_run", lit(workspace.run_no)))
    matching_replies = workspace.responses.read(
        matching=distinct_requests.select(*RESPONSE_KEY)
    )
    replies_by_key = matching_replies.where("error IS NULL").groupBy(*RESPONSE_KEY)
    tracked_requests = splittable_join(
        accepted_table.read(), distinct_requests, join_keys, "left_semi"
    )
    with_last_run = splittable_join(
        tracked_requests,
        replies_by_key.agg(expr("max(run_no) AS last_run")),
        RESPONSE_KEY,
        "left",
    )
    return with_last_run.selectExpr(
        *RESPONSE_KEY, "(last_run >= first_run) IS TRUE AS is_served"
    )


def refresh_companies(
    workspace: Workspace,
    registry: AnyRegistry,
    requests: DataFrame,
    responder: Responder,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Rerun the requested stages and replace those companies' panels. A failed refresh keeps the existing panel.

    Rerunning only research reuses any stored structuring answer. Invalid requests are written to the
    ``rejected_requests`` table with a reason. Each request is paid for once, so an interrupted refresh is safe to
    restart. To rerun a stage again, submit a request with a new ID or timestamp.
    """
    workspace.begin_run()
    validated = materialize(
        validate_refresh_requests(requests, registry.companies(), study)
    )
    rejected_table = workspace.table(
        "rejected_requests", {**REFRESH_REQUESTS_SCHEMA, "reason": "string"}
    )
    invalid = conform_to_schema(
        validated.where("reason IS NOT NULL"), rejected_table.schema
    )
    rejected_table.commit(
        splittable_join(
            invalid, rejected_table.read(), list(rejected_table.schema), "left_anti"
        )
    )
    plan = materialize(
        build_refresh_plan(
            _track_refresh_requests(workspace, validated.where("reason IS NULL")),
            workspace.outputs(),
        )
    )
    return plan.join(
        advance(workspace, registry, plan, responder, study), PANEL_KEY
    ).selectExpr(
        *PANEL_KEY,
        "redo_research",
        "redo_structure",
        "status",
        "calls",
        "panel_rows",
        "status = 'formatted' AND has_panel AS replaced",
    )
