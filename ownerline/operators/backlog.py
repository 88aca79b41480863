"""Track completed and pending work and estimate the remaining cost. Only the keys of stored outputs are read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from ownerline.operators.skew import with_running_totals, splittable_join
from ownerline.schemas import PANEL_KEY
from ownerline.settings import (
    DEFAULT_MODEL,
    RESEARCH_STAGE,
    STAGE_COST_CENTS,
    STAGE_TOOLS,
    STRUCTURING_STAGE,
    DEFAULT_STUDY,
    StudyConfig,
)

_PANEL = "panel"
_OUTPUT_STAGES = {
    "research": RESEARCH_STAGE,
    "structure": STRUCTURING_STAGE,
    "panel": _PANEL,
}


def _union_outputs(
    responses: DataFrame, panels: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union responses and panels, treating the panel as a third stage."""
    panels = panels.selectExpr(*PANEL_KEY, f"'{_PANEL}' AS stage", *extra_cols)
    return responses.selectExpr(*PANEL_KEY, "stage", *extra_cols).unionByName(panels)


def get_output_flags(responses: DataFrame, panels: DataFrame) -> DataFrame:
    """Return ``has_research``, ``has_structure`` and ``has_panel`` per company and model, without checking content."""
    flags = [
        expr(f"any(stage = '{stage}') AS has_{name}")
        for name, stage in _OUTPUT_STAGES.items()
    ]
    return _union_outputs(responses, panels).groupBy(*PANEL_KEY).agg(*flags)


def with_output_flags(keys: DataFrame, output_flags: DataFrame) -> DataFrame:
    """Left join the flags from ``get_output_flags`` on company and model, defaulting to false if nothing is stored."""
    return keys.join(output_flags, PANEL_KEY, "left").fillna(
        False, [f"has_{name}" for name in _OUTPUT_STAGES]
    )


def get_company_states(
    companies: DataFrame, output_flags: DataFrame, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Return every company with its output flags for the given model."""
    return with_output_flags(companies.withColumn("model", lit(model)), output_flags)


def pending_stages(states: DataFrame) -> DataFrame:
    """Return the companies without a panel and the paid stages each still needs. The stages are independent."""
    flags = [
        "NOT has_research AS needs_research",
        "NOT has_structure AS needs_structure",
    ]
    return states.where("NOT has_panel").selectExpr(*PANEL_KEY, *flags)


def get_next_pending(states: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` pending companies by ID, or all if ``limit`` is None. Completed ones do not count."""
    pending = pending_stages(states)
    return pending if limit is None else pending.orderBy("bvd_id").limit(limit)


def build_work_list(states: DataFrame, limit: int | None) -> DataFrame:
    """List all completed companies followed by the next pending ones, numbered from 1."""
    completed = states.where("has_panel").selectExpr("bvd_id", "'done' AS status")
    work_list = completed.unionByName(
        get_next_pending(states, limit).selectExpr("bvd_id", "'pending' AS status")
    )
    return with_running_totals(work_list, ["status", "bvd_id"], {"list_pos": "1"})


def estimate_backlog_cost(pending: DataFrame) -> DataFrame:
    """Estimate the cost range in cents for each pending company, with running totals in processing order."""
    cost_exprs = [
        f"if(needs_research, {research_cents}, 0) + if(needs_structure, {structure_cents}, 0) AS {bound}_cents"
        for bound, research_cents, structure_cents in zip(
            ("low", "high"),
            STAGE_COST_CENTS[RESEARCH_STAGE],
            STAGE_COST_CENTS[STRUCTURING_STAGE],
        )
    ]
    totals = {
        "queue_pos": "1",
        "total_low_cents": "low_cents",
        "total_high_cents": "high_cents",
    }
    queue = with_running_totals(
        pending.selectExpr("bvd_id", *cost_exprs), ["bvd_id"], totals
    )
    return queue.select(
        "bvd_id",
        "queue_pos",
        "low_cents",
        "high_cents",
        "total_low_cents",
        "total_high_cents",
    )


def progress_counts(
    companies: DataFrame, output_flags: DataFrame, models: Iterable[str]
) -> DataFrame:
    """Return one row of progress counts per given model, including models with no stored outputs."""
    known_companies = companies.selectExpr("bvd_id", "true AS is_known")
    combined = output_flags.join(known_companies, "bvd_id", "left").unionByName(
        known_companies, allowMissingColumns=True
    )
    company_count = count_if(col("model").isNull())

    def build_summary(model: str):
        def count_where(condition: str):
            return count_if((col("model") == model) & expr(condition))

        done_count = count_where("is_known AND has_panel")
        return struct(
            lit(model).alias("model"),
            company_count.alias("companies"),
            count_where("is_known AND has_research").alias("researched"),
            count_where("is_known AND has_structure").alias("structured"),
            done_count.alias("done"),
            (company_count - done_count).alias("pending"),
            count_where("is_known IS NULL AND has_panel").alias("orphan_panels"),
        )

    return combined.agg(array(*map(build_summary, models)).alias("models")).select(
        inline("models")
    )


def find_stale_outputs(responses: DataFrame, panels: DataFrame) -> DataFrame:
    """Find answers and panels that are older than their inputs by ``modified_at``. A rerun would not rebuild them."""
    timestamps = [
        expr(f"max(if(stage = '{stage}', modified_at, NULL)) AS {name}_at")
        for name, stage in _OUTPUT_STAGES.items()
    ]
    flagged = (
        _union_outputs(responses, panels, "modified_at")
        .groupBy(*PANEL_KEY)
        .agg(*timestamps)
        .selectExpr(
            "*",
            "(structure_at < research_at) IS TRUE AS answer_stale",
            "(panel_at < greatest(structure_at, research_at)) IS TRUE AS panel_stale",
        )
    )
    return flagged.where("answer_stale OR panel_stale")


def validate_refresh_requests(
    requests: DataFrame, companies: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Fill in the default model and add a rejection ``reason`` to each invalid request."""
    joined = splittable_join(
        requests, companies.selectExpr("bvd_id", "true AS is_known"), ["bvd_id"], "left"
    )
    reason = (
        when(expr("coalesce(bvd_id, '') = ''"), "missing_id")
        .when(col("is_known").isNull(), "unknown_company")
        .when(col("stage").isNull() | ~col("stage").isin(*STAGE_TOOLS), "unknown_stage")
        .when(~col("model").isin(*study.prices), "unpriced_model")
    )
    return (
        joined.fillna(DEFAULT_MODEL, ["model"])
        .withColumn("reason", reason)
        .drop("is_known")
    )


def build_refresh_plan(valid_requests: DataFrame, output_flags: DataFrame) -> DataFrame:
    """Return the stages to run per requested company and model: those with an open request or no stored output.

    A request is open if ``is_served`` is false.
    """
    stages = {"research": RESEARCH_STAGE, "structure": STRUCTURING_STAGE}
    request_flags = valid_requests.groupBy(*PANEL_KEY).agg(
        *[
            expr(f"any(stage = '{stage}') AS redo_{name}")
            for name, stage in stages.items()
        ],
        *[
            expr(f"any(stage = '{stage}' AND NOT is_served) AS open_{name}")
            for name, stage in stages.items()
        ],
    )
    return with_output_flags(request_flags, output_flags).selectExpr(
        *PANEL_KEY,
        "has_panel",
        *[f"redo_{name}" for name in stages],
        *[f"open_{name} OR NOT has_{name} AS needs_{name}" for name in stages],
    )
