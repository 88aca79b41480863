"""The two paid stages: research a company on the web, then structure the report into a table by year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ownerline.functions.costs import cost_usd
from ownerline.operators.backlog import get_company_states
from ownerline.operators.context import (
    build_research_prompts,
    build_structuring_prompts,
)
from ownerline.operators.master import CompanyIds
from ownerline.operators.responses import replies_to_records, extract_response_texts
from ownerline.operators.skew import prevent_broadcast
from ownerline.plans.registry import AnyRegistry
from ownerline.plans.responders import DurableStore, Responder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import PANEL_KEY
from ownerline.settings import (
    DEFAULT_MODEL,
    RESEARCH_STAGE,
    STAGE_TOOLS,
    STRUCTURING_STAGE,
    DEFAULT_STUDY,
    StudyConfig,
)
from ownerline.sources.scratch import materialize


def _send_prompts(
    workspace: Workspace, prompts: DataFrame, stage: str, responder: Responder
) -> DataFrame:
    """Send the prompts and return the stored replies, including failures.

    Replies are written directly to the response table and read back, because Spark would otherwise repeat the calls
    for every downstream action.
    """
    requests = prompts.selectExpr(
        *PANEL_KEY,
        f"'{stage}' AS stage",
        f"'{STAGE_TOOLS[stage]}' AS tool",
        "prompt",
        "sha2(prompt, 256) AS prompt_hash",
    ).withColumn("run_no", lit(workspace.run_no).cast("bigint"))
    # Use UTC because reply timestamps are compared with file modification times, which are in UTC.
    audit_columns = {
        "saved_at": expr("convert_timezone('UTC', localtimestamp())"),
        "run_no": lit(workspace.run_no),
    }
    first_commit_no = workspace.responses.next_number()
    append = workspace.responses.appender()
    store = DurableStore(
        lambda replies: append(replies_to_records(replies.withColumns(audit_columns))),
        workspace.receipts_folder,
    )
    responder(requests, store)
    return workspace.responses.history(since=first_commit_no)


def request_research(
    workspace: Workspace,
    registry: AnyRegistry,
    targets: DataFrame,
    responder: Responder,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Make one research call for each company and model in ``targets``."""
    names = targets.select(*PANEL_KEY).join(
        registry.of(targets).first_names(), "bvd_id"
    )
    return _send_prompts(
        workspace, build_research_prompts(names, study), RESEARCH_STAGE, responder
    )


def request_structuring(
    workspace: Workspace,
    registry: AnyRegistry,
    targets: DataFrame,
    responder: Responder,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Make one structuring call for each company and model in ``targets`` that has a research text."""
    research = extract_response_texts(
        workspace.current_responses(RESEARCH_STAGE, targets)
    )
    prompts = build_structuring_prompts(
        research, registry.of(targets).master_rows(), study
    )
    return _send_prompts(workspace, prompts, STRUCTURING_STAGE, responder)


def begin_run(
    workspace: Workspace, registry: AnyRegistry, model: str, study: StudyConfig
) -> DataFrame:
    """Check that the model has a price, start a run, and return the stored state of each registry company."""
    study.require_price(model)
    workspace.begin_run()
    return get_company_states(registry.companies(), workspace.outputs(), model)


def _summarize_replies(replies: DataFrame, study: StudyConfig) -> DataFrame:
    """Return each call's ``outcome``, with the response texts and cost of successful calls."""
    replies_with_cost = replies.withColumn(
        "cost_usd", when(col("error").isNull(), cost_usd(study.prices))
    )
    summaries = extract_response_texts(
        replies_with_cost, carry=("call_id", "error", "cost_usd")
    )
    return prevent_broadcast(
        summaries.selectExpr("*", "if(error IS NULL, 'stored', 'failed') AS outcome")
    )


def research_companies(
    workspace: Workspace,
    registry: AnyRegistry,
    responder: Responder,
    model: str = DEFAULT_MODEL,
    company_ids: CompanyIds = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Research the companies that have neither a panel nor stored research, and return every company's outcome."""
    states = materialize(begin_run(workspace, registry.of(company_ids), model, study))
    pending = states.where("NOT has_panel AND NOT has_research")
    summaries = _summarize_replies(
        request_research(workspace, registry, pending, responder, study), study
    )
    return states.join(summaries, PANEL_KEY, "left").selectExpr(
        "bvd_id",
        "CASE WHEN has_panel THEN 'skipped' WHEN has_research THEN 'reused' ELSE outcome END AS outcome",
        "call_id",
        "error",
        "first_text AS research_text",
        "cost_usd",
    )


def structure_research(
    workspace: Workspace,
    registry: AnyRegistry,
    responder: Responder,
    model: str = DEFAULT_MODEL,
    company_ids: CompanyIds = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Structure stored research that has no panel or answer yet, and return each researched company's outcome."""
    filtered_registry = registry.of(company_ids)
    researched = begin_run(workspace, filtered_registry, model, study).where(
        "has_research"
    )
    states = materialize(
        researched.join(filtered_registry.master_sizes(), "bvd_id", "left")
    )
    pending = states.where("NOT has_panel AND NOT has_structure")
    summaries = _summarize_replies(
        request_structuring(workspace, registry, pending, responder, study), study
    )
    skip_outcome_expr = (
        "CASE WHEN has_panel THEN 'skipped' WHEN has_structure THEN 'reused' END"
    )
    return states.join(summaries, PANEL_KEY, "left").selectExpr(
        "bvd_id",
        f"coalesce({skip_outcome_expr}, outcome, 'no_text') AS outcome",
        "call_id",
        "if(outcome IS NULL, NULL, context_rows) AS context_rows",
        "second_text AS answer_text",
        "cost_usd",
    )
