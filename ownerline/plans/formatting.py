"""Format stored structuring answers into panels and persist them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.operators.dictionary import build_name_dictionary
from ownerline.operators.master import CompanyIds, filter_companies
from ownerline.operators.panel import validate_answers, format_answers
from ownerline.plans.registry import AnyRegistry
from ownerline.plans.responses import import_responses
from ownerline.plans.workspace import Workspace
from ownerline.schemas import PANEL_KEY
from ownerline.settings import STRUCTURING_STAGE, DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import materialize


class FormattingResult(NamedTuple):
    """The panels and rejected answers written by a formatting job."""

    panels: DataFrame
    rejects: DataFrame


def format_responses(
    workspace: Workspace,
    registry: AnyRegistry,
    responses: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
) -> FormattingResult:
    """Upsert the panel of each company with a valid answer in ``responses``, and quarantine invalid answers.

    A successfully formatted company is removed from the rejects. Panels are committed first, so an answer is never
    marked as processed before its panel exists.
    """
    answers = materialize(validate_answers(responses, registry.first_names()))
    panels = workspace.panels.commit(
        format_answers(answers, build_name_dictionary(registry.ownership_names), study)
    )
    return FormattingResult(panels, workspace.rejects.commit(answers))


def format_panels(
    workspace: Workspace,
    registry: AnyRegistry,
    model: str | None = None,
    company_ids: CompanyIds = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> FormattingResult:
    """Format the current answers, optionally filtered by model and company."""
    responses = filter_companies(
        workspace.current_responses(STRUCTURING_STAGE, model=model), company_ids
    )
    return format_responses(workspace, registry.of(company_ids), responses, study)


def reprocess_replaced(
    workspace: Workspace,
    registry: AnyRegistry,
    files: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
) -> FormattingResult:
    """Import a folder of response files, and format only answers newer than the last processed version.

    No model calls are made. An invalid new answer leaves the existing panel in place, and unchanged files are a no-op.
    """
    import_responses(workspace, files)
    replies = workspace.replies(stage=STRUCTURING_STAGE)
    timestamps = replies.selectExpr(*PANEL_KEY, "saved_at", "false AS was_tried").union(
        workspace.rejects.history().selectExpr(*PANEL_KEY, "saved_at", "true")
    )
    latest = timestamps.groupBy(*PANEL_KEY).agg(
        expr("max(struct(saved_at, was_tried)) AS newest")
    )
    changed = materialize(latest.where("NOT newest.was_tried"))
    return format_responses(
        workspace,
        registry.of(changed),
        workspace.current_responses(STRUCTURING_STAGE, changed),
        study,
    )


def quarantine_answers(workspace: Workspace, registry: AnyRegistry) -> DataFrame:
    """Quarantine the current answers that yield no panel, with their reason and content. Panels are not modified."""
    answers = validate_answers(
        workspace.current_responses(STRUCTURING_STAGE), registry.first_names()
    )
    return workspace.rejects.commit(answers.where("reason IS NOT NULL"))
