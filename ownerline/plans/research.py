"""Extract facts and panels directly from research texts, without paid structuring calls."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ownerline.operators.dictionary import build_name_dictionary
from ownerline.operators.panel import attach_registry_name, format_answers
from ownerline.operators.research_facts import (
    REPORT_KEY,
    deduplicate_facts,
    parse_research_facts,
)
from ownerline.operators.research_years import build_answers_from_facts
from ownerline.operators.responses import extract_response_texts
from ownerline.plans.registry import AnyRegistry
from ownerline.schemas import PANEL_KEY
from ownerline.session import run_concurrently
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.ledger import publish_table
from ownerline.sources.scratch import materialize


class ExtractionResult(NamedTuple):
    """The extracted rows, and the records left for manual or model review."""

    rows: DataFrame
    set_aside: DataFrame


def get_research_texts(stored_research: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the first text of each stored research response (null ``report_id``) with the additional ``reports``."""
    texts = extract_response_texts(stored_research).selectExpr(
        *PANEL_KEY, "bigint(NULL) AS report_id", "first_text AS text"
    )
    return texts.unionByName(reports.select(*REPORT_KEY, "text"))


def _published(output_dir: str, **tables: DataFrame) -> ExtractionResult:
    def make_publish_task(name: str):
        return lambda: publish_table(tables[name], f"{output_dir}/{name}")

    return ExtractionResult(
        *run_concurrently(
            next(iter(tables.values())).sparkSession, *map(make_publish_task, tables)
        )
    )


def extract_facts(
    texts: DataFrame, output_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> ExtractionResult:
    """Write the ``research_facts`` table: each text's distinct owners with their role, country and period.

    Ownership statements that yield no fact are written to ``unread_statements`` with their text and a reason, unless
    they state that there was no owner.
    """
    statements = materialize(parse_research_facts(texts, study))
    unparsed = statements.where("statement IS NOT NULL").selectExpr(
        *REPORT_KEY, "status AS reason", "statement"
    )
    return _published(
        output_dir,
        research_facts=deduplicate_facts(statements),
        unread_statements=unparsed.distinct(),
    )


def panel_from_research(
    texts: DataFrame,
    registry: AnyRegistry,
    output_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
) -> ExtractionResult:
    """Write the ``research_panel`` table: all years for each company and model that has a text with facts.

    Stored research takes precedence if it contains facts; otherwise the latest report with facts is used. Facts are
    formatted the same way as a model's answer. Companies that are missing from the registry or have no facts are
    written to ``companies_without_panel`` with a reason. A rerun overwrites both tables and modifies no other panel.
    """
    answers = build_answers_from_facts(texts, parse_research_facts(texts, study), study)
    answers = materialize(attach_registry_name(answers, registry.first_names()))
    panel = format_answers(
        answers, build_name_dictionary(registry.ownership_names), study
    ).drop("row_pos")
    excluded = answers.where("reason IS NOT NULL").select(*PANEL_KEY, "reason")
    return _published(
        output_dir, research_panel=panel, companies_without_panel=excluded
    )
