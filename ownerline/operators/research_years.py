"""Convert facts parsed from research text into the year table that a structuring call would produce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, lit, nullif

from ownerline.functions.ownership_prose import PARENT, ULTIMATE
from ownerline.functions.urls import extract_urls
from ownerline.operators.frames import best_row
from ownerline.operators.research_facts import (
    POSITION,
    REPORT_KEY,
    extract_company_name,
)
from ownerline.schemas import PANEL_KEY
from ownerline.settings import DEFAULT_STUDY, StudyConfig

_PERIOD_LABEL = (
    "concat(coalesce(string(fact.start_year), ''), coalesce('-' || fact.end_year, '+'))"
)


def _owners(role: str) -> str:
    """Build SQL for the first fact per owner for a role and ``year``. Facts must be sorted by owner and position."""
    year_condition = "coalesce(fact.start_year <= year, true) AND coalesce(year <= fact.end_year, true)"
    facts = f"filter(facts, fact -> fact.role = '{role}' AND {year_condition})"
    return f"transform(array({facts}), own -> filter(own, (fact, i) -> NOT fact.owner <=> get(own, i - 1).owner))[0]"


def _year_rows_sql(study: StudyConfig) -> str:
    owners = f"struct(year AS year, {_owners(PARENT)} AS parents, {_owners(ULTIMATE)} AS ultimate)"
    return f"""
        transform(transform(sequence({study.first_year}, {study.last_year}), year -> {owners}), held -> struct(
            held.year AS year, company_name, company_international_name, establishment_year,
            int(size(held.parents) > 1) AS jv, sources,
            held.parents.owner AS parent_company_name_orbis, held.parents.country AS parent_company_country,
            held.ultimate.owner AS guo, held.ultimate.country AS guo_country,
            transform(held.parents, fact -> nullif({_PERIOD_LABEL}, '+')) AS parent_company_ownership_years))
    """


def build_answers_from_facts(
    texts: DataFrame, statements: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build one answer per company and model in the ``parse_answers`` format: ``rows``, or the ``reason`` no_facts.

    ``statements`` is the output of ``parse_research_facts`` for ``texts``. If several texts have facts, one with a
    null ``report_id`` takes precedence, followed by the highest ``report_id``. Each study year gets a row listing the
    distinct owners whose period includes it, sorted by code point. Null period bounds are treated as unbounded.
    """
    sources = nullif(array_join(extract_urls(col("text")), ", "), lit(""))
    report_metadata = texts.select(
        *REPORT_KEY,
        extract_company_name().alias("company_name"),
        sources.alias("sources"),
    )
    fact_struct = (
        f"struct(owner, {POSITION} AS position, role, country, start_year, end_year)"
    )
    reports = (
        report_metadata.unionByName(statements, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            expr(
                f"sort_array(collect_list(if(status = 'owner', {fact_struct}, NULL))) AS facts"
            ),
            *[
                expr(f"min_by({name}, if({name} IS NULL, NULL, {POSITION})) AS {name}")
                for name in (
                    "company_name",
                    "company_international_name",
                    "establishment_year",
                    "sources",
                )
            ],
        )
    )
    selected_reports = best_row(
        reports,
        PANEL_KEY,
        expr("struct(size(facts) > 0, report_id IS NULL, report_id)"),
    )
    return selected_reports.selectExpr(
        *PANEL_KEY,
        "if(size(facts) = 0, 'no_facts', NULL) AS reason",
        "CAST(NULL AS array<string>) AS missing",
        f"if(size(facts) = 0, NULL, {_year_rows_sql(study)}) AS rows",
    )
