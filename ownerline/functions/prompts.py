"""Builders for the research and structuring prompts sent to the model."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

from ownerline.schemas import ANSWER_SCHEMA, OWNER_ARRAY_COLUMNS
from ownerline.settings import DEFAULT_STUDY, StudyConfig

FIELD_DESCRIPTIONS = {
    "year": "the calendar year",
    "company_name": "the legal name in use that year, following any renaming",
    "company_international_name": "the name used abroad",
    "establishment_year": "when the company was founded",
    "JV": "1 while the company is a joint venture, otherwise 0",
    "sources": "addresses of the web pages that support the entry",
    "parent_company_name_orbis": "each direct parent, all partners of a joint venture included; none if independent",
    "parent_company_country": "where each direct parent has its head office",
    "GUO": "the global ultimate owner behind the largest stake; each of them where the largest stakes are equal",
    "GUO_country": "where each global ultimate owner has its head office",
    "parent_company_ownership_years": "each parent's whole period as owner in digits, like 1988-2004, or 2004-2020+ "
    "if it continues; it may reach outside the years asked for",
}

_GLOSSARY = "\n".join(f"* {key}: {FIELD_DESCRIPTIONS[key]}" for key in ANSWER_SCHEMA)


def build_research_prompt(
    name: Column, international_name: Column, study: StudyConfig = DEFAULT_STUDY
) -> Column:
    """Build the prompt for a company's ownership history. It depends on no other columns and is never null."""
    placeholder = lit("(not recorded)")
    return concat(
        lit(
            f"Use web search to find out who has owned this company from {study.country}.\n\nRegistered name: "
        ),
        coalesce(name, placeholder),
        lit("\nInternational name: "),
        coalesce(international_name, placeholder),
        lit(
            f"\n\nGo through each year from {study.first_year} to {study.last_year} and establish:\n{_GLOSSARY}\n\n"
            "Write your findings as a markdown report."
        ),
    )


def build_structuring_prompt(
    report: Column, context: Column, study: StudyConfig = DEFAULT_STUDY
) -> Column:
    """Build the prompt for merging a research report into a company's registry rows. Neither input is truncated."""
    array_fields = ", ".join(
        key for key in ANSWER_SCHEMA if key.lower() in OWNER_ARRAY_COLUMNS
    )
    return concat(
        lit(
            "Merge the research report into the known registry rows of the same company.\n\n<report>\n"
        ),
        report,
        lit("\n</report>\n\n<known_rows>\n"),
        context,
        lit(
            f"\n</known_rows>\n\nBuild a JSON list with one object per year from {study.first_year} to "
            f"{study.last_year}. Every object has these keys:\n{_GLOSSARY}\n\n"
            f"Where a year has several owners, give JSON lists in the same owner order for {array_fields}. "
            "Spell company and parent names as the known rows do, and write null for what is unknown. "
            "Reply with that JSON table only: no code, code fence or remarks."
        ),
    )
