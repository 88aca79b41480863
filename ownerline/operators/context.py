"""Company context and prompts for model calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ownerline.functions.periods import format_period
from ownerline.functions.prompts import build_research_prompt, build_structuring_prompt
from ownerline.operators.skew import prevent_broadcast
from ownerline.settings import DEFAULT_STUDY, StudyConfig

CONTEXT_COLUMNS = [
    "year",
    "company_name",
    "company_international_name",
    "parent_company_name_orbis",
    "parent_company_start_year_ownership",
    "parent_company_end_year_ownership",
    "parent_company_ownership_years",
]


def build_company_context(master: DataFrame) -> DataFrame:
    """Select the prompt context columns from master rows with a ``bvd_id``, adding a formatted ownership period."""
    period = format_period(
        col("parent_company_start_year_ownership"),
        col("parent_company_end_year_ownership"),
    )
    company_rows = master.where("bvd_id IS NOT NULL").withColumn(
        "parent_company_ownership_years", period
    )
    return company_rows.selectExpr(
        "firm_row_no", "control_row_no", "bvd_id", *CONTEXT_COLUMNS
    )


def build_context_documents(context: DataFrame) -> DataFrame:
    """Serialize each company's rows as one JSON document ``{column: {row_index: value}}``.

    Row indexes start at 0 for each company, so a document does not depend on other companies. A company's rows
    are collected in one task because they form a single output value.
    """
    row_struct = f"struct(year IS NULL, year AS sort_year, firm_row_no, control_row_no, {', '.join(CONTEXT_COLUMNS)})"
    grouped = context.groupBy("bvd_id").agg(
        expr(f"sort_array(collect_list({row_struct})) AS rows")
    )
    column_maps = ", ".join(
        f"map_from_entries(transform(rows, (row, label) -> struct(label, row.{name}))) AS {name}"
        for name in CONTEXT_COLUMNS
    )
    return grouped.selectExpr(
        "bvd_id",
        "bigint(size(rows)) AS row_count",
        f"to_json(struct({column_maps})) AS context",
    )


def build_research_prompts(
    company_names: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Add a research ``prompt`` built from each row's company name and international name."""
    prompt = build_research_prompt(
        col("company_name"), col("company_international_name"), study
    )
    return company_names.withColumn("prompt", prompt)


def build_structuring_prompts(
    research: DataFrame, master: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the structuring prompt for each research ``first_text`` whose company is in the master table."""
    documents = build_context_documents(build_company_context(master))
    research_with_context = research.where("first_text IS NOT NULL").join(
        prevent_broadcast(documents), "bvd_id"
    )
    return research_with_context.select(
        "bvd_id",
        "model",
        expr("length(first_text) AS research_chars"),
        expr("row_count AS context_rows"),
        build_structuring_prompt(col("first_text"), col("context"), study).alias(
            "prompt"
        ),
    )
