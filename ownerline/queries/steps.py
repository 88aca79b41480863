"""Queries that expose individual job steps for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import backlog, dictionary, master, panel
from ownerline.operators.frames import with_published_headers
from ownerline.operators.responses import filter_stage_files
from ownerline.plans.incremental import run_incremental
from ownerline.plans.responses import import_responses
from ownerline.queries.backlog import PENDING_STAGES_SQL
from ownerline.queries.inputs import (
    create_workspace,
    registry,
    create_replay_responder,
    response_files,
)
from ownerline.queries.master import (
    BUILD_MASTER_SQL,
    CLEAN_CONTROL_LINKS_SQL,
    CLEAN_FIRM_YEARS_SQL,
)
from ownerline.queries.streams import STREAM_NAME_DICTIONARY_SQL
from ownerline.schemas import PANEL_SCHEMA, PANEL_KEY, RESPONSE_KEY
from ownerline.settings import CSV_NULL_TOKENS, PLACEHOLDERS, STRUCTURING_STAGE
from ownerline.sources.csv_files import read_csv, write_csv
from ownerline.sources.scratch import materialize, new_scratch_path
from ownerline.sources.tables import read_table

_PANEL_STRING_COLUMNS = [
    name for name, dtype in PANEL_SCHEMA.items() if dtype == "string"
]


def _null_if_sql(condition: str, columns: list[str]) -> str:
    return ", ".join(
        f"if({condition.format(cell=name)}, NULL, {name}) AS {name}" for name in columns
    )


def build_master_without_null_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join firm-years to their controllers without matching null join keys, so those rows cannot fan out."""
    raw_registry = registry(spark, data_dir)
    return master.build_master(
        raw_registry.firm_years, raw_registry.control_links, match_nulls=False
    )


MASTER_WITHOUT_NULL_MATCHES_SQL = f"""
SELECT firm_row_no, control_row_no, * EXCLUDE (firm_row_no, control_row_no)
FROM ({CLEAN_FIRM_YEARS_SQL}) LEFT JOIN ({CLEAN_CONTROL_LINKS_SQL}) USING (bvd_id, year)
"""


def build_ordered_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table, sorted for publication."""
    raw_registry = registry(spark, data_dir)
    return master.sort_for_publication(
        master.build_master(raw_registry.firm_years, raw_registry.control_links)
    )


ORDERED_MASTER_SQL = f"""
FROM ({BUILD_MASTER_SQL}) ORDER BY bvd_id NULLS LAST, year NULLS LAST, firm_row_no, control_row_no
"""


def get_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company IDs in the registry."""
    return master.companies(read_table(spark, data_dir, "firm_years"))


DISTINCT_COMPANIES_SQL = (
    "SELECT DISTINCT bvd_id_number AS bvd_id FROM firm_years WHERE bvd_id_number <> ''"
)


def _get_company_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.get_company_states(
        get_distinct_companies(spark, data_dir),
        create_workspace(spark, data_dir).outputs(),
    )


def get_finished_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies a run would skip because they already have a panel."""
    return _get_company_states(spark, data_dir).where("has_panel").select("bvd_id")


FINISHED_COMPANIES_SQL = (
    f"{DISTINCT_COMPANIES_SQL} EXCEPT SELECT bvd_id FROM ({PENDING_STAGES_SQL})"
)


def get_next_companies(
    spark: SparkSession, data_dir: str, limit: int = 25
) -> DataFrame:
    """Return the next ``limit`` pending companies and the billable calls each one needs."""
    return backlog.get_next_pending(_get_company_states(spark, data_dir), limit).drop(
        "model"
    )


NEXT_COMPANIES_SQL = f"{PENDING_STAGES_SQL} ORDER BY bvd_id LIMIT 25"


def get_failed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies without a panel after a full run, with the failed stage and reason."""
    result = run_incremental(
        create_workspace(spark, data_dir),
        registry(spark, data_dir),
        create_replay_responder(spark, data_dir),
    )
    return result.outcomes.where("status <> 'formatted'").drop("panel_rows")


def get_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the response files and return the response table, including the full JSON envelopes."""
    workspace = create_workspace(spark, data_dir)
    import_responses(workspace, response_files(spark, data_dir))
    return workspace.responses.read().select(*RESPONSE_KEY, "saved_at", "content")


def get_last_id_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred name-ID pair for each name, with the row where the pair first appears."""
    return dictionary.select_preferred_pairs(
        dictionary.aggregate_name_pairs(read_table(spark, data_dir, "ownership_names"))
    )


LAST_ID_PER_NAME_SQL = STREAM_NAME_DICTIONARY_SQL


def _validate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = filter_stage_files(
        response_files(spark, data_dir), STRUCTURING_STAGE
    )
    return panel.validate_answers(responses_df, registry(spark, data_dir).first_names())


def identify_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry company name and row count for each valid answer."""
    valid_df = _validate_answers(spark, data_dir).where("reason IS NULL")
    return valid_df.selectExpr(
        *PANEL_KEY, "company_name_orbis", "size(rows) AS answer_rows"
    )


def build_uncleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with resolved owner IDs but no masking or normalization, to inspect raw model output."""
    dictionary_df = dictionary.build_name_dictionary(
        read_table(spark, data_dir, "ownership_names")
    )
    return panel.resolved_rows(
        materialize(_validate_answers(spark, data_dir)), dictionary_df
    )


def mask_before_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the published panel's values for years before each company's establishment."""
    return panel.mask_before_establishment(read_table(spark, data_dir, "panel_release"))


MASK_BEFORE_ESTABLISHMENT_SQL = f"""
SELECT * REPLACE ({_null_if_sql("year < establishment_year", [*_PANEL_STRING_COLUMNS[1:-1], "jv"])}) FROM panel_release
"""


def placeholders_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the model's missing-value placeholders with null in the published panel."""
    return panel.placeholders_to_null(read_table(spark, data_dir, "panel_release"))


PLACEHOLDERS_TO_NULL_SQL = f"""
SELECT * REPLACE ({_null_if_sql("{cell} IN " + str(PLACEHOLDERS), _PANEL_STRING_COLUMNS[1:])}) FROM panel_release
"""


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize country names in the published panel."""
    return panel.standardize_countries(read_table(spark, data_dir, "panel_release"))


UNIFY_COUNTRIES_SQL = """
SELECT * REPLACE (if(parent_company_country = 'USA', 'United States', parent_company_country) AS parent_company_country,
                  if(guo_country = 'USA', 'United States', guo_country) AS guo_country)
FROM panel_release
"""


def round_trip_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published panel's 17 columns to CSV, and read them back with pandas-compatible null handling."""
    output_dir = new_scratch_path(spark, "csv")
    write_csv(
        with_published_headers(
            read_table(spark, data_dir, "panel_release").selectExpr(*PANEL_SCHEMA)
        ),
        output_dir,
    )
    return read_csv(spark, output_dir, PANEL_SCHEMA)


PANEL_THROUGH_CSV_SQL = f"""
SELECT * EXCLUDE (row_no, model) REPLACE ({_null_if_sql("{cell} IN " + str(CSV_NULL_TOKENS), _PANEL_STRING_COLUMNS)})
FROM panel_release
"""
