"""Queries that build the master table, validate its inputs and generate model prompts."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import context, master
from ownerline.operators.responses import extract_response_texts, filter_stage_files
from ownerline.plans.master import MASTER_CSV, publish_master, validate_inputs
from ownerline.queries.inputs import response_files
from ownerline.schemas import MASTER_SCHEMA
from ownerline.settings import CSV_NULL_TOKENS, RESEARCH_STAGE
from ownerline.sources.csv_files import read_csv
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.tables import read_table, table_path


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "firm_years"), read_table(
        spark, data_dir, "control_links"
    )


def clean_firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the registry columns used by the master table, converting empty strings to null."""
    return master.clean_firms(read_table(spark, data_dir, "firm_years"))


CLEAN_FIRM_YEARS_SQL = """
SELECT row_no AS firm_row_no, nullif(bvd_id_number, '') AS bvd_id, year, nullif(companyname, '') AS company_name,
       nullif(name_internat, '') AS company_international_name, nullif(type_of_entity, '') AS type_of_entity,
       nullif(listed_delisted_unlisted, '') AS category_public
FROM firm_years
"""


def clean_control_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean control links for the master table: drop unnamed controllers, rename columns and cast years to int."""
    return master.clean_controllers(read_table(spark, data_dir, "control_links"))


CLEAN_CONTROL_LINKS_SQL = """
SELECT row_no AS control_row_no, nullif(bvd_id_number, '') AS bvd_id, year_of_control AS year,
       nullif(controlling_bvd_id, '') AS parent_bvd_id, orbis_controlling_name AS parent_company_name_orbis,
       nullif(controlling_firm_name, '') AS parent_company_name,
       try_cast(trunc(start_year) AS INTEGER) AS parent_company_start_year_ownership,
       try_cast(trunc(end_year) AS INTEGER) AS parent_company_end_year_ownership
FROM control_links WHERE orbis_controlling_name <> ''
"""


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the firm registry to its control links and publish the company-year-controller master table."""
    return publish_master(
        *_read_raw_inputs(spark, data_dir), new_scratch_path(spark, "master")
    )


BUILD_MASTER_SQL = f"""
SELECT firm_row_no, control_row_no, f.* EXCLUDE (firm_row_no), c.* EXCLUDE (control_row_no, bvd_id, year)
FROM ({CLEAN_FIRM_YEARS_SQL}) f
LEFT JOIN ({CLEAN_CONTROL_LINKS_SQL}) c ON f.bvd_id IS NOT DISTINCT FROM c.bvd_id AND f.year IS NOT DISTINCT FROM c.year
"""


def reload_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master CSV and read it back as a downstream consumer would, parsing the standard null tokens."""
    output_dir = new_scratch_path(spark, "master")
    publish_master(*_read_raw_inputs(spark, data_dir), output_dir)
    return read_csv(spark, f"{output_dir}/{MASTER_CSV}", MASTER_SCHEMA)


RELOAD_MASTER_CSV_SQL = "SELECT {} FROM ({})".format(
    ", ".join(
        (
            f"CASE WHEN {name} NOT IN {CSV_NULL_TOKENS} THEN {name} END AS {name}"
            if data_type == "string"
            else name
        )
        for name, data_type in MASTER_SCHEMA.items()
    ),
    BUILD_MASTER_SQL,
)


def select_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows for companies listed in the refresh requests."""
    return master.build_master_for_companies(
        *_read_raw_inputs(spark, data_dir),
        read_table(spark, data_dir, "refresh_requests"),
    )


SELECT_COMPANIES_SQL = f"SELECT * FROM ({BUILD_MASTER_SQL}) WHERE bvd_id IN (SELECT bvd_id FROM refresh_requests)"


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registry and control rows that would be dropped, duplicated or mismatched in the master table."""
    # Use the Parquet files' own schema, since an explicit schema would mask missing columns.
    raw_tables = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("firm_years", "control_links")
    )
    return validate_inputs(*raw_tables, new_scratch_path(spark, "validation"))


VALIDATE_RAW_INPUTS_SQL = """
WITH firms AS (
    SELECT 'firm_years' AS table_name, row_no, coalesce(bvd_id_number, '') = '' AS missing_id,
           year IS NULL AS missing_year, year NOT BETWEEN 1995 AND 2015 AS year_out_of_range,
           coalesce(companyname, '') = '' AS missing_name,
           row_number() OVER (PARTITION BY nullif(bvd_id_number, ''), nullif(old_bvdidnumber, ''),
               nullif(companycode, ''), year, nullif(companyname, ''), nullif(name_internat, ''),
               nullif(type_of_entity, ''), nullif(size_category, ''), nullif(listed_delisted_unlisted, '')
               ORDER BY row_no) > 1 AS duplicate_row,
           bvd_id_number <> '' AND year IS NOT NULL
               AND row_number() OVER (PARTITION BY bvd_id_number, year ORDER BY row_no) > 1 AS repeated_key
    FROM firm_years
), links AS (
    SELECT 'control_links' AS table_name, row_no, coalesce(bvd_id_number, '') = '' AS missing_id,
           year_of_control IS NULL AS missing_year, year_of_control NOT BETWEEN 1995 AND 2015 AS year_out_of_range,
           coalesce(orbis_controlling_name, '') = '' AS missing_name,
           row_number() OVER (PARTITION BY nullif(bvd_id_number, ''), nullif(controlling_bvd_id, ''), year_of_control,
               nullif(orbis_controlling_name, ''), nullif(controlling_firm_name, ''), start_year, end_year
               ORDER BY row_no) > 1 AS duplicate_row,
           bvd_id_number <> '' AND year_of_control IS NOT NULL AND NOT EXISTS (
               FROM firm_years f WHERE f.bvd_id_number = c.bvd_id_number AND f.year = c.year_of_control
           ) AS no_firm_year,
           start_year > end_year AND NOT isnan(start_year) AND NOT isnan(end_year) AS reversed_period,
           bvd_id_number <> '' AND bvd_id_number = controlling_bvd_id AS self_control
    FROM control_links c
)
SELECT table_name, row_no, rule
FROM (UNPIVOT (FROM firms UNION ALL BY NAME FROM links)
      ON COLUMNS(* EXCLUDE (table_name, row_no)) INTO NAME rule VALUE broken)
WHERE broken
"""


def company_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the master columns used as prompt context and add a formatted ownership period."""
    return context.build_company_context(
        master.build_master(*_read_raw_inputs(spark, data_dir))
    )


COMPANY_CONTEXT_SQL = f"""
SELECT * EXCLUDE (type_of_entity, category_public, parent_bvd_id, parent_company_name, label),
       CASE WHEN label = '0 - 0' THEN '' ELSE label END AS parent_company_ownership_years
FROM (SELECT *, coalesce(parent_company_start_year_ownership, 0) || ' - '
                || coalesce(parent_company_end_year_ownership, 0) AS label FROM ({BUILD_MASTER_SQL}))
WHERE bvd_id IS NOT NULL
"""


def context_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each company's context rows as one column-oriented JSON document."""
    return context.build_context_documents(company_context(spark, data_dir))


def first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name and international name from its earliest registry row."""
    return master.first_names(read_table(spark, data_dir, "firm_years"))


FIRST_NAMES_SQL = """
SELECT bvd_id_number AS bvd_id, nullif(companyname, '') AS company_name,
       nullif(name_internat, '') AS company_international_name
FROM firm_years WHERE bvd_id_number <> ''
QUALIFY row_number() OVER (PARTITION BY bvd_id_number ORDER BY year NULLS LAST, row_no) = 1
"""


def research_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's earliest registry names and its research prompt."""
    return context.build_research_prompts(first_names(spark, data_dir))


def structuring_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a structuring prompt from each stored research text and the company's context rows."""
    research_texts = extract_response_texts(
        filter_stage_files(response_files(spark, data_dir), RESEARCH_STAGE)
    )
    return context.build_structuring_prompts(
        research_texts, master.build_master(*_read_raw_inputs(spark, data_dir))
    )
