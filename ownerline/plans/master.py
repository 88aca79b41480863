"""Validate the raw registry tables, publish the master table, and import edited copies of it."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators.frames import with_published_headers
from ownerline.operators.master import build_master, sort_for_publication
from ownerline.operators.validation import flag_control_links, flag_firm_years
from ownerline.schemas import MASTER_SCHEMA
from ownerline.session import run_concurrently
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.csv_files import read_csv, write_csv
from ownerline.sources.ledger import publish_table

MASTER_CSV = "master.csv"


def publish_master(
    firm_years: DataFrame,
    control_links: DataFrame,
    output_dir: str,
    match_nulls: bool = True,
    gzipped: bool = False,
) -> DataFrame:
    """Write the ``master`` table and export it as ``master.csv``, sorted by company and year.

    A rerun overwrites both. Returns the table, which retains the two row number columns.
    """
    # Sorting samples its input first, so sort the written table to avoid computing the join twice.
    master = publish_table(
        build_master(firm_years, control_links, match_nulls), f"{output_dir}/master"
    )
    export_df = with_published_headers(
        sort_for_publication(master).selectExpr(*MASTER_SCHEMA)
    )
    write_csv(export_df, f"{output_dir}/{MASTER_CSV}", gzipped=gzipped)
    return master


def import_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a possibly hand-edited master, adding each row's source ``file_name`` and ``row_pos``.

    The path can be a CSV file, a folder of CSV files or an export. Files may differ in line endings, quoting and
    column order. The company ID column is required; other missing columns are filled with nulls.
    """
    return read_csv(spark, path, MASTER_SCHEMA, with_order=True, required=["bvd_id"])


def validate_inputs(
    firm_years: DataFrame,
    control_links: DataFrame,
    output_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write each table's flagged rows in full to ``flagged_<table>``, and return one row per rule violation."""

    def publish_violations(table_name: str, flagged: DataFrame) -> DataFrame:
        published = publish_table(flagged, f"{output_dir}/flagged_{table_name}")
        return published.selectExpr(
            f"'{table_name}' AS table_name", "row_no", "explode(rules) AS rule"
        )

    flagged_firms = flag_firm_years(firm_years, study)
    flagged_links = flag_control_links(control_links, firm_years, study)
    firm_violations, link_violations = run_concurrently(
        flagged_firms.sparkSession,
        lambda: publish_violations("firm_years", flagged_firms),
        lambda: publish_violations("control_links", flagged_links),
    )
    return firm_violations.unionByName(link_violations)
