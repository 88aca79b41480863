"""Queries that consolidate company files and update or export the published panel."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import release
from ownerline.operators.frames import with_published_headers
from ownerline.operators.panel_files import (
    audit_files,
    get_company_rows,
    parse_files,
    split_files,
)
from ownerline.plans import release as release_jobs
from ownerline.queries.inputs import registry
from ownerline.queries.names import NAME_DICTIONARY_SQL
from ownerline.schemas import OWNER_ID_COLUMNS, PANEL_SCHEMA
from ownerline.sources.company_files import read_company_files, write_company_files
from ownerline.sources.scratch import new_scratch_path
from ownerline.sources.stata import read_stata, write_stata
from ownerline.sources.tables import read_for_parsing, read_table

_BLANKS_AS_NULL_SQL = ", ".join(
    f"nullif({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in PANEL_SCHEMA.items()
)


def _read_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "panel_files")


def consolidate_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-company CSV panels regardless of column order, and publish them as CSV and ``.dta``."""
    return release_jobs.consolidate_panels(
        _read_panel_files(spark, data_dir), new_scratch_path(spark, "release")
    ).rows


def audit_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each company CSV for malformed content and header drift."""
    return audit_files(split_files(_read_panel_files(spark, data_dir)))


def upsert_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the company files into the published panel, replacing all rows for each incoming company."""
    published_df = read_table(spark, data_dir, "panel_release")
    return release_jobs.update_release(
        published_df,
        _read_panel_files(spark, data_dir),
        new_scratch_path(spark, "release"),
    )


def extend_registry_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's parents per year from the registry, falling back to model output."""
    published_df = read_table(spark, data_dir, "panel_release")
    output_dir = new_scratch_path(spark, "release")
    return release_jobs.extend_registry(
        registry(spark, data_dir),
        published_df,
        _read_panel_files(spark, data_dir),
        output_dir,
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-years whose owners differ between the published panel and the company files."""
    incoming_df = get_company_rows(parse_files(_read_panel_files(spark, data_dir)))
    return release.release_diff(
        read_table(spark, data_dir, "panel_release"), incoming_df
    )


def backfill_owner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published panel's missing owner IDs from the name dictionary, and count conflicting IDs."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("panel_release", "ownership_names")
    )
    backfilled_df = release_jobs.backfill_release(
        *tables, new_scratch_path(spark, "release")
    )
    return backfilled_df.select(
        "row_no",
        "model",
        "bvd_id",
        "year",
        *OWNER_ID_COLUMNS.values(),
        "filled",
        "conflicts",
    )


BACKFILL_OWNER_IDS_SQL = f"""
WITH dictionary AS ({NAME_DICTIONARY_SQL}), ids AS (
    SELECT r.row_no, r.model, r.bvd_id, r.year, [p.bvd_id, g.bvd_id, f.bvd_id] AS found,
           [nullif(parent_bvd_id, ''), nullif(guo_bvd_id, ''), nullif(guo_fav_india_bvd_id, '')] AS kept
    FROM panel_release r LEFT JOIN dictionary p ON p.name = parent_company_name_orbis
    LEFT JOIN dictionary g ON g.name = guo LEFT JOIN dictionary f ON f.name = guo_fav_india
)
SELECT row_no, model, bvd_id, year, coalesce(kept[1], found[1]) AS parent_bvd_id,
       coalesce(kept[2], found[2]) AS guo_bvd_id, coalesce(kept[3], found[3]) AS guo_fav_india_bvd_id,
       len([i FOR i IN [1, 2, 3] IF kept[i] IS NULL AND found[i] IS NOT NULL])::INT AS filled,
       len([i FOR i IN [1, 2, 3] IF kept[i] <> found[i]])::INT AS conflicts
FROM ids
"""


def export_company_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published panel as one replaceable CSV per company and model, and read the files back."""
    output_dir = new_scratch_path(spark, "company-files")
    write_company_files(
        read_for_parsing(spark, data_dir, "panel_release"), output_dir, order=["row_no"]
    )
    return read_company_files(spark, output_dir)


EXPORT_COMPANY_FILES_SQL = f"""
SELECT model, (row_number() OVER (PARTITION BY model, r.bvd_id ORDER BY row_no) - 1)::INT AS row_pos,
       {_BLANKS_AS_NULL_SQL}
FROM panel_release r
"""


def export_stata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel as Stata ``.dta`` files, and read the files back."""
    schema = {"model": "string", **PANEL_SCHEMA}
    output_dir = new_scratch_path(spark, "stata")
    write_stata(
        with_published_headers(
            read_for_parsing(spark, data_dir, "panel_release").selectExpr(*schema)
        ),
        output_dir,
    )
    return read_stata(spark, output_dir, schema)


EXPORT_STATA_SQL = (
    f"SELECT nullif(model, '') AS model, {_BLANKS_AS_NULL_SQL} FROM panel_release"
)
