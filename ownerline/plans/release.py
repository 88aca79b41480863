"""Consolidate company panels and keep the published panel up to date.

A panel repeats its names and sources for every year and owner, so uncompressed it is many times the size of its
inputs. A release therefore uses gzipped CSV parts and stores each of those strings once per ``.dta`` file. ``plain``
writes the same rows in the format of ``consolidate_panels``: uncompressed CSV, and fixed-width strings where they fit.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ownerline.operators.dictionary import backfill_owner_ids, build_name_dictionary
from ownerline.operators.frames import with_published_headers
from ownerline.operators.panel_files import (
    to_file_rows,
    get_company_rows,
    malformed_files,
    parse_files,
    get_valid_rows,
)
from ownerline.operators.parents import combine_parents
from ownerline.operators.release import upsert_companies
from ownerline.operators.skew import splittable_join
from ownerline.plans.incremental import run_incremental
from ownerline.plans.master import publish_master
from ownerline.plans.registry import Registry
from ownerline.plans.responders import Responder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import OWNER_ID_COLUMNS, PANEL_SCHEMA, published_header
from ownerline.session import run_concurrently
from ownerline.settings import DEFAULT_MODEL, DEFAULT_STUDY, StudyConfig
from ownerline.sources.csv_files import write_csv_parts
from ownerline.sources.exports import new_export
from ownerline.sources.ledger import publish_table
from ownerline.sources.scratch import MaterializedTable, materialize
from ownerline.sources.stata import BYTES_PER_FILE, write_stata_parts

log = logging.getLogger(__name__)

DEFAULT_NAME = "ownership_panel"

# ID columns are excluded because Stata cannot use a long string as a merge key.
_LONG_STRING_COLUMNS = [
    published_header(name)
    for name, data_type in PANEL_SCHEMA.items()
    if data_type == "string" and not name.endswith("bvd_id")
]


class ConsolidationResult(NamedTuple):
    rows: DataFrame
    files_merged: int


def _parse_panel_files(panel_files: DataFrame) -> MaterializedTable:
    """Parse the files once, counting the valid (``sound``) and ``malformed`` files."""
    valid_count_expr = "count_if(status = 'ok' AND coalesce(row_pos, 0) = 0)"
    parsed = MaterializedTable(
        parse_files(panel_files),
        sound=valid_count_expr,
        malformed="count_if(status <> 'ok')",
    )
    log.info(
        "merging %(sound)d panel files and setting %(malformed)d aside", parsed.measured
    )
    return parsed


def _quarantine_malformed_files(parsed: DataFrame, output_dir: str) -> None:
    publish_table(malformed_files(parsed), f"{output_dir}/malformed_files")


def _publish(
    rows: DataFrame, parsed: DataFrame, output_dir: str, name: str, plain: bool
) -> None:
    """Write the CSV and Stata exports, committing them only once both are complete."""
    spark = rows.sparkSession
    export_df = with_published_headers(rows.selectExpr(*PANEL_SCHEMA))
    with new_export(spark, f"{output_dir}/{name}.csv") as csv, new_export(
        spark, f"{output_dir}/{name}.dta"
    ) as stata:
        run_concurrently(
            spark,
            lambda: write_csv_parts(export_df, csv, gzipped=not plain),
            lambda: write_stata_parts(
                export_df, stata, BYTES_PER_FILE, () if plain else _LONG_STRING_COLUMNS
            ),
            lambda: _quarantine_malformed_files(parsed, output_dir),
        )


def consolidate_panels(
    panel_files: DataFrame, output_dir: str, name: str = DEFAULT_NAME
) -> ConsolidationResult:
    """Publish the rows of all company files as ``<name>.csv`` and ``<name>.dta``, and quarantine malformed files."""
    parsed = _parse_panel_files(panel_files)
    rows = get_valid_rows(parsed.frame)
    _publish(rows, parsed.frame, output_dir, name, plain=True)
    return ConsolidationResult(rows, parsed.measured["sound"])


def _drop_superseded_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Drop existing rows of files that have new rows. The join is materialized so that outputs don't each rerun it."""
    file_names = (
        df.where("row_pos = 0").select("file_name") for df in (new_df, existing_df)
    )
    superseded = MaterializedTable(
        splittable_join(*file_names, ["file_name"], "left_semi")
    )
    return (
        materialize(
            splittable_join(existing_df, superseded.frame, ["file_name"], "left_anti")
        )
        if superseded.rows
        else existing_df
    )


def _release(
    workspace: Workspace, parsed: DataFrame, output_dir: str, name: str, plain: bool
) -> DataFrame:
    new_df = materialize(to_file_rows(workspace.panels.read()))
    existing_df = _drop_superseded_rows(get_valid_rows(parsed), new_df)
    existing_df, new_df = (
        df.selectExpr("file_name", "row_pos", f"{is_new} AS is_new", *PANEL_SCHEMA)
        for df, is_new in ((existing_df, False), (new_df, True))
    )
    rows = existing_df.unionByName(new_df)
    _publish(rows, parsed, output_dir, name, plain)
    return rows


def publish_release(
    workspace: Workspace, output_dir: str, name: str = DEFAULT_NAME, plain: bool = False
) -> DataFrame:
    """Consolidate a workspace's own panels (``is_new``) with the company files that they do not supersede."""
    return _release(
        workspace,
        _parse_panel_files(workspace.panel_files).frame,
        output_dir,
        name,
        plain,
    )


def build_release(
    workspace: Workspace,
    registry: Registry,
    responder: Responder,
    output_dir: str,
    name: str = DEFAULT_NAME,
    model: str = DEFAULT_MODEL,
    study: StudyConfig = DEFAULT_STUDY,
    plain: bool = False,
) -> DataFrame:
    """Run the full pipeline: publish the master, process all pending companies, and publish existing and new panels."""
    study.require_price(model)
    raw_tables = registry.firm_years, registry.control_links
    parsed, *_ = run_concurrently(
        workspace.spark,
        lambda: _parse_panel_files(workspace.panel_files),
        lambda: publish_master(
            *raw_tables, output_dir, registry.match_nulls, gzipped=not plain
        ),
        lambda: run_incremental(workspace, registry, responder, model, study=study),
    )
    return _release(workspace, parsed.frame, output_dir, name, plain)


def update_release(
    release: DataFrame, panel_files: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each company that has a valid file into the published panel, and write the ``release`` table.

    All of a company's rows are replaced in one atomic commit, so an interruption leaves no company partially updated.
    """
    parsed = _parse_panel_files(panel_files).frame
    updated, _ = run_concurrently(
        release.sparkSession,
        lambda: publish_table(
            upsert_companies(release, get_company_rows(parsed)), f"{output_dir}/release"
        ),
        lambda: _quarantine_malformed_files(parsed, output_dir),
    )
    return updated


def backfill_release(
    release: DataFrame, ownership_names: DataFrame, output_dir: str
) -> DataFrame:
    """Backfill missing owner IDs across the published panel, and write the ``backfilled_release`` table."""
    backfilled = backfill_owner_ids(release, build_name_dictionary(ownership_names))
    return publish_table(backfilled, f"{output_dir}/backfilled_release")


def extend_registry(
    registry: Registry,
    release: DataFrame,
    panel_files: DataFrame,
    output_dir: str,
    model: str = DEFAULT_MODEL,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write the ``extended_panel`` table: the registry's parents, with missing years filled from one model's rows.

    The model's rows come from the published panel after upserting the company files.
    """
    model_rows = upsert_companies(
        release, get_company_rows(_parse_panel_files(panel_files).frame)
    ).where(col("model") == model)
    dictionary = build_name_dictionary(registry.ownership_names)
    parents = combine_parents(
        registry.companies(), registry.control_links, model_rows, dictionary, study
    )
    return publish_table(parents, f"{output_dir}/extended_panel")
