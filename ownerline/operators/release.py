"""Compare and update the published panel with newer company files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from ownerline.functions.cells import collect_sorted_distinct
from ownerline.operators.panel_files import with_panel_key
from ownerline.operators.skew import splittable_join
from ownerline.schemas import PANEL_SCHEMA, PANEL_KEY, PANEL_RELEASE_SCHEMA


def to_release_rows(df: DataFrame, order_column: str) -> DataFrame:
    """Convert rows to the ``panel_release`` schema. ``row_no`` has gaps and follows ``order_column`` within a panel."""
    ordered = df.orderBy(*PANEL_KEY, order_column)
    return ordered.withColumn("row_no", monotonically_increasing_id()).selectExpr(
        *PANEL_RELEASE_SCHEMA
    )


def files_to_release_rows(file_rows: DataFrame) -> DataFrame:
    """Convert consolidated rows to the ``panel_release`` schema, excluding copies and other misnamed files."""
    return to_release_rows(with_panel_key(file_rows.drop("bvd_id")), "row_pos")


def upsert_companies(release: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into the release, replacing all rows for each incoming company and model.

    ``origin`` and ``source_row`` record row lineage. The result can be passed as ``release`` to the next upsert.
    """
    if "origin" not in release.columns:
        release = release.selectExpr(
            "model", "'release' AS origin", "row_no AS source_row", *PANEL_SCHEMA
        )
    unchanged = splittable_join(
        release, incoming.select(*PANEL_KEY).distinct(), PANEL_KEY, "left_anti"
    )
    return unchanged.unionByName(
        incoming.selectExpr(
            "model", "'file' AS origin", "bigint(row_pos) AS source_row", *PANEL_SCHEMA
        )
    )


def release_diff(release: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the years whose parents or ultimate owners differ, for company-model keys present in both inputs."""
    columns = [*PANEL_KEY, "year", "parent_company_name_orbis", "guo"]
    combined = release.selectExpr(*columns, "'old' AS side").unionByName(
        incoming.selectExpr(*columns, "'new' AS side")
    )
    owners_struct = struct(
        collect_sorted_distinct("parent_company_name_orbis").alias("parents"),
        collect_sorted_distinct("guo").alias("guos"),
    )
    owners_by_side = combined.groupBy(*PANEL_KEY, "year", "side").agg(
        owners_struct.alias("owners")
    )
    # Each panel key now has at most two rows per year, so one shuffle serves both the aggregation and the window.
    company_years = (
        owners_by_side.repartition(*PANEL_KEY)
        .groupBy(*PANEL_KEY, "year")
        .agg(
            *[
                expr(f"first(if(side = '{side}', owners, NULL), true) AS {side}")
                for side in ("old", "new")
            ]
        )
    )
    in_both_inputs = "count(old) OVER (PARTITION BY bvd_id, model) > 0 AND count(new) OVER (PARTITION BY bvd_id, model) > 0"
    changes = company_years.withColumn("is_shared", expr(in_both_inputs)).where(
        "is_shared AND year IS NOT NULL AND NOT old <=> new"
    )
    return changes.selectExpr(
        *PANEL_KEY,
        "year",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *[
            f"{side}.{name} AS {side}_{name}"
            for name in ("parents", "guos")
            for side in ("old", "new")
        ],
    )
