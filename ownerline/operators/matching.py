"""Detection and fallback matching of owner names that are missing from the dictionary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ownerline.functions.cells import non_empty
from ownerline.functions.names import normal_name
from ownerline.operators.frames import with_columns_evaluated_once
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize


def _extract_owner_mentions(panel: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, parent_company_name_orbis, true, guo, false) AS (name, is_parent)"
    )
    return panel.selectExpr("bvd_id", "year", unpivot_expr).where(non_empty("name"))


def find_unresolved_names(panel: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the distinct parent and ultimate owner names that are not in the dictionary."""
    return (
        _extract_owner_mentions(panel)
        .select("name")
        .distinct()
        .join(dictionary, "name", "left_anti")
    )


def rank_unresolved_owners(panel: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank unresolved names by the number of companies they affect. Ties share a rank."""
    name_stats = (
        _extract_owner_mentions(panel)
        .groupBy("name")
        .agg(
            expr("count_if(is_parent) AS parent_rows"),
            expr("count_if(NOT is_parent) AS guo_rows"),
            expr("count(DISTINCT bvd_id) AS companies"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
        )
    )
    unresolved = materialize(name_stats.join(dictionary, "name", "left_anti"))
    # The unpartitioned window runs over a histogram of the counts, which has at most sqrt(2n) rows for n mentions.
    rank_window = Window.orderBy(desc("companies"))
    ranks = (
        unresolved.groupBy("companies")
        .count()
        .select(
            "companies",
            (F.sum("count").over(rank_window) - col("count") + 1).alias("name_rank"),
        )
    )
    return splittable_join(unresolved, ranks, ["companies"])


def resolve_normalized(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match names to the dictionary by normalized name, assigning an ID only if all matches agree on it."""
    normalized_dictionary = with_columns_evaluated_once(
        dictionary, normal_name=normal_name(col("name"))
    ).where(non_empty("normal_name"))
    id_lookup = normalized_dictionary.groupBy("normal_name").agg(
        expr("count(DISTINCT bvd_id) AS ids"), expr("min(bvd_id) AS only_id")
    )
    queries = with_columns_evaluated_once(names, normal_name=normal_name(col("name")))
    return splittable_join(queries, id_lookup, ["normal_name"], "left").selectExpr(
        "name",
        "normal_name",
        "int(coalesce(ids, 0)) AS candidates",
        "if(ids = 1, only_id, NULL) AS bvd_id",
    )


def resolve_by_year(panel: DataFrame, control_links: DataFrame) -> DataFrame:
    """Resolve each parent name and year to the most frequent ID for that name in the nearest registry year."""
    mentions = control_links.where(
        non_empty("orbis_controlling_name", "controlling_bvd_id")
    ).selectExpr(
        "orbis_controlling_name AS name",
        "year_of_control AS year",
        "controlling_bvd_id AS owner_id",
    )
    evidence = (
        mentions.groupBy("name", "year", "owner_id")
        .count()
        .groupBy("name", "year")
        .agg(
            expr(
                "struct(year AS evidence_year, min_by(owner_id, struct(-count, owner_id)) AS owner_id, "
                "max(count) AS evidence_rows, int(count(*)) - 1 AS rival_ids) AS evidence"
            )
        )
    )
    queries = (
        panel.selectExpr("parent_company_name_orbis AS name", "year")
        .where(non_empty("name"))
        .distinct()
    )
    # Both inputs are unique by name and year, so each window partition has at most two rows per year.
    timeline = (
        queries.unionByName(evidence, allowMissingColumns=True)
        .where("year IS NOT NULL")
        .selectExpr(
            "*",
            "max(evidence) OVER (PARTITION BY name ORDER BY year) AS earlier",
            "min(evidence) OVER (PARTITION BY name ORDER BY year DESC) AS later",
        )
    )
    later_is_nearer = (
        "bigint(later.evidence_year) - year < bigint(year) - earlier.evidence_year"
    )
    nearest_matches = timeline.where("evidence IS NULL").selectExpr(
        "name",
        "year",
        f"if(earlier IS NULL OR {later_is_nearer}, later, earlier) AS found",
    )
    return nearest_matches.select("name", "year", "found.*").fillna(
        0, ["evidence_rows", "rival_ids"]
    )
