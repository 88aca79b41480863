"""Build and query the dictionary that maps each company or controller name to one ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, array_distinct, explode, expr

from ownerline.functions.cells import non_empty
from ownerline.operators.skew import splittable_join
from ownerline.schemas import OWNER_ID_COLUMNS

# Controller pairs take precedence over company pairs. Within an origin, prefer the latest first occurrence.
_PREFERRED_PAIR_SQL = "max(struct(origin = 'controller', since_row, bvd_id, origin))"


def extract_name_mentions(ownership_names: DataFrame) -> DataFrame:
    """Unpivot each row into company and controller name-ID pairs, dropping pairs with a missing name or ID."""
    pairs_expr = (
        "stack(2, companyname, bvd_id_number, 'company', orbis_controlling_name, controlling_bvd_id, 'controller') "
        "AS (name, bvd_id, origin)"
    )
    return ownership_names.selectExpr("row_no", pairs_expr).where(
        non_empty("name", "bvd_id")
    )


def aggregate_name_pairs(ownership_names: DataFrame) -> DataFrame:
    """Return the first row number and mention count per name, ID and origin. Supports streaming input."""
    pairs = extract_name_mentions(ownership_names).groupBy("name", "bvd_id", "origin")
    return pairs.agg(expr("min(row_no) AS since_row"), expr("count(*) AS mentions"))


def select_preferred_pairs(pairs: DataFrame) -> DataFrame:
    """Select the preferred pair for each name, with the total mention count across all of its pairs."""
    names = pairs.groupBy("name").agg(
        expr(f"{_PREFERRED_PAIR_SQL} AS winner"), expr("sum(mentions) AS mentions")
    )
    return names.selectExpr(
        "name", "winner.bvd_id", "winner.origin", "winner.since_row", "mentions"
    )


def build_name_dictionary(ownership_names: DataFrame) -> DataFrame:
    """Map each exact ``name`` to one ``bvd_id`` and the ``origin`` of that pair."""
    return select_preferred_pairs(aggregate_name_pairs(ownership_names)).select(
        "name", "bvd_id", "origin"
    )


def find_ambiguous_names(ownership_names: DataFrame) -> DataFrame:
    """Find names that map to multiple IDs, with the ID the dictionary selects and the most frequent ID."""
    id_stats = (
        aggregate_name_pairs(ownership_names)
        .groupBy("name", "bvd_id")
        .agg(
            expr(f"{_PREFERRED_PAIR_SQL} AS claim"),
            expr("sum(mentions) AS mentions"),
            expr("any(origin = 'company') AS is_company"),
        )
    )
    name_stats = id_stats.groupBy("name").agg(
        expr("int(count(*)) AS id_count"),
        expr("sort_array(collect_list(bvd_id)) AS ids"),
        expr("max_by(bvd_id, claim) AS chosen_id"),
        expr("min_by(bvd_id, struct(-mentions, bvd_id)) AS commonest_id"),
        expr("any(is_company) AND NOT max_by(is_company, claim) AS overridden"),
    )
    return name_stats.where("id_count > 1")


def with_ids_by_name(
    table: DataFrame, keys: list[str], names: Column, dictionary: DataFrame
) -> DataFrame:
    """Add ``ids``, a name-to-ID map of each row's ``names`` that are found in the dictionary.

    Only the keys and each row's distinct names are joined to the dictionary. The wide rows are shuffled at most
    once, on their unique ``keys``, so an owner shared by most companies does not skew that shuffle.
    """
    lookup_names = table.select(
        *keys, explode(array_distinct(array_compact(names))).alias("name")
    )
    matches = splittable_join(
        lookup_names, dictionary.selectExpr("name", "bvd_id AS found_id"), ["name"]
    )
    id_maps = matches.groupBy(*keys).agg(
        expr("map_from_entries(collect_list(struct(name, found_id))) AS ids")
    )
    return table.join(id_maps, keys, "left")


def backfill_owner_ids(release: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Backfill the panel's missing owner IDs from the dictionary, adding per-row ``filled`` and ``conflicts`` counts."""
    release_with_ids = with_ids_by_name(
        release, ["row_no"], array(*OWNER_ID_COLUMNS), dictionary
    )
    lookups = {
        column: (f"nullif({column}, '')", f"ids[{name}]")
        for name, column in OWNER_ID_COLUMNS.items()
    }
    filled = " + ".join(
        f"int({existing_id} IS NULL AND {lookup_id} IS NOT NULL)"
        for existing_id, lookup_id in lookups.values()
    )
    conflicts = " + ".join(
        f"int(({existing_id} <> {lookup_id}) IS TRUE)"
        for existing_id, lookup_id in lookups.values()
    )
    columns = [
        (
            f"coalesce({', '.join(lookups[name])}) AS {name}"
            if name in lookups
            else f"`{name}`"
        )
        for name in release.columns
    ]
    return release_with_ids.selectExpr(
        *columns, f"{filled} AS filled", f"{conflicts} AS conflicts"
    )
