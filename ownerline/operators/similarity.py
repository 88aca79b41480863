"""Find registry companies with near-duplicate names using an exact set-similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from ownerline.functions.cells import non_empty
from ownerline.functions.names import character_ngrams, normal_name
from ownerline.operators.frames import with_columns_evaluated_once
from ownerline.operators.skew import (
    TILE_ROWS,
    find_skewed_keys,
    of_unknown_size,
    splittable_join,
    tiled_join,
)
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

# The number of trigram pairs is quadratic in name length, so longer names are matched on single trigrams.
_LONG_NAME_GRAMS = 100
# A block that is still oversized after this many extra trigrams holds truly similar names and is left to the tiled join.
_MAX_KEY_EXTENSIONS = 2


def _sort_trigrams_by_frequency(forms: DataFrame) -> DataFrame:
    """Return each normalized name (``form``) with its trigrams (``grams``), sorted by ascending frequency."""
    grams = forms.select("form", explode(character_ngrams(col("form"))).alias("gram"))
    return (
        splittable_join(grams, grams.groupBy("gram").count(), ["gram"])
        .groupBy("form")
        .agg(expr("sort_array(collect_list(struct(count, gram))).gram AS grams"))
    )


def _extend_keys(keys: DataFrame, threshold: float) -> DataFrame:
    """Extend each blocking key with every trigram that could be the next one shared with a similar name.

    Similar names share at least ``threshold`` of each name's trigrams, which bounds how many can be skipped (prefix
    filtering). ``used`` is the number of trigrams in the key, and ``at`` is the index of its last one in ``grams``.
    """
    max_index = f"int(least(size - ceil(size * {threshold}) + used, size - 1))"
    extensions = keys.where(f"at < {max_index}").selectExpr(
        "*", f"explode(sequence(at + 1, {max_index})) AS next"
    )
    return extensions.selectExpr(
        "form",
        "grams",
        "size",
        "xxhash64(signature, grams[next]) AS signature",
        "used + 1 AS used",
        "next AS at",
    )


def _too_short_to_extend_sql(threshold: float) -> str:
    return f"size * {threshold} <= used"


def _build_signatures(
    sorted_grams: DataFrame, threshold: float, crowd: int
) -> tuple[DataFrame, MaterializedTable]:
    """Build blocking keys such that any two similar names share one. Return all keys and the skewed ones.

    A key is a hash of the first two trigrams that the names share. Rare trigrams sort first, so frequent words such
    as "industries" seldom end up in a key. Keys shared by more than ``crowd`` names are extended with more trigrams.
    """
    empty_keys = sorted_grams.selectExpr(
        "*", "size(grams) AS size", "0L AS signature", "0 AS used", "-1 AS at"
    )
    single_keys = _extend_keys(empty_keys, threshold)
    pair_keys = _extend_keys(
        single_keys.where(f"size <= {_LONG_NAME_GRAMS}"), threshold
    )
    required_single_keys = single_keys.where(
        f"size >= {_LONG_NAME_GRAMS} * {threshold} OR {_too_short_to_extend_sql(threshold)}"
    )
    keys = materialize(pair_keys.unionByName(required_single_keys).drop("grams"))
    skewed_keys = find_skewed_keys(keys, keys, ["signature"], crowd)
    for _ in range(_MAX_KEY_EXTENSIONS):
        if not skewed_keys.rows:
            break
        with_counts = splittable_join(keys, skewed_keys.frame, ["signature"], "left")
        retained_keys = with_counts.where(
            f"left_rows IS NULL OR {_too_short_to_extend_sql(threshold)}"
        ).select(*keys.columns)
        extended_keys = _extend_keys(
            splittable_join(
                with_counts.where("left_rows IS NOT NULL"), sorted_grams, ["form"]
            ),
            threshold,
        )
        keys = materialize(retained_keys.unionByName(extended_keys.drop("grams")))
        skewed_keys = find_skewed_keys(keys, keys, ["signature"], crowd)
    return keys, skewed_keys


def find_similar_forms(
    forms: DataFrame, threshold: float, crowd: int = TILE_ROWS
) -> DataFrame:
    """Return the string pairs (``form`` < ``other``) whose trigram Jaccard similarity is at least ``threshold``."""
    # Hide the size estimate: a trigram takes a byte or two on disk but dozens of times more in memory.
    sorted_grams = of_unknown_size(
        materialize(_sort_trigrams_by_frequency(of_unknown_size(forms)))
    )
    keys, skewed_keys = _build_signatures(sorted_grams, threshold, crowd)
    # `room` is an upper bound on the trigram overlap, assuming the key's trigrams are the first ones shared.
    keys = keys.selectExpr("form", "size", "signature", "size - at + used - 1 AS room")
    other_keys = keys.toDF("other", "other_size", "signature", "other_room")
    candidates = tiled_join(keys, other_keys, ["signature"], crowd, skewed_keys).where(
        f"form < other AND least(room, other_room) >= (size + other_size) * {threshold / (1 + threshold)}D - 1e-9"
    )
    pairs = splittable_join(
        candidates.select("form", "other", "other_size").distinct(),
        sorted_grams,
        ["form"],
    )
    with_overlap = with_columns_evaluated_once(
        pairs, shared=expr("size(filter(grams, gram -> contains(other, gram)))")
    )
    scored = with_overlap.selectExpr(
        "form", "other", "shared / (size(grams) + other_size - shared) AS similarity"
    )
    return scored.where(col("similarity") >= threshold)


def find_similar_companies(
    firm_years: DataFrame, threshold: float = 0.7, crowd: int = TILE_ROWS
) -> DataFrame:
    """Return all company pairs whose latest normalized names have a trigram similarity of at least ``threshold``.

    Identical names are deduplicated before comparison and only expanded to company pairs in the final join. ``crowd``
    is the maximum number of names per blocking key before the block is split; it does not affect the result.
    """
    latest_names = (
        firm_years.where(non_empty("bvd_id_number", "companyname"))
        .groupBy("bvd_id_number")
        .agg(expr("max_by(companyname, row_no) AS name"))
    )
    companies = with_columns_evaluated_once(
        latest_names, form=normal_name(col("name"))
    ).where("length(form) >= 3")
    companies = of_unknown_size(
        materialize(companies.selectExpr("bvd_id_number AS id", "form"))
    )
    other_companies = companies.toDF("other_id", "other")

    forms = (
        companies.select("form")
        .distinct()
        .repartition(get_task_count(companies.sparkSession))
    )
    fuzzy_matches = splittable_join(
        companies, find_similar_forms(forms, threshold, crowd), ["form"]
    )
    exact_matches = companies.selectExpr(
        "*", "form AS other", "double(1) AS similarity"
    )
    pairs = tiled_join(
        materialize(fuzzy_matches.unionByName(exact_matches)),
        other_companies,
        ["other"],
    )
    return pairs.where("form <> other OR id < other_id").selectExpr(
        "least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b", "similarity"
    )
