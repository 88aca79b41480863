"""Predict a parent company's country from its name with naive Bayes.

The model is a table of weights that is joined to the names, so it scales to any number of words and countries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from ownerline.functions.cells import non_empty
from ownerline.functions.names import tokenize_name
from ownerline.operators.frames import with_columns_evaluated_once
from ownerline.operators.skew import of_unknown_size, splittable_join
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

HOLDOUT_MODULUS = 5
# Interpolation weight given to a feature's overall frequency when estimating P(feature | country).
_SMOOTHING = 0.1
# Summation order across partitions is nondeterministic. Rounding stops floating-point noise from breaking ties.
_ROUNDING_DIGITS = 9
# Each task keeps a running sum for every (name, country) pair it scores.
_PAIRS_PER_TASK = 250_000


def stated_countries(panel: DataFrame) -> DataFrame:
    """Return each parent name with its most frequent country and a holdout flag."""
    parents = panel.where(non_empty("parent_company_name_orbis")).selectExpr(
        "row_no",
        "parent_company_name_orbis AS name",
        "nullif(parent_company_country, '') AS country",
    )
    counts = parents.groupBy("name", "country").agg(
        expr("count(country) AS votes"), expr("min(row_no) AS row_no")
    )
    return counts.groupBy("name").agg(
        expr("min_by(country, struct(-votes, country)) AS stated_country"),
        expr(f"min(row_no) % {HOLDOUT_MODULUS} = 0 AS held_out"),
    )


def _with_name_features(names: DataFrame) -> DataFrame:
    """Add the ``clues`` feature array: the last word (legal form), the first word's suffix, and all later words."""
    features = """array_distinct(concat(
        array(concat('last:', coalesce(try_element_at(words, -1), '')),
              concat('ending:', right(coalesce(get(words, 0), ''), 3))),
        slice(words, 2, size(words))))"""
    return with_columns_evaluated_once(
        names, words=tokenize_name(col("name"))
    ).selectExpr(*names.columns, f"{features} AS clues")


def _fit_feature_weights(
    train_df: DataFrame, countries: MaterializedTable
) -> DataFrame:
    """Compute the country ``prior`` and log-likelihood ``weight`` for each observed (feature, country) pair.

    With this smoothing, a feature has the same weight for every country it never occurs with, so those pairs are omitted.
    """
    cooccurrences = (
        train_df.selectExpr("country", "explode(clues) AS clue")
        .groupBy("clue", "country")
        .count()
    )
    pair_counts = of_unknown_size(materialize(cooccurrences))
    frequencies = pair_counts.groupBy("clue").agg(
        expr(f"sum(count) / {countries.measured['clues']} AS frequency")
    )
    return splittable_join(
        splittable_join(pair_counts, frequencies, ["clue"]),
        countries.frame,
        ["country"],
    ).selectExpr(
        "clue",
        "country",
        f"names / {countries.measured['names']} AS prior",
        f"log1p({1 / _SMOOTHING - 1}D * count / clues / frequency) AS weight",
    )


def _join_feature_weights(
    features: DataFrame, weights: DataFrame, num_pairs: int
) -> DataFrame:
    """Join name features to their weights, repartitioning by name into enough partitions for ``num_pairs``.

    A common feature has a weight for most countries, so the join fans out beyond what Spark sizes its tasks for. Each
    feature's weights are therefore shuffled as one array and only exploded in the task that scores the name.
    """
    weight_arrays = weights.groupBy("clue").agg(
        expr("collect_list(struct(country, prior, weight)) AS weights")
    )
    num_partitions = max(
        get_task_count(features.sparkSession), num_pairs // _PAIRS_PER_TASK + 1
    )
    joined_df = splittable_join(
        of_unknown_size(features), weight_arrays, ["clue"]
    ).repartition(num_partitions, "name")
    return joined_df.selectExpr(*features.columns, "inline(weights)")


def impute_owner_country(panel: DataFrame) -> DataFrame:
    """Return each parent name with its stated country and the country predicted from the name alone."""
    names_table = MaterializedTable(_with_name_features(stated_countries(panel)))
    names = names_table.frame
    train_df = names.where(
        "NOT held_out AND stated_country IS NOT NULL"
    ).withColumnRenamed("stated_country", "country")
    countries = MaterializedTable(
        train_df.groupBy("country").agg(
            expr("count(*) AS names"), expr("sum(size(clues)) AS clues")
        ),
        names="sum(names)",
        clues="sum(clues)",
    )
    if not countries.rows:
        return names.selectExpr(
            "* EXCEPT (clues)", "string(NULL) AS predicted_country", "0D AS confidence"
        )

    # Add an empty feature with zero weight to every name so the most frequent country is always a candidate.
    top_country = countries.frame.orderBy(desc("names"), "country").limit(1)
    fallback = top_country.selectExpr(
        "''", "country", f"names / {countries.measured['names']}", "0D"
    )
    features = names.selectExpr(
        "* EXCEPT (clues)", "explode(array_append(clues, '')) AS clue"
    )
    key_cols = ["name", "stated_country", "held_out"]
    weighted_df = _join_feature_weights(
        features,
        _fit_feature_weights(train_df, countries).union(fallback),
        names_table.rows * countries.rows,
    )
    scores = weighted_df.groupBy(*key_cols, "country", "prior").agg(
        expr(f"round(-ln(prior) - sum(weight), {_ROUNDING_DIGITS}) AS cost")
    )
    ranked_df = scores.groupBy(*key_cols).agg(
        expr("sort_array(collect_list(struct(cost, country))) AS rivals"),
        expr("1 - sum(prior) AS other_prior"),
    )
    unscored_odds = "greatest(other_prior, 0) * exp(rivals[0].cost)"
    total_odds = f"aggregate(rivals, {unscored_odds}, (total, rival) -> total + exp(rivals[0].cost - rival.cost))"
    return ranked_df.selectExpr(
        *key_cols,
        "rivals[0].country AS predicted_country",
        f"round(1 / {total_odds}, {_ROUNDING_DIGITS}) AS confidence",
    )
