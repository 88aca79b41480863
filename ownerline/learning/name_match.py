"""Train a classifier on manually labeled pairs to predict whether two names refer to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from ownerline.functions.names import (
    NAME_STOP_WORDS,
    character_ngrams,
    normalize_nfc,
    jaccard,
    tokenize_name,
)
from ownerline.learning.logistic import feature_array, fit_logistic_regression
from ownerline.operators.frames import with_columns_evaluated_once
from ownerline.sources.scratch import materialize

HOLDOUT_MODULUS = 5

# Additional legal forms that are often omitted from stated names.
FOREIGN_LEGAL_FORMS = ("ag", "bv", "gmbh", "kk", "llc", "nv", "plc", "pte", "sa", "sas")
_NAME_VARIANTS = ("whole", "core", "first")


def _build_features(reviews: DataFrame) -> DataFrame:
    """Build similarity features from the full names, the names without legal forms, and their first words."""
    legal_forms = (*NAME_STOP_WORDS, *FOREIGN_LEGAL_FORMS)
    sides = ("stated", "registry")
    tokenized_df = with_columns_evaluated_once(
        reviews,
        **{
            f"{side}_words": tokenize_name(
                normalize_nfc(expr(f"coalesce({side}_name, '')"))
            )
            for side in sides
        },
    )
    name_variants = {
        side: expr(
            f"""named_struct('whole', array_join({side}_words, ''),
                             'core', array_join(filter({side}_words, word -> word NOT IN {legal_forms}), ''),
                             'first', coalesce(get({side}_words, 0), ''),
                             'words', array_except({side}_words, array{legal_forms}))"""
        )
        for side in sides
    }
    similarity_df = with_columns_evaluated_once(
        with_columns_evaluated_once(tokenized_df, **name_variants),
        **{
            f"{variant}_edits": levenshtein(f"stated.{variant}", f"registry.{variant}")
            for variant in _NAME_VARIANTS
        },
        overlap=jaccard(
            character_ngrams(col("stated.core")), character_ngrams(col("registry.core"))
        ),
    )
    edit_distance = "least(whole_edits, core_edits)"
    features = [
        "stated.whole = '' OR registry.whole = ''",
        *[f"{edit_distance} <= {threshold}" for threshold in (0, 1, 2, 3)],
        f"log1p({edit_distance})",
        "whole_edits = 0",
        "first_edits = 0",
        "log1p(first_edits)",
        "overlap",
        "startswith(registry.core, stated.core)",
        "startswith(stated.core, registry.core)",
        "size(array_except(stated.words, registry.words)) > 0",
        "size(array_except(registry.words, stated.words)) > 0",
    ]
    return similarity_df.select(
        *reviews.columns, feature_array(features).alias("features")
    )


def learned_name_match(name_reviews: DataFrame) -> DataFrame:
    """Score every reviewed name pair. Every fifth review is held out from training to evaluate accuracy."""
    reviews = name_reviews.withColumn(
        "held_out", col("review_id") % HOLDOUT_MODULUS == 0
    )
    examples = materialize(
        _build_features(reviews).select(
            "review_id", "held_out", "same_company", "features"
        )
    )
    score = fit_logistic_regression(
        examples.where("NOT held_out AND same_company IN (0, 1)"),
        "features",
        "same_company",
    )
    return examples.withColumn("score", score).selectExpr(
        "* EXCEPT (features)", "int(score >= 0.5) AS predicted"
    )
