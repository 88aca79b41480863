"""Prefix filtering: find candidates for weighted set containment without comparing all pairs.

A text that contains a fraction ``t`` of a set's weight is missing at most ``1 - t`` of it, so it is missing no more
than that weight from any subset. The subset checked, the *prefix*, consists of the tokens with the lowest document
frequency. It covers twice the allowed missing weight, so a text must match several of its tokens rather than just one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, expr, lit

from ownerline.operators.skew import many_to_many_join, splittable_join
from ownerline.sources.scratch import materialize

# Prevents rounding error from rejecting a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def _prefixes(
    doc_tokens: DataFrame, set_tokens: DataFrame, min_containment: float
) -> DataFrame:
    """Return the rarest tokens of each set, with the minimum weight a candidate must match as ``needed``."""
    with_counts = splittable_join(
        set_tokens,
        doc_tokens.groupBy("token").agg(count("*").alias("holders")),
        ["token"],
        "left",
    )
    set_window = Window.partitionBy("set_no")
    preceding_window = set_window.orderBy(
        asc_nulls_first("holders"), "token"
    ).rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_counts.withColumns(
        {
            "may_lack": (1 - min_containment) * F.sum("weight").over(set_window)
            + _ROUNDING_TOLERANCE,
            "rarer_weight": coalesce(F.sum("weight").over(preceding_window), lit(0)),
        }
    )
    min_overlap = F.sum("weight").over(set_window) - col("may_lack")
    return ranked.where("rarer_weight < 2 * may_lack").select(
        "set_no", "token", "weight", min_overlap.alias("needed")
    )


def find_containment_candidates(
    doc_tokens: DataFrame, set_tokens: DataFrame, min_containment: float
) -> DataFrame:
    """Return ``holder, set_no`` pairs where the holder may contain at least ``min_containment`` of the set's weight.

    ``doc_tokens`` has distinct rows of ``holder`` and ``token`` and is read several times. ``set_tokens`` has a row of
    ``set_no``, ``token`` and a positive ``weight`` for each token of a set. The result may include false positives
    but has no false negatives.
    """
    matches = many_to_many_join(
        doc_tokens,
        materialize(_prefixes(doc_tokens, set_tokens, min_containment)),
        ["token"],
    )
    pairs = matches.groupBy("holder", "set_no").agg(
        expr("sum(weight) >= min(needed) AS has_enough")
    )
    return pairs.where("has_enough").drop("has_enough")
