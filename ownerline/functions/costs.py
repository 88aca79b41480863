"""Cost calculation for model calls."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from ownerline.schemas import TOKEN_COUNT_COLUMNS
from ownerline.settings import PRICES, TokenRates


def cost_usd(prices: Mapping[str, TokenRates] = PRICES) -> Column:
    """Compute the USD cost from a row's ``model`` and three token counts; return null if the model has no price.

    Cached tokens are charged in addition to input tokens, and null counts are treated as 0. Prices are inlined in the
    expression to avoid a join.
    """
    cost_micro_usd = lit(None).cast("double")
    for model, rates in prices.items():
        cost_sql = " + ".join(
            f"coalesce({count_col}, 0) * double({rate})"
            for count_col, rate in zip(TOKEN_COUNT_COLUMNS, rates)
        )
        cost_micro_usd = when(col("model") == model, expr(cost_sql)).otherwise(
            cost_micro_usd
        )
    return cost_micro_usd / 1_000_000
