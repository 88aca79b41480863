"""Logistic regression that returns the fitted model as a column expression."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

# Summation order across partitions is nondeterministic. Rounding keeps the floating-point noise out of the scores.
_COEFFICIENT_DIGITS = 5


def fit_logistic_regression(
    train_df: DataFrame, features_col: str, label_col: str, reg_param: float = 0.01
) -> Column:
    """Fit a model on the array column ``features_col`` and return an expression for P(``label_col`` = 1).

    If the training data does not contain both classes, skip fitting and return the smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    examples = train_df.select(
        array_to_vector(col(features_col)).alias("features"),
        col(label_col).alias("label"),
    )
    # With few features, iteratively reweighted least squares needs far fewer passes than a gradient-based solver.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, maxIter=8, tol=1e-3
    ).fit(examples)
    intercept, *weights = (
        f"{value:.{_COEFFICIENT_DIGITS}f}D"
        for value in (model.intercept, *model.coefficients)
    )
    terms = [
        intercept,
        *(
            f"{features_col}[{index}] * {weight}"
            for index, weight in enumerate(weights)
        ),
    ]
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def feature_array(expressions: list[str]) -> Column:
    """Combine SQL expressions into an array of doubles, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({expr}), 0)' for expr in expressions)})"
    )
