"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the standardised statistics with a
dot product. Each task accumulates partial normal equations, Spark sums them, and the driver solves one small system.
The sums are computed per fold, so every labelled row also gets an out-of-fold score. Isotonic regression on those
scores calibrates the ridge output to the probability that a document is high quality.

Training uses all labelled rows. The amount of data collected to the driver depends only on the number of features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col

from ownerline.llm.text_statistics import STATISTICS, compute_text_statistics
from ownerline.sources.scratch import MaterializedTable

QUALITY_THRESHOLD = 0.5

_FOLDS = 3
_ROWS_PER_TASK = 100_000
# Floor on the scale, so that standardisation does not amplify noise in near-constant statistics.
_MIN_FEATURE_SCALE = 0.02
# Ridge targets are 0 and 1. For calibration, scores use this many bins per unit and are clipped to this range.
_STEPS, _SCORE_RANGE = 200, (-1.0, 2.0)
# Partition sums are merged in nondeterministic order. Rounding keeps the floating-point noise out of the scores.
_SCORE_DIGITS = 6


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot product approximates exp(-|x - y|^2 / (2 * bandwidth^2)) for standardised x and y."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        feature_count: int,
        bandwidth: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), feature_count)) / (
            bandwidth * scale[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve mapping raw scores (``knots``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, given its ``compute_text_statistics`` output.

        Both are iterator UDFs, so Spark chains them in one Python worker instead of two.
        """

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                ridge_scores = self.features(_to_matrix(batch)) @ self.weights
                yield pa.array(
                    np.interp(ridge_scores, self.knots, self.chances).round(
                        _SCORE_DIGITS
                    )
                )

        return quality_score(statistics)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix Z'Z of the features for each fold, with Z'y appended as the last column."""
    shape = (_FOLDS, len(features.phases), len(features.phases) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(_to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), np.prod(shape)
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``(score, count, positives)`` bins by pooling adjacent violators, and return scores and probabilities."""
    pools = []
    for score, count, positives in sorted(bins):
        num_bins = 1
        while pools and pools[-1][2] * count >= positives * pools[-1][1]:
            num_bins, count, positives = np.add(
                pools.pop(), (num_bins, count, positives)
            )
        pools.append((num_bins, count, positives))
    num_bins, count, positives = np.array(pools).T
    return np.array(sorted(score for score, _, _ in bins)), np.repeat(
        positives / count, num_bins.astype(int)
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
):
    @arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            features(_to_matrix(statistics)) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array((scores.clip(*_SCORE_RANGE) * _STEPS).round() / _STEPS)

    scored = examples.select(
        out_of_fold_score("statistics", "fold").alias("score"), "label"
    )
    return fit_isotonic_curve(
        scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text ``statistics`` for each input row. Scores depend only on these statistics."""
    return docs.select("doc_id", compute_text_statistics().alias("statistics"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 8.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``document_statistics``, joined on ``doc_id``.

    Null IDs and labels other than 0 and 1 are ignored. Multiple labels for a document are averaged and count once.
    With no labelled documents every score is 0.5, and with only one class every score equals that label.
    The model has no intercept, so out-of-distribution texts tend to score low.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    labelled = statistics.join(mean_labels, "doc_id").selectExpr(
        "statistics", "label", f"pmod(xxhash64(statistics), {_FOLDS}) AS fold"
    )
    moment_exprs = {
        f"{moment}_{index}": f"round({moment}(statistics[{index}]), {_SCORE_DIGITS})"
        for moment in ("avg", "stddev_pop")
        for index in range(len(STATISTICS))
    }
    training_table = MaterializedTable(labelled, **moment_exprs)
    mean, stddev = np.array(
        [training_table.measured[name] or 0.0 for name in moment_exprs]
    ).reshape(2, -1)
    features = FourierFeatures.drawn(
        mean, np.maximum(stddev, _MIN_FEATURE_SCALE), feature_count, bandwidth, seed
    )
    if not training_table.rows:
        return QualityModel(
            features,
            np.zeros(feature_count),
            np.zeros(1),
            np.array([QUALITY_THRESHOLD]),
        )

    examples = training_table.frame.coalesce(-(-training_table.rows // _ROWS_PER_TASK))
    fold_sums = _normal_equations(examples, features)
    total = fold_sums.sum(axis=0)
    curve = _fit_calibration(
        examples,
        features,
        np.array([_solve_ridge(total - fold, penalty) for fold in fold_sums]),
    )
    return QualityModel(features, _solve_ridge(total, penalty), *curve)


def quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each row of ``document_statistics``.

    Null texts are scored as empty, and long texts are not truncated. Identical texts get identical scores. Null IDs and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    scored = statistics.select("doc_id", model.score("statistics").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``quality_scores`` predicts as high quality, with all columns unchanged and no shuffle."""
    return docs.where(model.score(compute_text_statistics()) >= QUALITY_THRESHOLD)
