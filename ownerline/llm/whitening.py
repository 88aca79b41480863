"""PCA whitening of embeddings: principal components scaled to have identity covariance.

Vectors are deduplicated first. Each distinct vector is weighted either by its row count or by one, which prevents
heavily duplicated vectors from biasing the axes. Tasks sum weighted products of centred blocks of vectors, so the
driver only collects one dimensions-by-dimensions matrix. Each distinct vector is then whitened once, and the result
is joined back to the input rows on a 128-bit hash.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    floor,
    forall,
    from_json,
    lit,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
    zip_with,
)

from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import MaterializedTable, materialize

_ENTRIES_PER_BLOCK = 1 << 19
_SUM_TYPES = {"decimal(38, 0)": pa.decimal128(38), "double": pa.float64()}


class Moments(NamedTuple):
    """The total ``weight``, weighted ``sums`` and population ``covariance`` of a set of vectors.

    Sums are exact for integer vectors.
    """

    weight: int
    sums: list[int] | list[float]
    covariance: np.ndarray


def _is_finite_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _vector_key(vector: Column) -> Column:
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def _upcast_vector(df: DataFrame, column: str) -> Column:
    """Cast vector elements to long or double. Adding zero normalizes -0.0 to 0.0."""
    if df.schema[column].dataType.elementType.typeName() in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        return df[column].cast("array<bigint>")
    return transform(df[column], lambda x: x.cast("double") + 0.0)


def quantise_embeddings(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Keep rows with all-finite vectors and quantise each element ``x`` to the long ``floor(scale * x)``.

    Vectors in the same grid cell become identical. Out-of-range values are clamped to the range of a long.
    """
    quantised = transform(column, lambda x: floor(x.cast("double") * scale))
    return embeddings.where(_is_finite_vector(col(column))).withColumn(
        column, quantised
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded slices of the batches, each paired with its ``vector`` column as a zero-padded matrix."""
    block_rows = max(_ENTRIES_PER_BLOCK // max(dimensions, 1), 1)
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        values = block["vector"].flatten().to_numpy()
        lengths = pc.list_value_length(block["vector"]).to_numpy()
        matrix = np.zeros((len(block), dimensions), values.dtype)
        matrix[np.arange(dimensions) < lengths[:, None]] = values
        yield block, matrix


def _sum_over_blocks(
    vectors: DataFrame, dimensions: int, block_fn: Callable, sum_type: str
) -> pa.ChunkedArray:
    """Sum ``block_fn(matrix, weights)`` element-wise over all blocks. Each task emits a single partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(matrix, block["weight"].to_numpy()).ravel()
            for block, matrix in _iter_blocks(batches, dimensions)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {
                    "cell": np.arange(len(total)),
                    "value": pa.array(total, _SUM_TYPES[sum_type]),
                }
            )

    partial_sums = vectors.select("vector", "weight").mapInArrow(
        sum_partition, f"cell bigint, value {sum_type}"
    )
    return (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
    )


def _exact_sums(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    fits_int64 = np.abs(matrix, dtype=np.float64).max(initial=0) * weights.sum() < 2**62
    return (
        (weights @ matrix).astype(object)
        if fits_int64
        else weights.astype(object) @ matrix.astype(object)
    )


def _make_centring_fn(
    total_weight: int, sums: list
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that subtracts the rounded mean and then its residual, preserving precision for large means."""
    means = [Fraction(total) / total_weight for total in sums]
    rounded = np.array(means, np.float64)
    residual = np.array([mean - Fraction(float(mean)) for mean in means], np.float64)
    return lambda matrix: matrix - rounded - residual


def _compute_moments(vectors: DataFrame, dimensions: int, total_weight: int) -> Moments:
    """Compute moments in two passes over ``vector`` and ``weight``: one for the mean and one for the covariance."""
    if not dimensions:
        return Moments(total_weight, [], np.zeros((0, 0)))
    if dict(vectors.dtypes)["vector"] == "array<bigint>":
        sums = list(
            map(
                int,
                _sum_over_blocks(
                    vectors, dimensions, _exact_sums, "decimal(38, 0)"
                ).to_pylist(),
            )
        )
    else:
        sums = _sum_over_blocks(
            vectors, dimensions, lambda matrix, weights: weights @ matrix, "double"
        ).to_pylist()
    subtract_mean = _make_centring_fn(total_weight, sums)

    def compute_scatter(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = subtract_mean(matrix)
        return centred.T @ (centred * weights[:, None])

    scatter = (
        _sum_over_blocks(vectors, dimensions, compute_scatter, "double")
        .to_numpy()
        .reshape(dimensions, dimensions)
    )
    return Moments(total_weight, sums, scatter / total_weight)


def _principal_axes(
    covariance: np.ndarray, num_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues (zeroed if within rounding error) and an eigenvector column for each nonzero one."""
    eigvals, axes = np.linalg.eigh(covariance)
    eigvals = np.where(
        eigvals > eigvals.max(initial=0) * len(eigvals) * np.finfo(float).eps,
        eigvals,
        0,
    )[::-1][:num_components]
    axes = axes[:, ::-1][:, : np.count_nonzero(eigvals)]
    return eigvals, axes * [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with its distinct transformed vectors in ``whitened``.

    ``variances`` holds the components' eigenvalues in descending order. ``axes`` has a column for each positive one.
    """

    column: str
    moments: Moments
    variances: np.ndarray
    axes: np.ndarray
    whitened: DataFrame

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.moments.covariance.trace() or 1)

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        rank = self.axes.shape[1]
        covariance = _compute_moments(
            self.whitened, rank, self.moments.weight
        ).covariance
        return float(np.abs(covariance - np.eye(rank)).max(initial=0))

    def join_back(self, df: DataFrame) -> DataFrame:
        """Return the rows whose vector was fitted, adding or replacing ``whitened`` (one value per component).

        The join key is computed before the join, so the original vectors are only shuffled if used downstream.
        """
        join_key = when(
            _is_finite_vector(df[self.column]),
            _vector_key(_upcast_vector(df, self.column)),
        )
        keyed = df.select(struct("*").alias("own"), join_key.alias("vector_key"))
        joined = splittable_join(
            keyed, self.whitened.select("vector_key", "vector"), ["vector_key"]
        )
        null_padding = array_repeat(
            lit(None).cast("double"), len(self.variances) - self.axes.shape[1]
        )
        output_row = col("own").withField("whitened", concat("vector", null_padding))
        return joined.select(output_row.alias("own")).select("own.*")


def fit_whitening(
    df: DataFrame,
    num_components: int | None = None,
    weights: Literal["one", "counts"] = "one",
    column: str = "embedding",
) -> Whitening:
    """Fit the top ``num_components`` components (all by default) and whiten each distinct vector in ``column``.

    Null vectors and vectors with null or non-finite elements are excluded. Empty or short vectors are zero-padded to
    the longest length. Duplicate rows only affect the fit when ``weights="counts"``. The number of components is
    capped at the number of dimensions, and zero-variance components have null values. Each axis is oriented so that
    its largest-magnitude element is positive; tied eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Other columns are ignored, and empty input produces a whitening with no components or rows.
    """
    if weights not in ("one", "counts"):
        raise ValueError("weights must be 'one' or 'counts'")
    vectors = df.where(_is_finite_vector(df[column])).select(
        _upcast_vector(df, column).alias("vector")
    )
    grouped = vectors.groupBy("vector").agg(
        expr("count(*)" if weights == "counts" else "1L").alias("weight")
    )
    distinct = MaterializedTable(
        grouped,
        dimensions="coalesce(max(size(vector)), 0)",
        total="coalesce(sum(weight), 0)",
    )
    dimensions = distinct.measured["dimensions"]
    moments = _compute_moments(distinct.frame, dimensions, distinct.measured["total"])
    variances, axes = _principal_axes(moments.covariance, num_components)
    subtract_mean = _make_centring_fn(moments.weight, moments.sums)
    projection = axes / np.sqrt(variances[variances > 0])

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in _iter_blocks(batches, dimensions):
            offsets = np.arange(len(block) + 1) * projection.shape[1]
            values = pa.ListArray.from_arrays(
                offsets, (subtract_mean(matrix) @ projection).ravel()
            )
            yield pa.record_batch(
                {
                    "vector": values,
                    "weight": block["weight"],
                    "vector_key": block["vector_key"],
                }
            )

    keyed = distinct.frame.withColumn("vector_key", _vector_key(col("vector")))
    schema = "vector array<double>, weight bigint, vector_key struct<high: bigint, low: bigint>"
    whitened = materialize(keyed.mapInArrow(whiten_partition, schema))
    distinct.discard()
    return Whitening(column, moments, variances, axes, whitened)


def scaled_squared_distance(vector: Column, moments: Moments) -> Column:
    """Compute the exact sum of ``(weight * element - sum) ** 2`` over the dimensions of an integer vector.

    This equals the squared distance from the mean times the squared weight. The result is null on long overflow.
    """
    # Decompose sum as weight * whole + rest so that intermediate values only overflow if the result does.
    mean_parts = [
        dict(zip(("whole", "rest"), divmod(total, moments.weight)))
        for total in moments.sums
    ]
    means = from_json(
        lit(json.dumps(mean_parts)), "array<struct<whole: bigint, rest: bigint>>"
    )

    def compute_scaled_deviation(element: Column, mean: Column) -> Column:
        delta = try_subtract(coalesce(element, lit(0)), mean["whole"])
        return try_subtract(try_multiply(delta, lit(moments.weight)), mean["rest"])

    deviations = zip_with(vector, means, compute_scaled_deviation)
    return aggregate(
        deviations, expr("0L"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
