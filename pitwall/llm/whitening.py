"""PCA whitening: transform embeddings so that their covariance is the identity matrix.

Spark computes the covariance over all vectors and applies the fitted transform. Only matrices sized by
the embedding dimension are collected to the driver, where `eigenvectors` decomposes them. A fit's
`Moments` can be saved to whiten later vectors consistently, and merged with the moments of new vectors
without rescanning the old ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.eigenvectors import decompose
from pitwall.llm.shingles import sizes_to_bounds
from pitwall.llm.tasks import map_partitions, ship_library
from pitwall.sources.store import Store, publish

_MOMENTS_SCHEMA = "dimension int, n bigint, mean array<double>, scatter array<double>"
_SAVED_MOMENTS_NAME = "moments"
# Partial moments are pre-aggregated in this many buckets, so that no single task merges them all.
_NUM_MERGE_BUCKETS = 64
# Variances below this fraction of the largest eigenvalue are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11
# Larger values could overflow the sums of squares.
_MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of centred outer products) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments, centring first to preserve precision for vectors far from the origin."""
        shifted = vectors - vectors[0]
        shifted_mean = shifted.mean(axis=0)
        centred = shifted - shifted_mean
        return cls(len(vectors), vectors[0] + shifted_mean, centred.T @ centred)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Moments:
        """Load the most recently saved moments from `folder`."""
        return _moments_from_row(Store(spark, folder)[_SAVED_MOMENTS_NAME].first())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the moments at full precision, overwriting any already in `folder`."""
        arrays = {"mean": self.mean, "scatter": self.scatter.ravel()}
        row = {
            name: pa.array([values], pa.list_(pa.float64()))
            for name, values in arrays.items()
        }
        publish(
            spark.createDataFrame(pa.table({"n": [self.n], **row})),
            folder,
            _SAVED_MOMENTS_NAME,
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge using the pairwise update of Chan, Golub and LeVeque. Adding empty moments is a no-op."""
        if not (self.n and other.n):
            return self if self.n else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"vectors of {len(self.mean)} and {len(other.mean)} entries can't share a fit"
            )
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal `components` of `n` vectors, as unit columns sorted by descending `variances`.

    A component with negligible variance has 0 in `variances` and maps every vector to 0.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, stats: Moments, n_components: int | None = None) -> WhiteningModel:
        """Build a model from moments, keeping up to `n_components` principal components (all by default)."""
        variances, components, _ = decompose(stats.covariance)
        variances = np.where(
            variances > _MIN_VARIANCE * variances.max(initial=0), variances, 0.0
        )
        total_variance = float(stats.covariance.trace())
        return cls(
            stats.n,
            stats.mean,
            components[:, :n_components],
            variances[:n_components],
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Return `df` with the whitened vector in `output_col`, or null where the input vector is invalid."""
        ship_library(df.sparkSession)
        stddevs = np.sqrt(self.variances)
        mean = self.mean
        projection = np.divide(
            self.components,
            stddevs,
            out=np.zeros_like(self.components),
            where=stddevs > 0,
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _usable(vectors, len(mean))
            offsets = sizes_to_bounds(is_valid * projection.shape[1]).astype(np.int32)
            whitened = ((matrix - mean) @ projection).ravel()
            return pa.ListArray.from_arrays(offsets, whitened, mask=pa.array(~is_valid))

        return df.withColumn(output_col, whiten(F.col(input_col).cast("array<double>")))

    def identity_error(self, df: DataFrame, input_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        Zero-variance components are compared with 0 instead of 1.
        """
        covariance = moments(self.apply(df, input_col, input_col), input_col).covariance
        if not covariance.size:
            return 0.0
        return float(np.abs(covariance - np.diag(self.variances > 0)).max())


def fit_whitening(
    df: DataFrame, input_col: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit up to `n_components` principal components (all by default) of the population covariance.

    Skips null and empty vectors, vectors with an element that is null, non-finite or above 1e100 in
    magnitude, and vectors whose length is not the most common one (the shortest, if tied). Duplicate rows
    are each counted, and other columns are ignored. With no valid vectors, the model has no components.
    """
    return WhiteningModel.of(moments(df, input_col), n_components)


def moments(df: DataFrame, input_col: str) -> Moments:
    """Compute the moments of the valid vectors of the most common length in a single pass."""
    partial_moments = map_partitions(
        df.select(F.col(input_col).cast("array<double>")),
        _compute_partial_moments,
        _MOMENTS_SCHEMA,
    )
    bucketed = partial_moments.withColumn(
        "lane", F.spark_partition_id() % _NUM_MERGE_BUCKETS
    ).repartition("dimension", "lane")
    bucket_moments = map_partitions(bucketed, _merge_moments, _MOMENTS_SCHEMA)
    merged = map_partitions(
        bucket_moments.repartition("dimension"), _merge_moments, _MOMENTS_SCHEMA
    )
    if not (row := merged.orderBy(F.desc("n"), "dimension").first()):
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    return _moments_from_row(row)


def _moments_from_row(row: Row) -> Moments:
    return Moments(
        row.n, np.array(row.mean), np.reshape(row.scatter, (len(row.mean),) * 2)
    )


def _usable(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with `dimension` finite, in-range elements, and those vectors as a matrix."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dimension) & (
        dimension > 0
    )
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(is_valid.sum(), dimension)
    is_valid[is_valid] = in_range = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
    return is_valid, matrix[in_range]


def _compute_partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    matrices = (
        _usable(batch[0], dimension)[1]
        for batch in batches
        for dimension in pc.list_value_length(batch[0]).drop_null().unique().to_pylist()
    )
    return _sum_moments_by_dimension(
        Moments.of(matrix) for matrix in matrices if len(matrix)
    )


def _merge_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return _sum_moments_by_dimension(
        Moments(
            n.as_py(),
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(len(mean), -1),
        )
        for batch in batches
        for n, mean, scatter in zip(batch["n"], batch["mean"], batch["scatter"])
    )


def _sum_moments_by_dimension(partial_moments: Iterable[Moments]) -> Iterator[list]:
    """Sum partial moments and yield one row per vector dimension."""
    totals: dict[int, Moments] = {}
    for partial in partial_moments:
        dimension = len(partial.mean)
        totals[dimension] = (
            totals[dimension] + partial if dimension in totals else partial
        )
    for dimension, total in totals.items():
        yield [[dimension], [total.n], [total.mean], [total.scatter.ravel()]]
