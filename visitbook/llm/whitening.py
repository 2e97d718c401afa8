"""PCA whitening of embeddings using an incremental eigendecomposition.

1. Each task maintains the spectrum of its partition with centred rank-one updates.
2. The spectra are merged by tree aggregation, also with rank-one updates.
3. A Rayleigh-Ritz step over all rows removes the accumulated rounding error: the covariance is computed in the span
   of the leading axes, and that small matrix gives the final axes and variances.

Input rows are never shuffled. Each task holds one block of rows at a time and emits one width-by-width matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal
from visitbook.llm.spectrum import Spectrum
from visitbook.llm.vectors import as_matrix, filter_finite_vectors, rebatch
from visitbook.sources.folders import Folder, VersionedOutput
from visitbook.workspace import frees_scratch, materialize

# A block has this many rows per dimension, and costs one update per dimension.
BLOCK_ROWS_PER_DIMENSION = 16
SPECTRA_PER_MERGE = 16
# The refinement step includes extra axes in case the last requested eigenvalue is close to the next one.
EXTRA_COMPONENTS = 8
# Variances below this fraction of the largest are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-12
_MODEL_FILE = "whitening.json"
_SPECTRA_SCHEMA = "part long, spectrum array<double>"


@dataclass(frozen=True)
class Projection:
    """Maps a vector ``x`` to ``(x - origin - mean) @ matrix``.

    The origin is one of the training vectors. Subtracting it first preserves precision when the data is far from zero.
    """

    origin: np.ndarray
    mean: np.ndarray
    matrix: np.ndarray

    def centred(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.origin)) - self.origin - self.mean

    def covariance(self, vectors: DataFrame) -> tuple[np.ndarray, float]:
        """Return the projected vectors' covariance about their own mean, and the centred vectors' mean squared norm."""
        size = self.matrix.shape[1] + 1

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram, sum_squares = np.zeros((size, size)), 0.0
            for batch in batches:
                centred = self.centred(batch["vector"])
                augmented = np.column_stack(
                    [np.ones(len(centred)), centred @ self.matrix]
                )
                gram = gram + augmented.T @ augmented
                sum_squares = sum_squares + np.square(centred).sum()
            yield pa.record_batch(
                {"cell": np.arange(size**2 + 1), "total": np.append(gram, sum_squares)}
            )

        moments_df = vectors.select(self.fitted_part()).mapInArrow(
            compute_moments, "cell long, total double"
        )
        totals = np.zeros(size**2 + 1)
        for cell, total in moments_df.groupBy("cell").agg(F.sum("total")).collect():
            totals[cell] = total
        totals /= max(totals[0], 1)
        moments = totals[:-1].reshape(size, size)
        return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]), float(
            totals[-1]
        )

    def fitted_part(self) -> Column:
        return F.slice("vector", 1, len(self.origin)).alias("vector")


@dataclass(frozen=True)
class WhiteningModel:
    """Leading principal components of ``count`` vectors, by descending variance. Covariances are divided by ``count``.

    Methods take DataFrames with ``vec_id`` and ``vector``, ignore other columns, and skip vectors that are null
    or have null or non-finite components. Vectors are zero-padded or truncated to the fitted width.
    """

    count: int
    variances: np.ndarray
    total_variance: float
    projection: Projection

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``vector`` and ``whitened`` without a shuffle. Null and duplicate ids are kept."""
        projection = self.projection

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = projection.centred(vectors) @ projection.matrix
            return pa.ListArray.from_arrays(
                np.arange(len(whitened) + 1) * whitened.shape[1], whitened.ravel()
            )

        return filter_finite_vectors(rows).withColumn(
            "whitened", whiten(projection.fitted_part())
        )

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened rows' covariance and the identity matrix."""
        covariance, _ = self.projection.covariance(filter_finite_vectors(rows))
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model losslessly as a new version in ``folder``. If interrupted, the previous one stays current."""
        projection = {
            name: array.tolist() for name, array in vars(self.projection).items()
        }
        payload = vars(self) | {
            "variances": self.variances.tolist(),
            "projection": projection,
        }
        with VersionedOutput(Folder(spark, folder)).writing() as version:
            (version / _MODEL_FILE).write_json(payload)


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load the latest saved model. New vectors are comparable with earlier ones only if whitened by the same model."""
    payload = (
        VersionedOutput(Folder(spark, folder)).current() / _MODEL_FILE
    ).read_json(default={})
    projection = Projection(
        **{name: np.array(values) for name, values in payload["projection"].items()}
    )
    return WhiteningModel(
        payload["count"],
        np.array(payload["variances"]),
        payload["total_variance"],
        projection,
    )


def fit_whitening(rows: DataFrame, num_components: int) -> WhiteningModel:
    """Fit up to ``num_components`` components to a materialized table of ``vec_id`` and ``vector`` in three scans.

    All rows with a finite vector are used, including duplicates, and shorter vectors are zero-padded. Zero-variance
    directions cannot be whitened and are dropped, so fewer than two distinct vectors yield no components. Equal
    variances get arbitrary orthogonal axes. Each axis is signed so that its largest-magnitude entry is positive.
    """
    vectors = filter_finite_vectors(rows).select("vector")
    width, min_vector = vectors.agg(F.max(F.size("vector")), F.min("vector")).first()
    origin = np.zeros(width or 1)
    origin[: len(min_vector or ())] = min_vector or ()

    spectrum = _merge_spectra(
        _compute_partial_spectra(vectors, origin).toArrow(), len(origin)
    )
    basis, _ = np.linalg.qr(
        spectrum.axes[:, ::-1][:, : num_components + EXTRA_COMPONENTS]
    )
    basis_projection = Projection(origin, spectrum.mean, basis)
    covariance, total_variance = basis_projection.covariance(vectors)
    variances, rotation = (np.flip(array, -1) for array in np.linalg.eigh(covariance))

    component_idx = np.flatnonzero(variances > MIN_VARIANCE_RATIO * variances[0])[
        :num_components
    ]
    axes = basis @ rotation[:, component_idx]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), component_idx])
    projection = replace(
        basis_projection, matrix=axes / np.sqrt(variances[component_idx])
    )
    return WhiteningModel(
        spectrum.count, variances[component_idx], total_variance, projection
    )


def scaled_square_distance(training_df: DataFrame, count: int) -> tuple[Column, Column]:
    """Return ``count ** 2`` times an integer ``vector``'s squared distance from the mean of ``count`` training vectors.

    The result is an exact integer, returned both as a long and as a slower 38-digit decimal, which becomes necessary
    at tens of millions of vectors. Each column is null on overflow.
    """
    exploded_df = training_df.select(F.posexplode("vector").alias("dimension", "level"))
    sums = sorted(
        exploded_df.groupBy("dimension")
        .agg(F.sum(F.col("level").cast("decimal(38,0)")))
        .collect()
    )
    means = typed_literal(
        [divmod(int(total), count) for _, total in sums], "array<array<long>>"
    )

    def build_distance(dtype: str) -> Column:
        def scaled_deviation(component: Column, mean: Column) -> Column:
            integer_diff = F.try_subtract(
                F.coalesce(component, F.lit(0)).cast(dtype), mean[0]
            )
            return F.try_subtract(F.try_multiply(integer_diff, F.lit(count)), mean[1])

        deviations = F.zip_with("vector", means, scaled_deviation)
        return F.aggregate(
            deviations,
            F.lit(0).cast(dtype),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )

    return build_distance("long"), build_distance("decimal(38,0)")


@frees_scratch
def _compute_partial_spectra(vectors: DataFrame, origin: np.ndarray) -> DataFrame:
    """Compute one spectrum per partition and tree-aggregate until at most ``SPECTRA_PER_MERGE`` remain."""
    width = len(origin)

    def compute_partition_spectrum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(width)
        for block in rebatch(batches, BLOCK_ROWS_PER_DIMENSION * width):
            spectrum.add_rows(as_matrix(block["vector"], width) - origin)
        if spectrum.count:
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "spectrum": [spectrum.packed()],
                }
            )

    def merge_group(spectra: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": spectra["group"][:1],
                "spectrum": [_merge_spectra(spectra, width).packed()],
            }
        )

    spectra_df = materialize(
        vectors.mapInArrow(compute_partition_spectrum, _SPECTRA_SCHEMA)
    )
    while spectra_df.count() > SPECTRA_PER_MERGE:
        groups = spectra_df.withColumn(
            "group", F.expr(f"part DIV {SPECTRA_PER_MERGE}")
        ).groupBy("group")
        spectra_df = materialize(groups.applyInArrow(merge_group, _SPECTRA_SCHEMA))
    return spectra_df


def _merge_spectra(spectra: pa.Table, width: int) -> Spectrum:
    merged = Spectrum(width)
    for packed in spectra.sort_by("part")["spectrum"]:
        merged.add_spectrum(Spectrum.unpacked(packed.values.to_numpy(), width))
    return merged
