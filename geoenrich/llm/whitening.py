"""Whitening of embeddings: projecting them on the axes along which they vary, each scaled to variance 1.

Embeddings become whole numbers first, so that their statistics are exact whatever the order in which
tasks are combined. Covariances come by polarisation: only squares of centred values are summed, for
every dimension and for the sum of every two dimensions. What the variance of a sum exceeds those of
its parts by is twice their covariance. The number of these sums depends on the dimensions alone, not
on the rows; the driver assembles them and finds the axes.

Equal vectors count once in the statistics, so a vector that was copied often doesn't bend the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import in_small_batches, read_table
from geoenrich.session import materialize

STEPS = 64  # whole numbers per unit of an embedding
SHIFT = 1_000_000
LARGEST = float(1 << 52)  # whole numbers beyond it count as it
LOW_BITS = 26
EXACT = pa.decimal128(38)
RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``x``, the embedding in whole numbers. Vectors that are null or hold a null, NaN or infinity are left out."""

    def usable(c: object) -> object:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    def whole(c: object) -> object:
        return F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + SHIFT

    return embeddings.where(F.forall("embedding", usable)).select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("x"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, in Python's unbounded integers where 64 bits might not hold it."""
    if n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 61:
        return n * x - sums.astype(np.int64)
    return n * x.astype(object) - sums


def sums_of_squares(values: np.ndarray) -> list[int]:
    """Exact sum of squares of each column."""
    if values.dtype == object or not len(values) or np.abs(values).max() >= 1 << 2 * LOW_BITS or len(values) > 1 << 10:
        return [sum(v * v for v in column) for column in values.astype(object).T.tolist()]
    high, low = values >> LOW_BITS, values & ((1 << LOW_BITS) - 1)
    parts = [(a * b).sum(0).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(hh << 2 * LOW_BITS) + (hl << LOW_BITS + 1) + ll for hh, hl, ll in zip(*parts)]


def _square_batches(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For dimensions i <= j: squares of centred i (where they are equal) or of i + j, summed over the task's rows."""
    size = len(sums)
    totals = [[0] * (size - i) for i in range(size)]
    for batch in in_small_batches(batches):
        values = centred(_matrix(batch.column("x")), n, sums)
        for i in range(size):
            pairs = values[:, i:] + values[:, [i]]
            pairs[:, 0] = values[:, i]
            totals[i] = [a + b for a, b in zip(totals[i], sums_of_squares(pairs))]
    i, j = np.triu_indices(size)
    yield pa.record_batch([pa.array(i), pa.array(j), pa.array([t for row in totals for t in row], EXACT)], names=["i", "j", "squares"])


def polarised_covariance(squares: dict[tuple[int, int], int], n: int, size: int) -> np.ndarray:
    """Covariance matrix from sums of squares of n times centred dimensions and of their pairwise sums."""
    out = np.empty((size, size))
    for (i, j), total in squares.items():
        twice = 2 * total if i == j else total - squares[i, i] - squares[j, j]
        out[i, j] = out[j, i] = twice / (2 * n**3)  # Python rounds this quotient once
    return out


def _project(x: np.ndarray, n: int, sums: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = centred(x, n, sums)
    return values, values.astype(np.float64) / n @ axes


def _moment_batches(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the whitened components and of their products, over the task's rows; a column of ones stands last."""
    size = axes.shape[1] + 1
    total = np.zeros((size, size))
    for batch in in_small_batches(batches):
        whitened = np.column_stack([_project(_matrix(batch.column("x")), n, sums, axes)[1], np.ones(batch.num_rows)])
        total += whitened.T @ whitened
    i, j = np.indices((size, size)).reshape(2, -1)
    yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "total"])


def _whitened_batches(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray, explained: np.ndarray, identity_error: float
) -> Iterator[pa.RecordBatch]:
    kept = axes.shape[1]
    for batch in in_small_batches(batches):
        rows = batch.num_rows
        values, whitened = _project(_matrix(batch.column("x")), n, sums, axes)
        deviation = [s for part in range(0, rows, 1000) for s in sums_of_squares(values[part : part + 1000].T)]
        yield pa.record_batch(
            [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, n)),
                pa.array(deviation, EXACT).take(pa.array(np.repeat(np.arange(rows), kept))),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * kept, identity_error)),
            ],
            names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
        )


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """The first ``components`` whitened coordinates of every vector, those that explain most first.

    One row per vector and component: vec_id, component (from 1), n (different vectors), deviation (squared distance from
    their mean, times n * n, exact), whitened, explained (share of the variance) and identity_error (largest entry by which
    the covariance of the whitened vectors, measured on them, misses the identity).

    Vectors that are null or hold a null, NaN or infinity are left out, as are those whose length isn't the usual one
    (the most frequent; the longest of equally frequent ones). Repeated rows each get theirs. Axes without variance are left
    out, so no rows or only equal vectors give an empty result.
    """
    spark = embeddings.sparkSession
    rows = materialize(whole_vectors(embeddings))
    usual = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == usual["size"])
    distinct = materialize(rows.select("x").distinct())
    by_dimension = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i")
    found = by_dimension.agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).orderBy("i").collect()
    n, sums = found[0]["n"], np.array([int(r["total"]) for r in found], object)

    squares = distinct.mapInArrow(partial(_square_batches, n=n, sums=sums), "i long, j long, squares decimal(38,0)")
    summed = {(r["i"], r["j"]): int(r["s"]) for r in squares.groupBy("i", "j").agg(F.sum("squares").alias("s")).collect()}
    covariance = polarised_covariance(summed, n, len(sums))
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > np.trace(covariance) * 1e-12]
    if not len(order):
        return spark.createDataFrame([], RESULT)
    scaled = axes[:, order] / np.sqrt(variances[order])

    moments = distinct.mapInArrow(partial(_moment_batches, n=n, sums=sums, axes=scaled), "i long, j long, total double")
    measured = np.zeros((len(order) + 1,) * 2)
    for r in moments.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        measured[r["i"], r["j"]] = r["total"] / n
    means = measured[-1, :-1]
    identity_error = float(np.abs(measured[:-1, :-1] - np.outer(means, means) - np.eye(len(order))).max())
    return rows.mapInArrow(
        partial(
            _whitened_batches, n=n, sums=sums, axes=scaled,
            explained=variances[order] / np.trace(covariance), identity_error=identity_error,
        ),
        RESULT,
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``embeddings``, whitened; ``deviation`` is null where 64 bits can't hold it."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
