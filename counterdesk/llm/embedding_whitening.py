"""Whitening of embeddings: uncorrelated components of unit variance.

Spark tasks add up the vectors and then their centred products; only these sums,
whose size depends on the number of dimensions alone, reach the driver.  There the
leading eigenvectors of the covariance are found, and every vector is projected on
them.  Entries are first put on a grid of 1/64, so counts and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.llm.symmetric_eigen import leading_eigenvectors

GRID = 64
OFFSET = 1_000_000
#: Larger entries count as this value, which keeps all sums within 64 bits.
LARGEST_ENTRY = 1e6
#: Components whose variance is a smaller share of the largest are rounding noise.
LEAST_VARIANCE = 1e-11
COMPONENTS = 32


def usable(vector: str) -> Column:
    """Whether the vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def grid_points(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.floor(GRID * np.clip(entries, -LARGEST_ENTRY, LARGEST_ENTRY)).astype(np.int64) + OFFSET


def _row_sums(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up the matrices that ``rows_of`` makes from blocks of grid points, row by row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            if batch.num_rows:
                part = rows_of(grid_points(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"row": np.arange(len(total), dtype=np.int32), "sums": pa.array(list(total))})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"].to_pylist(), batch["sums"], strict=True):
                totals[row] = totals.get(row, 0) + sums.values.to_numpy()
        if totals:
            yield pa.record_batch({"row": pa.array(totals, pa.int32()), "sums": pa.array(list(totals.values()))})

    schema = "row int, sums array<double>"
    rows = vectors.select("vector").mapInArrow(partial, schema).repartition("row").mapInArrow(whole, schema).collect()
    return np.array([r.sums for r in sorted(rows)])


@dataclass(frozen=True)
class Whitening:
    """What the projection needs: size and sums of the fitted vectors, and one column per component."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """rows * point - sums, exact."""
        return self.rows * points - self.sums

    def project(self, points: np.ndarray) -> np.ndarray:
        """Whitened components; NaN for those without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.deviations(points) / self.rows @ self.directions / scale

    def squared_deviation(self, points: np.ndarray) -> pa.Array:
        """Sum over dimensions of the squared deviations; null beyond 64 bits."""
        apart = self.deviations(points)
        exact = (apart * apart).sum(axis=1).view(np.uint64)
        rough = (apart.astype(np.float64) ** 2).sum(axis=1)
        return pa.array(exact.astype(np.int64), mask=(rough > 1.5 * 2**63) | (exact >= np.uint64(1 << 63)))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vector`` (arrays of one length, finite entries); None without rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(
                    {"rows": pa.array([batch.num_rows]), "sums": pa.array([grid_points(batch["vector"]).sum(axis=0)])}
                )

    sums = vectors.select("vector").mapInArrow(add, "rows long, sums array<long>")
    totals = sums.select("rows", F.posexplode("sums")).groupBy("pos").agg(F.sum("rows"), F.sum("col")).collect()
    if not totals:
        return None
    rows, totals = totals[0][1], np.array([r[2] for r in sorted(totals)], np.int64)

    def products(points: np.ndarray) -> np.ndarray:
        centred = (rows * points - totals) / rows
        return centred.T @ centred

    covariance = _row_sums(vectors, products) / rows
    values, directions = leading_eigenvectors(covariance, min(components, len(covariance)))
    values = np.where(values > LEAST_VARIANCE * max(values[0], 0), values, 0.0)
    return Whitening(rows, totals, values, directions, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity matrix.

    Whitened rows are centred by construction.  Components without variance are left out.
    """
    kept = fitted.variances > 0
    if not kept.any():
        return 0.0

    def products(points: np.ndarray) -> np.ndarray:
        white = fitted.project(points)[:, kept]
        return white.T @ white

    return float(np.abs(_row_sums(vectors, products) / fitted.rows - np.eye(int(kept.sum()))).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the ``embedding`` column of rows named by ``vec_id``.

    Rows whose vector is null, empty, or holds a null or non-finite entry are
    left out, and so are vectors of another length than the most frequent one (of
    equally frequent lengths, the longest).  Other columns are ignored; repeated
    rows count and are returned as often as they occur.

    Returns one row per remaining vector and component: vec_id, component (from 1,
    by falling variance), n (vectors fitted on), deviation (sum over dimensions of
    the squared distance of n times the grid value from the sums; null beyond 64
    bits), whitened, explained (share of the total variance) and identity_error.
    Components without variance have a null ``whitened``; if no component has any,
    ``explained`` is null as well.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(usable("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    fitted = fit(rows.where(F.size("vector") == length.length), components) if length else None
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length.length)
    error, count = identity_error(rows, fitted), len(fitted.variances)
    share = fitted.variances / fitted.total_variance if fitted.total_variance > 0 else np.full(count, np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                points, size = grid_points(part["vector"]), part.num_rows
                each = pa.array(np.repeat(np.arange(size), count))
                yield pa.record_batch(
                    {
                        "vec_id": part["vec_id"].take(each),
                        "component": np.tile(np.arange(1, count + 1, dtype=np.int32), size),
                        "n": np.full(size * count, fitted.rows),
                        "deviation": fitted.squared_deviation(points).take(each),
                        "whitened": pa.array(fitted.project(points).ravel(), from_pandas=True),
                        "explained": pa.array(np.tile(share, size), from_pandas=True),
                        "identity_error": np.full(size * count, error),
                    }
                )

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
