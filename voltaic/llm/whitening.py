"""Embedding whitening: rotate and scale vectors so that their components are uncorrelated.

Spark reduces the distinct vectors to their covariance, which is as large as the vectors are
wide, however many there are.  Its eigenvectors come from spectral divide and conquer.  The
polar factor of the covariance, shifted by a number between its eigenvalues, is +1 on the
space of those above and -1 on the space of those below, so it projects onto either.
Each space is a smaller problem of its own and is split again until single components are
left; spaces without any of the wanted ones are not split further.  The polar factor
comes from the dynamically weighted Halley iteration (QDWH), which needs six or seven steps for any
matrix.

Vectors are put on a whole-number grid first, so sums are exact and equal vectors are really equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import run_folder, stored
from voltaic.sources.tables import read_table

GRID = 64
OFFSET = 1_000_000
# Grid values stay within this, so that sums of a batch are exact.
FARTHEST = float(1 << 40)
COMPONENTS = 16
# Components with less than this share of the variance are rounding errors.
NO_VARIANCE = 1e-13
# Lower bound of the shifted covariance's singular values against its norm; smaller ones are lost in rounding.
SMALLEST = 1e-15

OUTPUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")

Batches = Iterator[pa.RecordBatch]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    eye = np.eye(len(matrix))
    x, low = matrix / np.linalg.norm(matrix), SMALLEST
    while low < 1 - 1e-15:
        # Weights that bring singular values between ``low`` and 1 closest to 1.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, eye]))
            new = b / c * x + (a - b / c) / np.sqrt(c) * q[:len(x)] @ q[len(x):].T
        else:
            new = b / c * x + (a - b / c) * np.linalg.solve(eye + c * x.T @ x, x.T).T
        x, low = (new + new.T) / 2, min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def _split(matrix: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant spaces, that of the larger eigenvalues first."""
    n, best = len(matrix), None
    diagonal = np.diag(matrix)
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) / np.sqrt(n)
    random = np.random.default_rng(n)
    for turn in range(20):
        # An eigenvalue may lie at the shift itself and belong to neither side; then the next shift is tried.
        shift = np.median(diagonal) if not turn else diagonal.mean() + spread * random.uniform(-0.5, 0.5)
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(projector))
        if not 0 < k < n:
            continue
        basis = random.standard_normal((n, k))
        for _ in range(2):
            q, _ = np.linalg.qr(projector @ basis, mode="complete")
            basis = q[:, :k]
        coupled = np.linalg.norm(q[:, k:].T @ matrix @ basis)
        if best is None or coupled < best[0]:
            best = coupled, basis, q[:, k:]
        if coupled <= noise:
            break
    if best is None:
        raise ArithmeticError("no shift separates the eigenvalues")
    return best[1], best[2]


def leading_components(matrix: np.ndarray, count: int, noise: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    if noise is None:
        noise = 4 * n * np.finfo(float).eps * np.linalg.norm(matrix)
    level = np.trace(matrix) / n
    if n == 1 or np.linalg.norm(matrix - level * np.eye(n)) <= noise:
        # One eigenvalue throughout: every basis will do.
        return np.diag(matrix)[:count], np.eye(n)[:, :count]
    upper, lower = _split(matrix, noise)
    parts = []
    for basis in (upper, lower):
        missing = count - sum(len(p[0]) for p in parts)
        if missing > 0:
            inner = basis.T @ matrix @ basis
            values, vectors = leading_components((inner + inner.T) / 2, missing, noise)
            parts.append((values, basis @ vectors))
    values, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Grid:
    """Size and exact sums of the distinct grid vectors."""

    n: int
    sums: tuple[int, ...]

    def centred(self, column: pa.Array) -> np.ndarray:
        """Vectors minus the mean.  The whole part goes first, so no digit of the rest is lost."""
        whole = np.array([s // self.n for s in self.sums])
        return self._rows(column) - whole - np.array([s % self.n / self.n for s in self.sums])

    def _rows(self, column: pa.Array) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(-1, len(self.sums))

    def deviations(self, column: pa.Array) -> list[int | None]:
        """Sum of ``(n * x - sum)^2`` per vector, exact; null where a long can't hold it."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums), strict=True)
        rows = self._rows(column) - np.array(whole)
        if len(rows) and len(whole) * (float(self.n) * (np.abs(rows).max() + 1)) ** 2 >= 2**62:
            rows = rows.astype(object)
        found = ((self.n * rows - np.array(rest)) ** 2).sum(axis=1).tolist()
        return [d if d < 2**63 else None for d in found]


def on_grid(vector: str) -> Column:
    """Each component c as the whole number ``floor(64 * c) + 1000000``."""
    def place(c: Column) -> Column:
        scaled = F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), c.cast("double") * GRID))
        return F.floor(scaled).cast("bigint") + OFFSET

    return F.transform(vector, place)


def _total(batches: Batches) -> Batches:
    for batch in batches:
        if len(batch):
            sums = np.asarray(batch["x"].flatten()).reshape(len(batch), -1).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums),
                 pa.array(np.full(len(sums), len(batch)))], ["place", "total", "n"])


def covariance(vectors: DataFrame, grid: Grid, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the distinct grid vectors ``x``, after the linear map ``turn`` if there is one.

    Each task adds up its products; sums of the tasks' matrices are taken entry by entry.
    """
    width = len(grid.sums) if turn is None else turn.shape[1]

    def products(batches: Batches) -> Batches:
        total = np.zeros((width, width))
        for batch in batches:
            rows = grid.centred(batch["x"])
            rows = rows if turn is None else rows @ turn
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "total"])

    ship_package_code()
    entries = (vectors.select("x").mapInArrow(products, "place bigint, total double")
               .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(width * width)
    out[entries["place"].to_numpy()] = entries["total"].to_numpy()
    return out.reshape(width, width) / grid.n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector.

    ``vectors`` needs ``vec_id, vector``.  Rows whose vector is null, empty or holds nulls, NaN or infinities are
    dropped, as are vectors that don't have the most frequent length (the longer one of equals).  Repeated
    rows each get a result, but equal vectors count once for the mean and the covariance.  Components without
    variance are left out, so a table of equal vectors gives no rows.  Returns one row per vector and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum of
    ``(n * x - sum)^2``), ``whitened, explained`` (share of the variance) and ``identity_error`` (how far the
    whitened covariance is from the identity, measured on all distinct vectors).
    """
    ship_package_code()
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], OUTPUT)
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = vectors.select("vec_id", "vector").where(finite & (F.size("vector") > 0))
    width = (vectors.groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    if width is None:
        return nothing
    placed = vectors.where(F.size("vector") == width["width"]).select("vec_id", on_grid("vector").alias("x"))
    distinct = stored(placed.select("x").distinct(), run_folder(spark, "whitening"), "distinct")
    sums = (distinct.mapInArrow(_total, "place int, total bigint, n bigint").groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
            .orderBy("place").collect())
    grid = Grid(sums[0]["n"], tuple(int(r["total"]) for r in sums))
    spread = covariance(distinct, grid)
    variance = np.trace(spread)
    if not variance > 0:
        return nothing
    values, axes = leading_components(spread, min(components, len(spread)))
    kept = values > NO_VARIANCE * variance
    turn, share = axes[:, kept] / np.sqrt(values[kept]), values[kept] / variance
    error = float(np.abs(covariance(distinct, grid, turn) - np.eye(len(share))).max())

    def project(batches: Batches) -> Batches:
        k = len(share)
        for batch in batches:
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(n), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)), pa.array(np.full(n * k, grid.n)),
                 pa.array(grid.deviations(batch["x"]), pa.int64()).take(pa.array(np.repeat(np.arange(n), k))),
                 pa.array((grid.centred(batch["x"]) @ turn).ravel()), pa.array(np.tile(share, n)),
                 pa.array(np.full(n * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings by their 16 strongest uncorrelated components."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return whiten(vectors.withColumnRenamed("embedding", "vector"))
