"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut in two halves, and each half is quantised on its own; a pair of
centroids is a cell.  The squared distance from a query to a cell's centroids is the
sum of its halves' distances, so the cells can be visited from the nearest on: a heap
holds the next pairs of two sorted lists.  A query visits cells until they hold a
given share of all vectors, and enough for a full answer; their vectors are reranked by exact cosine.

Vectors without clusters need a large share for a good recall, which the default is set
for; the share may be much lower on clustered data.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import run_folder, stored
from voltaic.sources.tables import read_table

CENTROIDS = 12
# Vectors that the centroids are fitted on, at most.  All vectors are indexed.
SAMPLE = 20_000
VISITED_SHARE = 0.75
# Vectors or queries that are compared as one matrix.
BLOCK = 1024


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    flat = values.to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(-1, width)


def fit_centroids(vectors: np.ndarray, k: int = CENTROIDS, turns: int = 15) -> list[np.ndarray]:
    """k-means on each half of unit vectors, from evenly spread starting rows."""
    half = vectors.shape[1] // 2
    out = []
    for part in (vectors[:, :half], vectors[:, half:]):
        centroids = part[np.linspace(0, len(part) - 1, min(k, len(part))).astype(int)].copy()
        for _ in range(turns):
            nearest = _distances(part, centroids).argmin(axis=1)
            for c in range(len(centroids)):
                if (nearest == c).any():
                    centroids[c] = part[nearest == c].mean(axis=0)
        out.append(centroids)
    return out


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by summed distance, given the distances to each half's centroids."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


Batches = Iterator[pa.RecordBatch]


def _coder(centroids: list[np.ndarray], width: int) -> Callable[[Batches], Batches]:
    def code(batches: Batches) -> Batches:
        half = width // 2
        for batch in batches:
            rows = _units(_matrix(batch["vector"].flatten(), width)) if len(batch) else np.empty((0, width))
            a = _distances(rows[:, :half], centroids[0]).argmin(axis=1)
            b = _distances(rows[:, half:], centroids[1]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array((a * len(centroids[1]) + b).astype(np.int32))],
                ["vec_id", "vector", "cell"])

    return code


def _visitor(centroids: list[np.ndarray], width: int, sizes: dict[int, int],
             wanted: int) -> Callable[[Batches], Batches]:
    def visit(batches: Batches) -> Batches:
        half = width // 2
        for batch in batches:
            rows = _units(_matrix(batch["vector"].flatten(), width)) if len(batch) else np.empty((0, width))
            first, second = _distances(rows[:, :half], centroids[0]), _distances(rows[:, half:], centroids[1])
            cells = []
            for a, b in zip(first, second, strict=True):
                mine, seen = [], 0
                for i, j in nearest_cells(a, b):
                    cell = i * len(centroids[1]) + j
                    if cell in sizes:
                        mine.append(cell)
                        seen += sizes[cell]
                        if seen >= wanted:
                            break
                cells.append(mine)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cells, pa.list_(pa.int32()))],
                ["vec_id", "vector", "cells"])

    return visit


def _ranker(width: int, k: int) -> Callable[[Batches], Batches]:
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))

    def rank(batches: Batches) -> Batches:
        for batch in batches:
            queries, found = [], []
            for row in range(len(batch)):
                ids = batch["ids"][row].values.to_numpy()
                asked = batch["query_ids"][row].values.to_numpy()
                x = _units(_matrix(batch["vectors"][row].values, width))
                q = _units(_matrix(batch["queries"][row].values, width))
                scores = q @ x.T
                for i, own in enumerate(asked):
                    order = np.lexsort((ids, -scores[i]))[:k + 1] if len(ids) <= 4 * k else None
                    if order is None:
                        # All that tie with the last place stay in until ids decide.
                        bar = np.partition(scores[i], -(k + 1))[-(k + 1)]
                        near = np.flatnonzero(scores[i] >= bar)
                        order = near[np.lexsort((ids[near], -scores[i][near]))]
                    best = [j for j in order if ids[j] != own][:k]
                    queries.append(own)
                    found.append([{"score": float(np.clip(scores[i][j], -1, 1)), "vec_id": int(ids[j])}
                                  for j in best])
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(found, kind)],
                                             ["query_id", "found"])

    return rank


def nearest(vectors: DataFrame, queries: Column, k: int = 5, share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by cosine.

    ``vectors`` needs ``vec_id, vector`` (vectors that don't have the most frequent length take no part); ``queries`` is a condition on its
    rows.  Returns ``query_id, rank, vec_id, score``, ties to the smaller id.  Unusable vectors take no
    part, nor do rows without id; rows with the query's own id are never its neighbours; repeated rows count once.
    """
    ship_package_code()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable("vector"))
    usual = (vectors.groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = usual["width"]
    vectors = vectors.where(F.size("vector") == width)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    folder = run_folder(vectors.sparkSession, "vector_search")
    centroids = fit_centroids(_units(np.array([r[0] for r in sample], float)))
    coded = stored(vectors.dropDuplicates(["vec_id"]).select("vec_id", "vector").mapInArrow(
        _coder(centroids, width), "vec_id bigint, vector array<float>, cell int"), folder, "coded")
    # One row per cell at most; their number is fixed.
    sizes = {r["cell"]: r["count"] for r in coded.groupBy("cell").count().collect()}
    total = sum(sizes.values())
    parts = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, -(-n // BLOCK))])
    entries = (coded.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("cell"))).alias("part"))
               .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
               .select("cell", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors")))
    asked = coded.where(queries)
    packs = max(1, -(-asked.count() // BLOCK))
    visits = (asked.select("vec_id", "vector").mapInArrow(
        _visitor(centroids, width, sizes, max(k + 1, int(np.ceil(share * total)))),
        "vec_id bigint, vector array<float>, cells array<int>")
        .select("vec_id", "vector", F.explode("cells").alias("cell"))
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).alias("pack"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("cell", F.col("rows.vec_id").alias("query_ids"), F.flatten("rows.vector").alias("queries")))
    found = (entries.join(visits, "cell").select("ids", "vectors", "query_ids", "queries")
             .mapInArrow(_ranker(width, k), "query_id bigint, found array<struct<score:double,vec_id:bigint>>"))

    def best(column: Column) -> Column:
        return F.slice(F.array_sort(column, lambda a, b: F.when(a["score"] > b["score"], -1)
                                    .when(a["score"] < b["score"], 1)
                                    .otherwise(F.signum(a["vec_id"] - b["vec_id"]).cast("int"))), 1, k)

    # In two steps, so that no task gathers the results of very many blocks.
    found = (found.groupBy("query_id", (F.rand(7) * 32).cast("int").alias("part"))
             .agg(best(F.flatten(F.collect_list("found"))).alias("found"))
             .groupBy("query_id").agg(best(F.flatten(F.collect_list("found"))).alias("found")))
    return (found.select("query_id", F.posexplode("found").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors.withColumnRenamed("embedding", "vector"), F.col("vec_id") % 50 == 0)
