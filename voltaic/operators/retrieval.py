"""Retrieval: the passages whose vectors are most similar to each question's.

Every row asks.  Unit vectors are grouped around pivots, and neighbouring groups are laid out on shelves of about
equal size; a large group takes several.  Each question first searches its own shelf, which gives its k-th best
distance so far.  It goes on to another shelf only if a group there can hold something nearer: its vectors are no
nearer than the distance to the pivot less the group's radius, nor nearer than the border between the two groups.
A row is moved once per shelf that is compared with its own, not once per group, and no comparison holds more than
two shelves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code

# Vectors that pivots are chosen from, at most, and rows per pivot aimed at.
SAMPLE, PER_PIVOT, MAX_PIVOTS = 20_000, 500, 1024
# Shelves that the vectors of one length are laid out on, rows of a shelf at least, and components at most; only
# tables too large for that have more shelves.
SHELVES, MIN_SHELF, MAX_SHELF = 10, 1000, 1 << 22
# Similarities worked on at a time.
SCORES = 1 << 22
# The radius covers this share of a group; the few vectors outside may be missed in groups that are skipped.
COVERED = 0.99

_FOUND = "array<struct<similarity:double,passage_id:bigint>>"
_HITS = pa.list_(pa.struct([("similarity", pa.float64()), ("passage_id", pa.int64())]))
Batches = Iterator[pa.RecordBatch]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: components are there and finite, and not all are zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (rows**2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(1)))


def choose_pivots(rows: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Centres of groups among unit vectors (k-means from evenly spread rows)."""
    pivots = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(turns):
        nearest = _distances(rows, pivots).argmin(axis=1)
        for c in np.unique(nearest):
            pivots[c] = rows[nearest == c].mean(axis=0)
    return pivots


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Unit vectors of a batch by length: the length, their places in the batch, the rows."""
    widths = batch["vector"].value_lengths().to_numpy()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        flat = batch["vector"].take(pa.array(at)).flatten().to_numpy().astype(float)
        yield int(width), at, unit_rows(flat.reshape(-1, width))


def _assigner(pivots: dict[int, np.ndarray]) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            cells, away = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for width, at, rows in _by_width(batch):
                distances = _distances(rows, pivots.get(width, np.zeros((1, width))))
                cells[at], away[at] = distances.argmin(axis=1), distances.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(away)],
                                             [*batch.schema.names, "cell", "away"])

    return assign


class Layout(NamedTuple):
    """Groups of the vectors of one length: pivots, radii, rows, where each begins, and rows of a shelf."""

    cells: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    shelf: int

    def held(self) -> np.ndarray:
        """Whether a group (line) has rows on a shelf (column)."""
        shelves = np.arange(-(-int(self.rows.sum()) // self.shelf))
        return ((self.start // self.shelf)[:, None] <= shelves) & (
            ((self.start + self.rows - 1) // self.shelf)[:, None] >= shelves)


def lay_out(cells: np.ndarray, centres: np.ndarray, radius: np.ndarray, rows: np.ndarray) -> Layout:
    """Put the groups in a line, each followed by the nearest one left, and cut it into shelves."""
    order, left = [0], np.ones(len(cells), bool)
    left[0] = False
    while left.any():
        away = np.where(left, _distances(centres[order[-1:]], centres)[0], np.inf)
        order.append(int(away.argmin()))
        left[order[-1]] = False
    rows = rows[order]
    most = max(1, MAX_SHELF // centres.shape[1])
    return Layout(cells[order], centres[order], radius[order], rows, np.cumsum(rows) - rows,
                  min(most, max(MIN_SHELF, -(-int(rows.sum()) // SHELVES))))


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors."""
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return table["vec_id"].to_numpy(), unit_rows(flat.reshape(len(table), -1))


def _nearest(asked: np.ndarray, questions: np.ndarray, floor: np.ndarray, ids: np.ndarray, passages: np.ndarray,
             k: int) -> list[list[dict]]:
    """Per question its ``k`` most similar passages, leaving out those less similar than its ``floor``."""
    order = np.argsort(ids, kind="stable")
    ids, passages = ids[order], passages[order]
    found, step = [], max(1, SCORES // len(ids))
    for at in range(0, len(asked), step):
        scores = np.clip(questions[at:at + step] @ passages.T, -1, 1)
        scores[asked[at:at + step, None] == ids] = -np.inf
        for line, near in zip(scores, scores >= floor[at:at + step, None], strict=True):
            near = np.flatnonzero(near)
            if len(near) > k:
                kth = np.partition(line[near], -k)[-k]
                # Of equal ones, those with the smallest ids come first.
                near = np.concatenate([near[line[near] > kth], near[line[near] == kth][:k]])
            near = near[np.lexsort((ids[near], -line[near]))][:k]
            found.append([{"similarity": float(line[j]), "passage_id": int(ids[j])} for j in near])
    return found


def _may_improve(layout: Layout, questions: np.ndarray, reach: np.ndarray, own: int) -> list[list[int]]:
    """The other shelves where each question may find something within its ``reach``."""
    held, apart = layout.held(), _distances(layout.centres, layout.centres)
    opened, step = [], max(1, SCORES // len(held))
    for at in range(0, len(questions), step):
        distances = _distances(questions[at:at + step], layout.centres)
        border = (distances**2 - distances.min(axis=1, keepdims=True)**2) / np.maximum(
            2 * apart[distances.argmin(axis=1)], 1e-12)
        may = np.maximum(distances - layout.radius, border) <= reach[at:at + step, None] + 1e-9
        shelves = may.astype(np.float32) @ held.astype(np.float32) > 0
        shelves[:, own] = False
        opened += [np.flatnonzero(line).tolist() for line in shelves]
    return opened


def _own_shelf(layouts: dict[int, Layout], k: int) -> Callable[[pa.Table], pa.Table]:
    def search(rows: pa.Table) -> pa.Table:
        width, shelf = rows["width"][0].as_py(), rows["shelf"][0].as_py()
        ids, vectors = _columns(rows)
        found = _nearest(ids, vectors, np.full(len(ids), -1.0), ids, vectors, k)
        # With fewer than k found, anything helps.
        floor = np.array([hits[-1]["similarity"] if len(hits) == k else -1.0 for hits in found])
        # The distance between unit vectors follows from their cosine.
        reach = np.where([len(hits) == k for hits in found], np.sqrt(2 - 2 * floor), 3.0)
        opened = _may_improve(layouts[width], vectors, reach, shelf)
        return (rows.append_column("found", pa.array(found, _HITS)).append_column("floor", pa.array(floor - 1e-12))
                .append_column("opened", pa.array(opened, pa.list_(pa.int32()))))

    return search


def _other_shelf(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(questions: pa.Table, passages: pa.Table) -> pa.Table:
        asked, vectors = _columns(questions)
        found = pa.array(_nearest(asked, vectors, questions["floor"].to_numpy(), *_columns(passages), k), _HITS)
        return pa.table({"vec_id": asked, "found": found}).filter(pa.array(found.value_lengths().to_numpy() > 0))

    return search


def _best(k: int) -> Column:
    order = F.array_sort(F.flatten(F.collect_list("found")), lambda a, b: F.when(a["similarity"] > b["similarity"], -1)
                         .when(a["similarity"] < b["similarity"], 1)
                         .otherwise(F.signum(a["passage_id"] - b["passage_id"]).cast("int")))
    return F.slice(order, 1, k)


def retrieve_passages(vectors: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar other rows of every row: ``question_id, rank, passage_id, similarity``.

    ``vectors`` needs ``vec_id`` (unique) and ``vector``; intermediate tables go below the new ``folder``.
    Rows without a direction take no part, and only vectors of equal length are compared.  Ties go to the
    smaller id.  Similarities are exact; about 1 in 100 of the best pairs may be missed.
    """
    ship_package_code()
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector").where(usable("vector"))
    width = F.size("vector").alias("width")
    counts = {r["width"]: r["count"] for r in vectors.groupBy(width).count().collect()}
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    pivots = {}
    for size, n in counts.items():
        rows = [v for v in sample if len(v) == size]
        if rows:
            pivots[size] = choose_pivots(unit_rows(np.array(rows, float)),
                                         min(len(rows), MAX_PIVOTS, max(1, n // PER_PIVOT)))
    row = f"vec_id bigint, vector {vectors.schema['vector'].dataType.simpleString()}"
    vectors.mapInArrow(_assigner(pivots), f"{row}, cell int, away double").write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped").withColumn("width", F.size("vector"))
    groups = grouped.groupBy("width", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("away", COVERED).alias("radius"))
    known = groups.collect()  # a few thousand at most, by MAX_PIVOTS
    layouts = {}
    for size in {r["width"] for r in known}:
        cells, rows, radius = (np.array([r[c] for r in known if r["width"] == size]) for c in ("cell", "n", "radius"))
        layouts[size] = lay_out(cells, pivots.get(size, np.zeros((1, size)))[cells], radius, rows)
    places = spark.createDataFrame(
        [(size, int(cell), int(n), int(start), of.shelf) for size, of in layouts.items()
         for cell, n, start in zip(of.cells, of.rows, of.start, strict=True)],
        "width int, cell int, n bigint, start bigint, size bigint")
    shelf = F.floor((F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("n"))) / F.col("size")).cast("int")
    row = f"{row}, width int, shelf int"
    (grouped.join(F.broadcast(places), ["width", "cell"]).select("vec_id", "vector", "width", shelf.alias("shelf"))
     .groupBy("width", "shelf").applyInArrow(
         _own_shelf(layouts, k), f"{row}, found {_FOUND}, floor double, opened array<int>")
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")

    asking = F.col("shelf").alias("asking")
    questions = near.select("width", asking, F.explode("opened").alias("shelf"), "vec_id", "vector", "floor")
    # Shelves are few, so a row for each is small.
    visitors = questions.groupBy("width", "shelf").agg(F.collect_set("asking").alias("asking"))
    # Read anew: the two sides of a cogroup must not share columns.
    passages = spark.read.parquet(f"{folder}/near").join(F.broadcast(visitors), ["width", "shelf"]).select(
        "width", F.explode("asking").alias("asking"), "shelf", "vec_id", "vector")
    pair = ["width", "asking", "shelf"]
    far = questions.groupBy(*pair).cogroup(passages.groupBy(*pair)).applyInArrow(
        _other_shelf(k), f"vec_id bigint, found {_FOUND}")
    return (near.select("vec_id", "found").unionByName(far).groupBy(F.col("vec_id").alias("question_id"))
            .agg(_best(k).alias("found"))
            .select("question_id", F.posexplode("found").alias("at", "hit"))
            .select("question_id", (F.col("at") + 1).alias("rank"), "hit.passage_id", "hit.similarity"))
