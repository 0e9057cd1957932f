"""Jaccard join on word shingles with a token-group matrix.

Documents link when their sets of five-word shingles overlap by 80 % or more of their
union.  Comparing all pairs is out of reach, and so is comparing all pairs
within a group of thousands of near copies.  The join works in steps:

1. Equal sets are one set from here on.
2. A set whose shingles hardly occur elsewhere has no partner.  The smallest hashes of each set
   are a fair sample of it, and two linked sets share most of the sample of their union.
3. Similar sets are put into groups: sets that share a minimum hash are compared with the
   most typical one of them and join its group when they link.  Several
   rounds with other hash orders leave few groups.  A group is connected.
4. The token-group matrix holds the union of shingles of each group.  A set can only link
   into a group whose union holds enough of the set.  Its rarest shingles find the groups, the
   matrix bounds the overlap, and only groups that reach the bound are opened
   to compare their members, by exact overlap.
5. Links give connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast
from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import run_folder, stored, text_key
from voltaic.llm.components import connected_components
from voltaic.llm.shingles import mix, shingle_set
from voltaic.sources.tables import read_table

WIDTH = 5
PERCENT = 80
# Hashes that stand for a set in the first screening.
SAMPLE = 64
# Rounds of grouping, each with another order of hashes.
ROUNDS = 3
# Shingles in one block of a group's union.
BLOCK = 4096
# Texts whose sets a worker builds together.
ROWS_AT_ONCE = 250
# Chance of missing a pair that links barely; the hashes themselves are no surer.
MISS = 1e-10


def least_shared(sample: int = SAMPLE, percent: int = PERCENT, miss: float = MISS) -> int:
    """Sampled shingles that two linked sets share, but for a chance of ``miss``."""
    p, below, k = percent / 100, 0.0, 0
    while True:
        below += comb(sample, k) * p**k * (1 - p) ** (sample - k)
        if below > miss:
            return k
        k += 1


def _list_array(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that few sets are in a worker's memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [shingle_set(t.as_py(), WIDTH) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             _list_array([s[:SAMPLE] for s in sets])],
            ["doc_id", "text_key", "n_shingles", "signature", "sample"])


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64))
    for batch in _slices(batches):
        sets = [shingle_set(t.as_py(), WIDTH) for t in batch["text"]]
        keys = [np.array([mix(s ^ o).min() for o in orders]) for s in sets]
        yield pa.RecordBatch.from_arrays([batch["set_id"], _list_array(sets), _list_array(keys)],
                                         ["set_id", "tokens", "keys"])


def _links(a: str, b: str) -> Column:
    """Whether two token arrays overlap by at least ``PERCENT`` of their union."""
    shared = F.size(F.array_intersect(a, b))
    return shared * (100 + PERCENT) >= PERCENT * (F.size(a) + F.size(b))


def _screened(sets: DataFrame, folder: str) -> DataFrame:
    """Sets that may have a partner, and how common their shingles are: ``set_id, weight``."""
    tokens = sets.select("set_id", F.explode("sample").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    # Where no partner can exceed the sample either, both samples are whole sets, and the overlap is exact.
    need = (F.when(F.size("sample") * 100 <= SAMPLE * PERCENT, F.ceil(F.size("sample") * PERCENT / 100))
            .otherwise(least_shared()))
    found = (tokens.join(shared, "token").groupBy("set_id")
             .agg(F.count("*").alias("shared"), F.sum("n").alias("weight")))
    return stored(sets.select("set_id", "doc_id", "text_key", need.alias("need")).join(found, "set_id")
                  .where("shared >= need").select("set_id", "doc_id", "text_key", "weight"), folder, "screened")


def _grouped(sets: DataFrame, folder: str) -> list[DataFrame]:
    """Links ``a, b`` from members to the typical set of their group, one table per round."""
    found, left = [], sets.select("set_id", "weight", "keys")
    for r in range(ROUNDS):
        keyed = left.select("set_id", "weight", F.get("keys", F.lit(r)).alias("key"))
        typical = (keyed.groupBy("key").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("b"),
                                            F.count("*").alias("n")).where("n > 1").drop("n"))
        pairs = keyed.join(typical, "key").where("set_id != b").select(F.col("set_id").alias("a"), "b")
        pairs = stored(pairs, folder, f"pairs{r}")
        # The short list of pairs goes to the token sets, not the other way round.
        of_a = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("of_a")).join(
            bounded_broadcast(pairs), "a")
        of_b = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("of_b")).join(
            bounded_broadcast(pairs.select("b").distinct()), "b")
        links = stored(of_a.join(of_b, "b").where(_links("of_a", "of_b")).select("a", "b"), folder, f"round{r}")
        found.append(links)
        left = left.join(links.select(F.col("a").alias("set_id")), "set_id", "left_anti")
    return found


def _across(sets: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Links ``a, b`` between sets of different groups, through the token-group matrix."""
    sets = stored(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .select("set_id", F.coalesce("component", "set_id").alias("group"), "tokens"), folder, "members")
    tokens = sets.select("set_id", "group", F.explode("tokens").alias("token"))
    union = tokens.select("token", "group").distinct()
    spread = union.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    matrix = stored(union.join(spread, "token"), folder, "matrix")

    # Members that may link out of their group, with the shingles they share, rarest first.  An
    # overlap is at most ``held``, so no partner is larger than ``reach``.
    size, held = F.size("tokens"), F.size("shared")
    shared = (tokens.join(spread, "token").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("shared")))
    reach = F.floor(held * (100 + PERCENT) / PERCENT) - size
    open_sets = stored(
        sets.join(shared, "set_id").where(held * 100 >= size * PERCENT)
        .select("set_id", "group", "tokens", size.alias("size"), reach.alias("reach"),
                F.col("shared.token").alias("shared")), folder, "open")
    # Linked sets share at least ``PERCENT`` of either, so the rarest shingle they share is among the rarest of both
    # beyond that share, and both have the whole overlap from there on (``rest``).
    least = F.ceil(F.col("size") * PERCENT / 100).cast("int")
    rare = open_sets.select("set_id", "group", "size", "reach", held.alias("held"), F.posexplode(
        F.slice("shared", F.lit(1), held - least + 1)).alias("place", "token")).withColumn(
        "rest", F.col("held") - F.col("place"))
    # Of two groups, the one with fewer members asks, so the many members of a large group don't each ask about every
    # set near it.
    counts = open_sets.groupBy("group").agg(F.count("*").alias("members"))
    ask = rare.join(counts, "group").select("token", "set_id", "group", "members", "size", "reach", "rest")
    held_by = (rare.groupBy("token", "group", "size").agg(F.max("reach").alias("reach"), F.max("rest").alias("rest"))
               .join(counts, "group")
               .select("token", F.col("group").alias("other"), F.col("members").alias("others"),
                       F.col("size").alias("size_b"), F.col("reach").alias("reach_b"), F.col("rest").alias("rest_b")))
    need = F.ceil((F.col("size") + F.col("size_b")) * PERCENT / (100 + PERCENT))
    fits = ((F.struct("members", "group") < F.struct("others", "other"))
            & (F.col("size_b") <= F.col("reach")) & (F.col("size") <= F.col("reach_b"))
            & (F.least("rest", "rest_b") >= need))
    asked = stored(ask.join(held_by, "token").where(fits).groupBy("set_id", "other").agg(F.min(need).alias("need")),
                   folder, "asked")

    # A group's row of the matrix lies in blocks by hash, each of about ``BLOCK`` shingles.
    row = matrix.select("token", F.col("group").alias("other")).join(asked.select("other").distinct(), "other")
    blocks = row.groupBy("other").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    row = (row.join(blocks, "other").withColumn("block", F.pmod(F.xxhash64("token"), "blocks"))
           .groupBy("other", "block").agg(F.collect_list("token").alias("union")))
    bounded = stored(
        asked.join(blocks, "other").join(open_sets.select("set_id", "shared"), "set_id")
        .withColumn("block", F.explode(F.array_distinct(
            F.transform("shared", lambda token: F.pmod(F.xxhash64(token), "blocks")))))
        .join(row, ["other", "block"]).groupBy("set_id", "other", "need")
        .agg(F.sum(F.size(F.array_intersect("shared", "union"))).alias("held"))
        .where("held >= need").select("set_id", "other"), folder, "bounded")
    members = open_sets.select(F.col("group").alias("other"), F.col("set_id").alias("b"),
                               F.col("tokens").alias("of_b"), F.col("size").alias("size_b"),
                               F.col("reach").alias("reach_b"))
    queries = open_sets.select("set_id", F.col("tokens").alias("of_a"), F.col("size").alias("size_a"),
                               F.col("reach").alias("reach_a"))
    return (bounded.join(queries, "set_id").join(members, "other")
            .where("size_b <= reach_a and size_a <= reach_b")
            .where(_links("of_a", "of_b")).select(F.col("set_id").alias("a"), "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of near copies that each document belongs to.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one row per document:
    ``doc_id, text_key, n_shingles, component_id``.  A component's id is its smallest doc_id.
    Null and wordless texts have no shingles and stand alone; repeated rows are copies
    of each other.  Ids may repeat: each row is a document of its own.
    """
    ship_package_code()
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram_join")
    docs = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    documents = stored(docs.mapInArrow(
        _signatures, "doc_id bigint, text_key bigint, n_shingles bigint, signature binary, sample array<bigint>"),
        folder, "signatures")
    sets = stored(documents.where("n_shingles > 0").groupBy("signature")
                  .agg(F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("sample").alias("sample"))
                  .select(F.monotonically_increasing_id().alias("set_id"), "signature", "of.*", "sample"),
                  folder, "sets")
    screened = _screened(sets, folder)
    wanted = screened.select("set_id", F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    same_row = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    tokens = (docs.join(bounded_broadcast(wanted), same_row).select("set_id", "text")
              .mapInArrow(_token_sets, "set_id bigint, tokens array<bigint>, keys array<bigint>")
              .groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.first("keys").alias("keys")))
    tokens = stored(tokens.join(screened.select("set_id", "weight"), "set_id"), folder, "tokens")
    links = _grouped(tokens, folder)
    within = links[0]
    for more in links[1:]:
        within = within.unionByName(more)
    groups = connected_components(within, f"{folder}/groups")
    across = stored(_across(tokens.select("set_id", "tokens"), groups, folder), folder, "across")
    joined = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across),
        f"{folder}/components")
    labelled = sets.select("set_id", "signature", "doc_id").join(
        joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    by_set = labelled.join(smallest, "component", "left").select(
        "signature", F.coalesce("smallest", "doc_id").alias("component_id"))
    return (documents.select("doc_id", "text_key", "n_shingles", "signature").join(by_set, "signature", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their component of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text_key")
