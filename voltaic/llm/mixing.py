"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; a document of that source is then
wanted ``target / source size`` times, a fractional number.  Rounding each
document on its own would miss the target by chance.  Pivotal rounding
pairs two fractional documents and moves words from one to the other, in a
random direction, until one of them is wanted a whole number of times.  The sum
of words stays as it was, and each document keeps its expected copies.

The pairing runs as a reduction tree.  Documents fall into small blocks by a hash
of their key; a block is rounded down to one fractional document, and these
meet again in the next level's blocks.  No task holds a source whole, however
large it is.  Trees are built per source and size class (sizes within a factor
of two), so only a handful of documents per class is left at the top.  Those are
settled from the largest to the smallest, each taking on the words that the ones
before it left over, so the final error is about the size of a short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import SPACED_WORD, run_folder, stored, text_key
from voltaic.sources.tables import read_table

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
FAN_IN = 64
# Documents per size class that are settled one by one at the top of a tree.
SETTLED_LAST = 4

_UNIT = "struct<doc_id:bigint,text_key:bigint,size:bigint,p:double>"
_DONE = "array<struct<doc_id:bigint,text_key:bigint,extra:int>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  Sources in code
    point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``max_repeats`` times its source; the excess goes to
    the others by weight.  Words rise to one level per unit of weight in all sources
    that aren't full.  Sorted by the level at which they fill up, the sources before
    the right cut are full; taking one too few or too many as full gives a lower level,
    so the largest level is the right one.

    The windows here run over one row per source, not over documents.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(everyone) - 1) % len(weights)
    cap = F.col("source_size") * max_repeats
    level = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (turn + 1).cast("int")))
            .withColumn("fills_at", cap / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(all_rows))
            .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def _chance(*keys: Column) -> Column:
    """A number in (0, 1) that the keys alone decide, so reruns agree."""
    return (F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) + 0.5) / float(1 << 30)


def _pair_off(units: Column) -> Column:
    """Round a block: a struct of ``left`` (one fractional document) and ``done``."""
    start = F.struct(F.lit(None).cast(_UNIT).alias("left"), F.array().cast(_DONE).alias("done"))

    def settle(unit: Column, extra: int) -> Column:
        return F.struct(unit["doc_id"].alias("doc_id"), unit["text_key"].alias("text_key"),
                        F.lit(extra).alias("extra"))

    def keep(unit: Column, p: Column) -> Column:
        return F.struct(unit["doc_id"].alias("doc_id"), unit["text_key"].alias("text_key"),
                        unit["size"].alias("size"),
                        F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)).alias("p"))

    def meet(state: Column, b: Column) -> Column:
        a, done = state["left"], state["done"]
        full_a, full_b = (1 - a["p"]) * a["size"], (1 - b["p"]) * b["size"]
        has_a, has_b = a["p"] * a["size"], b["p"] * b["size"]
        to_a, to_b = F.least(full_a, has_b), F.least(has_a, full_b)
        move_to_a = _chance(a["doc_id"], a["text_key"], b["doc_id"], b["text_key"]) * (to_a + to_b) < to_b

        def result(left: Column, settled: Column) -> Column:
            return F.struct(left.alias("left"), F.concat(done, F.array(settled)).alias("done"))

        return (F.when(a.isNull(), F.struct(keep(b, b["p"]).alias("left"), done.alias("done")))
                .when(move_to_a & (full_a <= has_b), result(keep(b, b["p"] - to_a / b["size"]), settle(a, 1)))
                .when(move_to_a, result(keep(a, a["p"] + to_a / a["size"]), settle(b, 0)))
                .when(has_a <= full_b, result(keep(b, b["p"] + to_b / b["size"]), settle(a, 0)))
                .otherwise(result(keep(a, a["p"] - to_b / a["size"]), settle(b, 1))))

    return F.aggregate(units, start, meet)


def _last_ones(units: Column) -> Column:
    """Settle a source's last few documents, largest first; each takes on the words
    by which the ones before it missed their share."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast(_DONE).alias("done"))

    def step(state: Column, u: Column) -> Column:
        owed = state["owed"] + u["p"] * u["size"]
        take = 2 * owed >= u["size"]
        return F.struct(
            F.when(take, owed - u["size"]).otherwise(owed).alias("owed"),
            F.concat(state["done"], F.array(F.struct(
                u["doc_id"].alias("doc_id"), u["text_key"].alias("text_key"),
                take.cast("int").alias("extra")))).alias("done"))

    return F.aggregate(units, start, step)["done"]


def round_copies(units: DataFrame, folder: str, fan_in: int = FAN_IN) -> DataFrame:
    """Whole extra copies (0 or 1) for fractional ones.

    ``units``: ``source, doc_id, text_key, size, p`` with p between 0 and 1 and a
    positive size; (source, doc_id, text_key) is unique.  Returns ``source, doc_id,
    text_key, extra``.
    """
    units = stored(units.withColumn("size_class", F.floor(F.log2("size")).cast("int")), folder, "units")
    tree = ["source", "size_class"]
    largest = units.groupBy(*tree).count().agg(F.max("count")).first()[0] or 0
    blocks = 1
    while blocks * fan_in < largest:
        blocks *= fan_in
    done, level = [], 0
    spread = F.pmod(F.xxhash64("text_key", "doc_id"), F.lit(1 << 62))
    n = F.size("units")
    while True:
        kept = F.lit(SETTLED_LAST if blocks == 1 else 0)
        packed = (units.groupBy(*tree, (spread % blocks).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("doc_id", "text_key", "size", "p"))).alias("units"))
                  .select(*tree, _pair_off(F.slice("units", 1, F.greatest(n - kept, F.lit(0)))).alias("met"),
                          F.slice("units", F.greatest(n - kept, F.lit(0)) + 1, n).alias("kept")))
        rounded = stored(packed, folder, f"level{level}")
        done.append(rounded.select("source", F.inline("met.done")))
        units = rounded.where("met.left is not null").select(*tree, "met.left.*")
        if blocks == 1:
            break
        blocks, level = blocks // fan_in, level + 1
    units = units.unionByName(rounded.select(*tree, F.inline("kept")))
    last = (units.groupBy("source")
            .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "text_key", "p")), asc=False)
                 .alias("units"))
            .select("source", F.inline(_last_ones(F.col("units")))))
    for part in done:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often a mix takes each document so that sources meet their targets.

    ``docs`` needs ``doc_id, text, source``.  Returns ``doc_id, text_key, source, size,
    source_size, target, copies, taken``, one row per document: size in words, taken is
    ``copies * size`` and copies never exceeds ``max_repeats``.  A null or empty text has
    size 0 and no copies.  Rows that agree in id, text and source are one unit and
    get the same copies.  The result depends on the rows alone, not on their order.
    """
    folder = run_folder(docs.sparkSession, "mix")
    sized = stored(docs.select(
        "doc_id", "source", text_key("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("bigint").alias("size")),
        folder, "sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats),
        folder, "targets")
    wanted = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("ratio", F.least(F.lit(float(max_repeats)),
                                           F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
              .withColumn("sure", F.floor("ratio").cast("int"))
              .withColumn("p", F.col("ratio") - F.col("sure")))
    units = (wanted.where((F.col("p") > 0) & (F.col("size") > 0))
             .groupBy("source", "doc_id", "text_key")
             .agg(F.sum("size").alias("size"), F.first("p").alias("p")))
    extra = round_copies(units, folder)
    extra = extra.select(F.col("source").alias("__source"), F.col("doc_id").alias("__id"),
                         F.col("text_key").alias("__key"), "extra")
    same = (F.col("source").eqNullSafe(F.col("__source")) & F.col("doc_id").eqNullSafe(F.col("__id"))
            & (F.col("text_key") == F.col("__key")))
    copies = F.when(F.col("size") > 0, F.col("sure") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return (wanted.join(extra, same, "left")
            .withColumn("copies", copies)
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: how many words of each one are taken."""
    return (mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))
