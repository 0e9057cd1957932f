"""Finding benchmark passages in training documents by winnowing.

A document is contaminated when it holds a run of ten words that also stands in a
benchmark item.  Comparing every run of every document would ship ten
words per word of text.  Winnowing keeps the smallest hash among the
five-word grams of each sliding window, where a window spans ten words: two texts that
share ten words share a window, pick the same gram from it, and meet in a join of
fingerprints.  Hits are then extended: the ten-word runs around a shared gram are compared
word for word, so hash collisions never count.

Items of fewer than ten words count as one run of their own length; runs of
these lengths are fingerprinted whole.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast
from voltaic.llm.common import let, run_folder, stored, text_key, unnest
from voltaic.sources.tables import read_table

# Letters, digits and everything beyond ASCII; the case of A-Z is levelled later.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RUN = 10
GRAM = 5


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _hashes(words: Column) -> Column:
    """``lower`` may level more than A-Z; that only adds candidates."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _gram_length(run: int) -> int:
    return GRAM if run == RUN else run


def _grams(hashes: Column, run: int) -> Column:
    """Hashes of all grams, in order; empty if the text is shorter than a gram."""
    k = _gram_length(run)
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (k - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(
        F.lit(run), h, *[F.get(hashes, i + j) for j in range(1, k)]))


def _grams_of(words: Column, run: int) -> Column:
    return let(_hashes(words), lambda h: _grams(h, run))


def _winnowed(grams: Column, run: int) -> Column:
    """The smallest gram of each window of ``run`` words, without repeats."""
    span = run - _gram_length(run) + 1
    windows = F.slice(grams, F.lit(1), F.greatest(F.size(grams) - (span - 1), F.lit(0)))
    if span == 1:
        return F.array_distinct(windows)
    return F.array_distinct(F.transform(windows, lambda g, i: F.least(
        g, *[F.get(grams, i + j) for j in range(1, span)])))


def _fingerprint(words: Column, runs: list[int]) -> Column:
    """A struct of ``n_words`` and ``prints``, the winnowed grams."""

    def prints(hashes: Column) -> Column:
        return F.concat(*[let(_grams(hashes, r), lambda g: _winnowed(g, r)) for r in runs])

    return let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                         let(_hashes(w), prints).alias("prints")))


def _run_text(words: Column, start: Column, length: int) -> Column:
    return F.translate(F.array_join(F.slice(words, start + 1, F.lit(length)), " "),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _item_runs(items: DataFrame, runs: list[int]) -> DataFrame:
    """``run, item_id``: every run of ten words, or the whole item if it is shorter."""

    def of(length: int) -> DataFrame:
        fits = F.size("words") >= RUN if length == RUN else F.size("words") == length
        starts = F.sequence(F.lit(0), F.size("words") - length)
        return items.where(fits).select("item_id", unnest(
            F.transform(starts, lambda s: _run_text(F.col("words"), s, length))).alias("run"))

    return _union([of(length) for length in runs]).distinct()


def _runs_near_hits(suspects: DataFrame, runs: list[int]) -> DataFrame:
    """The runs of each suspect that hold a shared gram: ``doc_id, text_key, start, length, run``."""

    def of(length: int) -> DataFrame:
        back = length - _gram_length(length)

        def starts(words: Column, grams: Column) -> Column:
            at = F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains("shared", g), i)),
                          lambda i: i.isNotNull())
            return F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(
                F.greatest(i - back, F.lit(0)), F.least(i, F.size(words) - length)))))

        near = let(_words("text"), lambda w: F.when(F.size(w) >= length, F.transform(
            let(_grams_of(w, length), lambda g: starts(w, g)),
            lambda s: F.struct(s.alias("start"), F.lit(length).alias("length"),
                               _run_text(w, s, length).alias("run")))))
        return (suspects.select("doc_id", "text_key", unnest(near).alias("found"))
                .select("doc_id", "text_key", "found.*"))

    return _union([of(length) for length in runs])


def _covered(spans: str) -> Column:
    """Words under at least one of the sorted (start, length) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def step(s: Column, x: Column) -> Column:
        end = x["start"] + x["length"]
        return F.struct(F.greatest(s["end"], end).alias("end"),
                        (s["n"] + F.greatest(F.lit(0), end - F.greatest(s["end"], x["start"]))).alias("n"))

    return F.aggregate(spans, start, step)["n"].cast("bigint")


def find_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of each document stand in benchmark items.

    ``docs`` needs ``doc_id, text``, ``items`` needs ``item_id, text``; other columns are
    ignored.  Returns one row per document: ``doc_id, text_key, n_words, n_hit`` (words inside
    shared runs), ``items`` (ids of the items found, as sorted strings) and ``spans`` (shared
    runs as first word and length).  Null and empty texts have no words and no hits;
    items without words match nothing; repeated rows get equal results.  An item without
    an id marks words but isn't listed.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    items = stored(items.select("item_id", _words("text").alias("words")), folder, "items")
    # At most nine lengths come back.
    short = items.where(F.size("words").between(1, RUN - 1)).select(F.size("words").alias("n")).distinct()
    runs = [RUN, *sorted(r["n"] for r in short.collect())]

    docs = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    prints = stored(docs.select("doc_id", "text_key", _fingerprint(_words("text"), runs).alias("of")),
                    folder, "prints").select("doc_id", "text_key", "of.*")
    wanted = stored(items.select(unnest(_fingerprint(F.col("words"), runs)["prints"]).alias("print")).distinct(),
                    folder, "item_prints")
    shared = stored(prints.select("doc_id", "text_key", F.explode("prints").alias("print"))
                    .join(bounded_broadcast(wanted), "print")
                    .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
                    .agg(F.collect_set("print").alias("shared")), folder, "shared")
    same_row = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    suspects = docs.join(bounded_broadcast(shared), same_row).select("doc_id", "text_key", "shared", "text")
    found = (_runs_near_hits(suspects, runs)
             .join(bounded_broadcast(stored(_item_runs(items, runs), folder, "item_runs")), "run")
             .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
             .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                  F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (prints.select("doc_id", "text_key", "n_words").join(found, same_row, "left")
            .select("doc_id", "text_key", "n_words",
                    F.coalesce(_covered("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its share of benchmark text."""
    hits = find_benchmark_text(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                               read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "items")
