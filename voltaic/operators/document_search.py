"""A lasting index of document passages, and the search for those that fit a question best.

The index goes by text, not by document: copies share one entry, a changed document is a new text, and a deleted
one leaves a text that no document has any more.  A search counts each passage as often as documents hold it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.lookup import LOOKUP_MAX_ROWS, bounded_broadcast
from voltaic.functions.shipping import ship_package_code
from voltaic.operators.answer_store import answer_requests
from voltaic.operators.answers import ModelFn
from voltaic.sources.releases import OUTCOME, newest, publish, published, switch

WORD = r"[\p{L}\p{M}\p{Nd}]++"
PASSAGE_WORDS = 200
PASSAGE = rf"(?:[^\p{{L}}\p{{M}}\p{{Nd}}]*+{WORD}){{1,{PASSAGE_WORDS}}}"
ENTRIES = "text_key string, passage int, text string, words array<string>"
# Once more than this share of its texts is gone from the documents, the index is written anew without them.
STALE_SHARE = 0.2
# Passages looked at per question to find out how good the best ones are at least.
PROBES = 10_000
# Up to so many pairs of question and asked word, each task scores its passages against all questions at once.
TABLE = 1 << 23
# Pairs of passage and asked word worked on at a time.
HELD = 1 << 22
# More than rounding scores to 6 places can change.
SLACK = 1e-5


def words_of(text: Column) -> Column:
    """Distinct lower-case words: unbroken runs of letters, combining marks and decimal digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def passages_of(texts: DataFrame) -> DataFrame:
    """``text_key, passage, text, words`` for ``text_key, text``, cut after every 200 words, from 0.

    A text without words gives one row without passage, so that it counts as indexed.
    """
    pieces = F.regexp_extract_all("text", F.lit(PASSAGE), F.lit(0))
    return (texts.select("text_key", F.posexplode_outer(pieces).alias("passage", "text"))
            .withColumn("words", words_of(F.col("text"))))


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, text``; a null text is an empty one."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.sha2(text, 256).alias("text_key"), text.alias("text"))


def read_index(spark: SparkSession, root: str) -> DataFrame:
    batches = newest(spark, root)[1].get("batches", [])
    return spark.read.schema(ENTRIES).parquet(*batches) if batches else spark.createDataFrame([], ENTRIES)


def update_index(documents: DataFrame, root: str) -> int:
    """Bring the index below ``root`` up to date with ``doc_id, text``; returns how many texts were new.

    Only texts that it lacks are cut into passages.  Texts that are gone are never found again, and their entries
    are dropped once they make up a fifth of the index.  A run that breaks off leaves the index as it was; of two
    runs at the same time one gets an error.
    """
    spark = documents.sparkSession
    number, listed = newest(spark, root)
    batches = listed.get("batches", [])
    index = read_index(spark, root)
    indexed = index.select("text_key").distinct()
    docs = keyed(documents)
    current = docs.select("text_key").distinct()
    known = indexed.count()
    stale = indexed.join(current, "text_key", "left_anti").count()
    target = f"{root}/batches/{uuid.uuid4().hex}"
    if stale > STALE_SHARE * known:
        index.join(current, "text_key", "left_semi").write.parquet(f"{target}-kept")
        batches = [f"{target}-kept"]
    fresh = docs.join(indexed, "text_key", "left_anti").groupBy("text_key").agg(F.min("text").alias("text"))
    passages_of(fresh).write.parquet(f"{target}-new")
    added = spark.read.schema(ENTRIES).parquet(f"{target}-new").select("text_key").distinct().count()
    if added:
        batches = [*batches, f"{target}-new"]
    if batches != listed.get("batches", []):
        switch(spark, root, number + 1, {"batches": batches})
    return added


def _first(df: DataFrame, k: int, by: list[str], order: list[Column], name: str) -> DataFrame:
    """The first ``k`` rows per group; every task drops the others before rows are moved."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= k)


def _candidates(terms: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """``question_id, text_key, passage`` for all passages that may be among a question's best ``k``.

    The rarest words give some passages and so a score that the best ``k`` reach at least.  The commonest words
    that together stay below it can't lift a passage there alone, so only the others are looked up, and only
    passages that could reach that score with all the common words on top are kept.
    """
    rarest = Window.partitionBy("question_id").orderBy("found_in", "word")
    probes = terms.withColumn("seen", F.sum("found_in").over(rarest)).where(F.col("seen") <= PROBES)
    partial = (probes.join(hits, "word").groupBy("question_id", "text_key", "passage")
               .agg(F.sum("weight").alias("score")))
    reached = (_first(partial, k, ["question_id"], [F.desc("score")], "place").where(F.col("place") == k)
               .select("question_id", (F.col("score") - SLACK).alias("reached")))
    question = Window.partitionBy("question_id")
    common = F.sum("weight").over(question.orderBy("weight", "word")) < F.coalesce("reached", F.lit(0.0))
    needed = F.coalesce("reached", F.lit(0.0)) - F.sum(F.when(F.col("common"), F.col("weight")).otherwise(0.0)).over(
        question)
    return (terms.join(reached, "question_id", "left").withColumn("common", common).withColumn("needed", needed)
            .where("not common").join(hits, "word").groupBy("question_id", "text_key", "passage")
            .agg(F.sum("weight").alias("score"), F.first("needed").alias("needed"))
            .where(F.col("score") >= F.col("needed") - SLACK).select("question_id", "text_key", "passage"))


def _scorer(terms: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores passages against all questions; passes on those that may be among a question's best ``k``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, words = (pc.unique(terms[c].combine_chunks()) for c in ("question_id", "word"))
        weights = np.zeros((len(words), len(questions)))
        # A word that all passages hold weighs nothing, but is shared all the same.
        at = pc.index_in(terms["word"], words).to_numpy(), pc.index_in(terms["question_id"], questions).to_numpy()
        weights[at] = np.maximum(terms["weight"].to_numpy(), 1e-12)
        floor, step = np.zeros(len(questions)), max(1, HELD // max(1, len(words), len(questions)))
        for batch in batches:
            # Of equal scores, the first ones count.
            batch = batch.take(pc.sort_indices(batch, [("first_doc", "ascending"), ("passage", "ascending")]))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                row = np.repeat(np.arange(len(part)), part["words"].value_lengths().to_numpy())
                number = pc.index_in(part["words"].flatten(), words)
                held = np.zeros((len(part), len(words)))
                held[row[number.is_valid().to_numpy(zero_copy_only=False)], number.drop_null().to_numpy()] = 1
                scores = held @ weights
                best = np.argsort(-scores.round(6), axis=0, kind="stable")[:k]
                values = np.take_along_axis(scores, best, axis=0)
                keep = (values > 0) & (values.round(6) >= floor)
                if len(best) == k:
                    floor = np.maximum(floor, values[-1].round(6))
                found = part.select(["text_key", "passage", "first_doc"]).take(pa.array(best[keep]))
                yield pa.RecordBatch.from_arrays(
                    [questions.take(pa.array(np.nonzero(keep)[1])), *found.columns, pa.array(values[keep])],
                    ["question_id", *found.schema.names, "score"])

    return score


def search(index: DataFrame, documents: DataFrame, questions: DataFrame, work: str, k: int = 5) -> DataFrame:
    """``question_id, rank, doc_id, passage, score, text``: the ``k`` passages that fit each question best.

    The score adds up ln(all passages / passages with the word) over the distinct words that question and passage
    share, rounded to 6 places.  Ties go to the smaller ``doc_id``, then the earlier passage.  Passages that share
    no word are never returned.  ``questions`` needs ``question_id`` (unique) and ``text``.  ``work`` is a new folder
    for where the words of very many questions occur; few questions are scored where the passages are read.
    """
    docs = keyed(documents).select("text_key", "doc_id")
    held = docs.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"))
    asked = questions.select("question_id", F.explode(words_of(F.col("text"))).alias("word"))
    # Words hold no spaces, and one long string takes much less room on its way than many short ones.
    passages = (index.where("passage is not null")
                .select("text_key", "passage", F.array_join("words", " ").alias("words"))
                .join(held, "text_key").withColumn("words", F.split("words", " ")))
    total = passages.agg(F.sum("copies")).first()[0] or 0
    hits = (passages.select("text_key", "passage", "copies", "first_doc", F.explode("words").alias("word"))
            .join(bounded_broadcast(asked.select("word").distinct()), "word", "left_semi"))
    sizes = asked.agg(F.count_distinct("question_id"), F.count_distinct("word")).first()
    few = sizes[0] * sizes[1] <= TABLE
    if not few:
        hits.write.parquet(work)
        hits = index.sparkSession.read.parquet(work)
    found_in = hits.groupBy("word").agg(F.sum("copies").alias("found_in"))
    terms = asked.join(found_in, "word").withColumn("weight", F.log(F.lit(float(total)) / F.col("found_in")))
    if few:
        ship_package_code()
        kinds = dict(asked.dtypes) | dict(passages.dtypes) | {"score": "double"}
        scored = passages.select("text_key", "passage", "first_doc", "words").mapInArrow(
            _scorer(terms.select("question_id", "word", "weight").toArrow(), k),
            ", ".join(f"{c} {kinds[c]}" for c in ("question_id", "text_key", "passage", "first_doc", "score")))
        scored = scored.withColumn("score", F.round("score", 6))
    else:
        scored = (_candidates(terms, hits, k).join(hits, ["text_key", "passage"]).join(terms, ["question_id", "word"])
                  .groupBy("question_id", "text_key", "passage", "first_doc")
                  .agg(F.round(F.sum("weight"), 6).alias("score")))
    best = _first(scored, k, ["question_id"], [F.desc("score"), F.asc("first_doc"), F.asc("passage")], "place")
    # A text may be held by very many documents; the first k of them are enough.
    holders = _first(docs, k, ["text_key"], [F.asc("doc_id")], "copy")
    ranked = _first(best.join(holders, "text_key"), k, ["question_id"],
                    [F.desc("score"), F.asc("doc_id"), F.asc("passage")], "rank")
    if k * sizes[0] <= LOOKUP_MAX_ROWS:
        ranked = F.broadcast(ranked)  # so that the index's texts stay where they are
    return (ranked.join(index.select("text_key", "passage", "text"), ["text_key", "passage"])
            .select("question_id", "rank", "doc_id", F.col("passage").cast("bigint").alias("passage"), "score", "text"))


def answer_from_sources(questions: DataFrame, sources: DataFrame, root: str, model_fn: ModelFn, model: str,
                        max_tokens: int = 500) -> DataFrame:
    """Ask the model each question with its sources' text, and publish the answers with their sources below ``root``.

    Returns ``question_id, rank, doc_id, passage, score, answer``.  A question without sources is asked alone and has
    one row, with rank 1 and no source.  The same question with the same sources is asked once, also in later runs.
    """
    spark = questions.sparkSession
    found = f"{root}/sources/{uuid.uuid4().hex}"
    sources.write.parquet(found)
    sources = spark.read.parquet(found)
    texts = sources.groupBy("question_id").agg(F.sort_array(F.collect_list(F.struct("rank", "text")))["text"]
                                               .alias("texts"))
    passages = F.concat(F.lit("Answer from these passages:\n\n"), F.array_join("texts", "\n\n"), F.lit("\n\n"))
    prompts = questions.join(texts, "question_id", "left").select(
        F.col("question_id").alias("request_id"), F.lit(0).alias("logged_ms"),
        F.concat(F.coalesce(passages, F.lit("")), F.lit("Question: "), F.coalesce("text", F.lit(""))).alias("request"))
    answers = (answer_requests(prompts, f"{root}/replies", model_fn, model, max_tokens)
               .select(F.col("request_id").alias("question_id"), "answer"))
    rows = (answers.join(sources.drop("text"), "question_id", "left")
            .select("question_id", F.coalesce("rank", F.lit(1)).alias("rank"), "doc_id", "passage", "score", "answer"))
    publish(spark, root, {"answers": rows.withColumn(OUTCOME, F.lit("answered"))}, ["answered"])
    return published(spark, root)["answers"]
