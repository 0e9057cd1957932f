"""From raw documents to a training mix, in stages that are each written and read again.

``run(spark, data_dir)`` drops toxic documents, keeps one of each group of near copies, drops
documents with benchmark passages, redacts secrets, and mixes the sources by weight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.common import run_folder, stored, text_key
from voltaic.llm.decontamination import find_benchmark_text
from voltaic.llm.mixing import mix_sources
from voltaic.llm.ngram_join import near_duplicates
from voltaic.llm.secrets import find_secrets, redact
from voltaic.llm.toxicity import score_toxicity, train
from voltaic.sources.tables import read_table


def _with_results(docs: DataFrame, results: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Documents with their rows of ``results`` (``doc_id, text_key`` and more); those without one go.

    Rows with the same id and text share one result; with ``also``, they must agree in these columns too
    (``__name`` in the results).
    """
    keys = ["__id", "__key", *(f"__{c}" for c in also)]
    results = results.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"}).dropDuplicates(keys)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key"))
    for column in also:
        same = same & F.col(column).eqNullSafe(F.col(f"__{column}"))
    return docs.withColumn("__text_key", text_key("text")).join(results, same).drop(*keys, "__text_key")


def _put_aside(docs: DataFrame, names: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on documents, whose own columns of these names are called otherwise meanwhile."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in names}
    done = work(docs.withColumnsRenamed(own)).drop(*names)
    return done.withColumnsRenamed({other: c for c, other in own.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with at least one toxic sentence go."""
    model = train(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return _put_aside(docs, ("toxicity", "toxic_sentences"),
                      lambda d: score_toxicity(d, model).where("toxicity < 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies stays.

    Texts without words are no copies of each other.  Documents without id are copies of each other
    only if their texts are equal.
    """
    found = near_duplicates(docs)
    alone = found.where("n_shingles = 0").select("doc_id", "text_key", F.lit(True).alias("__alone"))
    first = (found.where("n_shingles > 0")
             .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("text_key")))
             .agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
             .select("first.*", F.lit(False).alias("__alone")))
    kept = _with_results(docs, first.unionByName(alone))
    # A row may be there twice; of those with words, one stays.
    return (kept.withColumn("__row", F.when(F.col("__alone"), F.monotonically_increasing_id()))
            .withColumn("__key", text_key("text")).dropDuplicates(["doc_id", "__key", "__row"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share ten words in a row with a benchmark item go."""
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    clean = found.where("n_hit = 0").select("doc_id", "text_key")
    return _with_results(docs, clean).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are replaced by a mark; all documents stay."""
    def clean(docs: DataFrame) -> DataFrame:
        done = find_secrets(docs).withColumn("text", redact("text", "secrets"))
        return done.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("bigint"))
                               .otherwise(F.col("n_chars")))

    return _put_aside(docs, ("secrets",), clean)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: documents that it takes, with how often (``copies``) and how many words (``taken``).

    Columns of ``docs`` that are named like one of the mix keep their values as ``document_...``.
    """
    taken = mix_sources(docs).where("copies > 0").withColumnRenamed("source", "__source")
    own = {c: f"document_{c}" for c in docs.columns if c.lower() in taken.columns and c != "doc_id"}
    return _with_results(docs.withColumnsRenamed(own), taken, ("source",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the mix."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage{number}")
    return docs
