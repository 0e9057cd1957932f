"""The retrieval step of answers drawn from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.answers import ModelFn
from voltaic.operators.document_search import answer_from_sources, read_index, search, update_index
from voltaic.operators.models import offline_model
from voltaic.operators.retrieval import retrieve_passages
from voltaic.plans.common import folder_key, load
from voltaic.session import new_run_path, work_path


def passage_retrieval(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` passages most similar to each question; every embedding is both."""
    vectors = load(spark, data_dir, "embeddings", ["vec_id", "embedding"]).withColumnRenamed("embedding", "vector")
    return retrieve_passages(vectors, new_run_path(spark, "retrieval"), k)


def document_question_answering(spark: SparkSession, data_dir: str, k: int = 5, model_fn: ModelFn = offline_model,
                                model: str = "offline", max_tokens: int = 500, root: str | None = None) -> DataFrame:
    """Answers to all benchmark questions from the documents, one row per question and source.

    The passage index, the model's replies and the table of answers last below ``root``, by default in the shared
    folder: a later run indexes only new texts and asks only what it never asked before.  The answers table is
    replaced as a whole; ``voltaic.sources.releases.published`` reads it.
    """
    root = root or work_path(spark, "document_answers", folder_key(data_dir))
    documents = load(spark, data_dir, "documents", ["doc_id", "text"])
    questions = load(spark, data_dir, "benchmark").select(F.col("item_id").alias("question_id"), "text")
    update_index(documents, f"{root}/index")
    sources = search(read_index(spark, f"{root}/index"), documents, questions, new_run_path(spark, "search"), k)
    return answer_from_sources(questions, sources, root, model_fn, model, max_tokens)
