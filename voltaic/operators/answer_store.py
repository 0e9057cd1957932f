"""A lasting store of model answers, so that no request is paid for twice.

Answers are Parquet files, in one folder per model and settings, keyed by a hash of the request's
text.  New ones are written before anything reads them, and every result is read from the store: looking
at a result again never calls the model.  Files appear as soon as their task is done, so a run that
breaks off keeps the answers it had.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.answers import ModelFn, generate

STORED = "text_key string, answer string"
# Requests per task: what a lost task has to ask again, at most.
PER_TASK = 1000


def store_folder(store: str, model: str, max_tokens: int, system: str | None) -> str:
    """The folder for answers of one model under one set of settings."""
    settings = json.dumps([model, max_tokens, system])
    return f"{store}/{hashlib.sha256(settings.encode()).hexdigest()[:32]}"


def read_store(requests: DataFrame, folder: str) -> DataFrame:
    """``text_key, answer``: one answer per key, also where two runs stored one at the same time."""
    spark = requests.sparkSession
    spark.createDataFrame([], STORED).write.mode("append").parquet(folder)
    return (spark.read.schema(STORED).parquet(folder).groupBy("text_key").agg(F.min("answer").alias("answer")))


def answer_requests(requests: DataFrame, store: str, model_fn: ModelFn, model: str, max_tokens: int = 500,
                    system: str | None = None) -> DataFrame:
    """``request_id, asked_as, answer`` for all requests; the model is called for unknown texts only.

    ``requests`` needs ``request_id`` (unique), ``logged_ms, request``.  Of equal texts the first one logged is
    asked, and all get its answer.  A failed call gives null and is tried again by the next run.  Requests
    without text aren't sent.
    """
    folder = store_folder(store, model, max_tokens, system)
    keyed = requests.select("request_id", "logged_ms", F.coalesce(F.sha2("request", 256), F.lit("")).alias("text_key"))
    firsts = keyed.groupBy("text_key").agg(F.min(F.struct("logged_ms", "request_id"))["request_id"].alias("asked_as"))
    missing = firsts.where("text_key != ''").join(read_store(requests, folder), "text_key", "left_anti")
    unknown = missing.count()
    if unknown:
        asked = (requests.select(F.col("request_id").alias("asked_as"), "request").join(missing, "asked_as")
                 .repartition(-(-unknown // PER_TASK), "text_key"))
        (generate(asked, "%s", ["request"], model_fn, keep=["text_key"], max_tokens=max_tokens, system=system)
         .where("error is null and text is not null").select("text_key", F.col("text").alias("answer"))
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder))
    return (keyed.join(firsts, "text_key").join(read_store(requests, folder), "text_key", "left")
            .select("request_id", "asked_as", "answer"))
