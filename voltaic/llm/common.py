"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import new_run_path

# Words separated by ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back.

    The written table cuts the lineage: a lost executor costs the tasks that
    it ran, never the steps before.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for one run's intermediate tables."""
    return new_run_path(spark, f"llm/{job}")


def bound_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Send rows to Python workers in batches of about ``size`` bytes at most.

    By default only their number is limited, and ten thousand long rows are more than a worker can hold.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def text_key(text: Column | str) -> Column:
    """With the document id, tells rows apart whose ids repeat.

    Rows that agree in id and text get the same result from every operator, so
    results can be joined back by id and this key without multiplying rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(text, F.length(text))


def unnest(values: Column) -> Column:
    """One row per element of a computed array, and one null row for an empty one.

    For a plain ``explode`` the optimizer filters out empty arrays first and, to do
    so, computes the array a second time, inlining whatever it is built from.
    """
    return F.explode_outer(values)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that a lambda of a higher-order function uses may be inlined into it by
    the optimizer and so be computed again for each element; a lambda's argument is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


# Elements of a long array that are worked on together.
PART = 256


def in_parts(values: Column) -> Column:
    """An array as an array of arrays with up to ``PART`` elements."""
    return let(values, lambda v: F.transform(
        F.when(F.size(v) > 0, F.sequence(F.lit(0), F.floor((F.size(v) - 1) / PART).cast("int"))).otherwise(
            F.array().cast("array<int>")), lambda i: F.slice(v, i * PART + 1, F.lit(PART))))


def before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of non-negative ``int``, all earlier ones joined by ``join``, from 0 on.

    Appending to an array copies it, so it grows in parts: the work is then about in
    proportion to the array, not to its square.
    """
    def within(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, start, lambda s, x: F.struct(
            join(s["last"], x).alias("last"), F.concat(s["all"], F.array(s["last"])).alias("all")))["all"]

    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.flatten(F.aggregate(in_parts(values), start, lambda s, part: F.struct(
        F.aggregate(part, s["last"], lambda a, b: join(a, b)).alias("last"),
        F.concat(s["all"], F.array(within(part, s["last"]))).alias("all")))["all"])
