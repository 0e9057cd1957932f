"""Skew-safe numbering equals a plain row_number, with and without cut pieces."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.functions.ordering import numbered
from voltaic.operators import usage


@pytest.mark.parametrize("piece_rows", [1_000_000, 7, 1])
def test_numbered_matches_row_number(spark, piece_rows):
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    # One hot group (most rows, many in the same second) and a few small ones.
    rows = [("hot", base + dt.timedelta(seconds=i % 3), 10_000 - i) for i in range(300)]
    rows += [(f"u{i % 4}", base + dt.timedelta(seconds=i), i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, ts timestamp, id bigint")
    want = df.withColumn("n", F.row_number().over(
        Window.partitionBy("g").orderBy("ts", "id")).cast("bigint"))
    got = numbered(df, ["g"], "ts", "id", "n", piece_rows=piece_rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rate_limit_numbering_survives_a_burst_in_one_second(spark):
    # A made-up user sending 250 requests within one second.
    when = "2025-01-01 12:00:00"
    rows = [(i, when, "burst.user") for i in range(250)]
    df = spark.createDataFrame(rows, "request_id bigint, request_time string, user_name string")
    flagged = usage.rate_limit_audit(df, calls=100, piece_rows=16).collect()
    assert sorted((r["request_id"], r["call_number"]) for r in flagged) == \
        [(i, i + 1) for i in range(100, 250)]
