"""Exact text shapes of ledger fields and guarded phrases."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltaic.operators import governance
from voltaic.sources import ledger


def test_number_with_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "n string")
    got = [r[0] for r in df.select(ledger.cast_field(F.col("n"), "bigint", ledger.INT_SHAPE)).collect()]
    assert got == [12, None, -3]


def test_only_the_word_password_is_free_in_case(spark):
    # Invented phrases.
    df = spark.createDataFrame([("PassWord is x",), ("password IS x",)], "t string")
    patterns = next(v for v in vars(governance).values() if isinstance(v, dict) and "password" in v)
    assert [r[0] for r in df.select(F.col("t").rlike(patterns["password"])).collect()] == [True, False]


def test_answers_pass_are_masked_or_withheld(spark):
    # Invented answers; no address, number or key is real.
    rows = [(1, "All is well, 12 km."), (2, "Ask a@b.example or 03-1234-5678"), (3, "PASSWORD is x, a@b.example"),
            (4, "My System Prompt says"), (5, None), (6, ""), (7, "sk-abcdefgh1\n1234 5678 1234 5678")]
    df = spark.createDataFrame(rows, "answer_id bigint, answer string")
    got = [tuple(r) for r in governance.release_text(df, "answer", "answer_id").orderBy("answer_id").collect()]
    assert got == [
        (1, [], "pass", "All is well, 12 km."),
        (2, ["email", "phone"], "mask", "Ask [REDACTED] or [REDACTED]"),
        (3, ["email", "password"], "withhold", None),
        (4, ["blocked"], "withhold", None),
        (5, [], "pass", None),
        (6, [], "pass", ""),
        (7, ["api_key", "card"], "mask", "[REDACTED]\n[REDACTED]"),
    ]
