"""Personal data in columns against a plain search in Python, and erasure on made-up people."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltaic.functions.nested import change_text
from voltaic.operators.privacy import erase_people, personal_columns_of
from voltaic.plans import stewardship as jobs
from voltaic.sources.releases import published

PLAIN = {
    "api_key": r"sk-[A-Za-z0-9-]{8,}",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"(?<![A-Za-z0-9])0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}(?![A-Za-z0-9])",
    "card": r"(?<![A-Za-z0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![A-Za-z0-9])",
}


def texts(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, dict):
        for v in value.values():
            yield from texts(v)
    elif isinstance(value, (list, tuple)):
        for v in value:
            yield from texts(v)


def searched(name, rows):
    out = set()
    for column in rows[0] if rows else ():
        filled = [r[column] for r in rows if r[column] is not None]
        for category, pattern in PLAIN.items():
            hits = sum(any(re.search(pattern, t) for t in texts(v)) for v in filled)
            if hits:
                out.add((name, column, category, hits, len(filled)))
    return out


def test_columns_equal_a_plain_search(spark, odd_dir):
    want = set()
    for name in (*jobs.PROJECT_TABLES, "vehicle_signals", "model_answers"):
        want |= searched(name, pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).to_pylist())
    assert {tuple(r) for r in jobs.find_personal_columns(spark, odd_dir).collect()} == want


def test_nested_columns_and_odd_texts(spark):
    # All addresses and numbers are made up for the test.
    schema = "t string, m map<string,string>, s struct<a: array<string>, n: int>, d double"
    rows = [("x" * 200_000 + "@", {"me@home.example": "1"}, (["no", None, "call 03-1234-5678."], 1), 1.0),
            ("a03-1234-5678", {"k": None}, None, None), (None, None, (None, None), 2.0),
            ("1234 5678-9012 34567", {}, (["1234567890123456"], 2), 3.0), ("", {"k": "sk-12345678"}, ([], 3), 3.0)]
    df = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in personal_columns_of(df, "x").collect()} == {
        ("x", "m", "email", 1, 4), ("x", "m", "api_key", 1, 4), ("x", "s", "phone", 1, 4), ("x", "s", "card", 1, 4)}
    assert personal_columns_of(df.select("d"), "x").collect() == []


def test_erasure_reaches_nested_text_and_is_complete(spark, scratch):
    # All people are made up for the test.
    questions = spark.createDataFrame(
        [(1, " ANN+x@a.example ", "hi", None), (2, "bob@a.example", "ask Ann+X@A.example", None),
         (3, None, None, ([["ann+x@a.example", None]], {"ann+x@a.example": 1, "Ann+x@a.example": 2, "k": 3})),
         (4, "annnx@a.example", "annnx@a.example", ([], {}))],
        "question_id int, user string, message string, s struct<rows: array<array<string>>, m: map<string,int>>")
    replies = spark.createDataFrame([("r", 1), ("ann+x@a.example!", 2), ("s", None), ("t", 9)],
                                    "reply string, question_id int")
    tables, users = {"questions": questions, "replies": replies}, {"questions": "user"}
    found = erase_people(tables, users, scratch, ["Ann+x@a.example"])
    assert [tuple(r) for r in found.collect()] == [("questions", 4, 1, 2, 3), ("replies", 4, 1, 1, 3)]
    clean = published(spark, scratch)
    rows = {r["question_id"]: r for r in clean["questions"].collect()}
    assert rows[2]["message"] == "ask [REDACTED]" and rows[4]["message"] == "annnx@a.example"
    assert rows[3]["s"]["rows"] == [["[REDACTED]", None]]
    assert set(rows[3]["s"]["m"]) == {"[REDACTED]", "k"} and rows[3]["s"]["m"]["k"] == 3 and rows[2]["s"] is None
    assert clean["questions"].schema.simpleString() == questions.schema.simpleString()
    again = erase_people(clean, users, f"{scratch}/again", ["Ann+x@a.example"])
    assert [tuple(r)[2:4] for r in again.collect()] == [(0, 0), (0, 0)]


def test_the_first_of_equal_keys_stays(spark):
    df = spark.sql("SELECT map('A', 1, 'a', 2, 'b', 3) AS m")
    changed = df.select(change_text(df.m, df.schema["m"].dataType, F.lower).alias("m"))
    assert changed.first()["m"] == {"a": 1, "b": 3}


@pytest.mark.parametrize("address", ["", "  ", "redacted"])
def test_addresses_that_would_match_anything_are_refused(spark, sf_tiny, scratch, address):
    with pytest.raises(ValueError, match="address"):
        jobs.erase_user_data(spark, sf_tiny, [address], scratch)


def test_erasure_of_the_busiest_user(spark, odd_dir, scratch):
    found = {r["table_name"]: r for r in jobs.erase_user_data(spark, odd_dir, root=scratch).collect()}
    person, replies = "fleet.bot@ops.example", jobs.load(spark, odd_dir, "model_replies")
    asked = set()
    for name, column in jobs.USER_COLUMNS.items():
        rows = pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).to_pylist()
        gone = [r for r in rows if (r[column] or "").strip(" \t\n　").lower() == person]
        changed = [r for r in rows if r not in gone and any(person in t.lower() for t in texts(r))]
        assert tuple(found[name])[1:] == (len(rows), len(gone), len(changed), len(rows) - len(gone))
        if name == "questions":
            asked = {r["question_id"] for r in gone}
    assert found["model_replies"]["deleted"] == replies.where(replies.question_id.isin(asked)).count()
