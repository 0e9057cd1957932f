"""Corpus operators and pipeline stages on odd tables: clashing names, repeated rows, nulls, very long texts.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.llm import language, licenses, mixing, secrets, vector_search
from voltaic.llm.common import before, in_parts

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHES = ("size", "source_size", "target", "copies", "taken", "toxicity", "toxic_sentences", "secrets")


def test_mix_keeps_repeated_rows_of_different_sources_apart(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(5, 40)), f"s{i % 3}") for i in range(58)]
    rows += [(7, rows[7][1], "s0"), (7, rows[7][1], "s2")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(got) == len(rows)
    for source in {r["source"] for r in got}:
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine)


@pytest.mark.parametrize(("lengths", "asked"), [([8] * 60 + [9], 4), ([8] * 6, 4), ([8] * 2, 1), ([8], 0)])
def test_few_vectors_and_other_lengths(spark, lengths, asked):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(n).tolist()) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<float>")
    got = vector_search.nearest(df, F.col("vec_id") == 0).collect()
    assert len(got) >= asked and {r["query_id"] for r in got} <= {0}
    assert len(got) == min(5, lengths.count(8) - 1)


def test_letters_marks_and_long_texts_of_a_language(spark):
    assert language._letters("½ ² ١٢ 12_") == b""
    assert language._letters("हिन्दी 1") == "हिन्दी".encode()
    rng = random.Random(2)
    english, german = ("the of and that with which have this from".split(), "der die und nicht ein sich auf das".split())
    rows = [(i, " ".join(rng.choice(english) for _ in range(60)), "en") for i in range(40)]
    rows += [(100 + i, " ".join(rng.choice(german) for _ in range(40000)), "de") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language.learn_dictionaries(df)
    assert set(samples) == {"en", "de"}
    got = language.identify_language(df, samples).collect()
    assert all(r["lang_pred"] == ("en" if r["doc_id"] < 100 else "de") for r in got)


def test_running_values_of_long_arrays(spark):
    values = [(i * 7) % 11 for i in range(700)]
    row = spark.createDataFrame([(values, [])], "v array<int>, e array<int>").select(
        before(F.col("v"), lambda a, b: a + b).alias("sums"), before(F.col("v"), F.greatest).alias("highest"),
        before(F.col("e"), F.greatest).alias("none"), F.flatten(in_parts(F.col("v"))).alias("same")).first()
    assert row["sums"] == [sum(values[:i]) for i in range(700)]
    assert row["highest"] == [max(values[:i], default=0) for i in range(700)]
    assert row["none"] == [] and row["same"] == values


def seconds(work):
    start = time.monotonic()
    work()
    return time.monotonic() - start


def test_many_secrets_in_one_text(spark):
    """Positions stay right, and time doesn't grow with the square of the matches."""
    def text(n):
        return " ".join(f"password=abcdef{i} é token: short{i:07d}x" for i in range(n // 2))

    def scan(n):
        df = spark.createDataFrame([(1, text(n))], "doc_id bigint, text string")
        found = secrets.find_secrets(df, secrets.BASE_RULES).withColumn("clean", secrets.redact("text", "secrets"))
        return found.first()

    row = scan(3000)
    pattern = re.compile(secrets.BASE_RULES[0].pattern)
    assert [(s["start"], s["end"]) for s in row["secrets"]] == [m.span() for m in pattern.finditer(text(3000))]
    assert row["clean"] == pattern.sub("[secret]", text(3000))
    short, long = seconds(lambda: scan(20_000)), seconds(lambda: scan(80_000))
    assert long < 8 * short + 5


def test_redaction_joins_overlapping_spans(spark):
    spans = [(0, 3), (2, 5), (5, 6), (9, 12), (10, 11), (14, 15)]
    df = spark.createDataFrame([("0123456789abcdefg", [{"start": a, "end": b} for a, b in spans])],
                               "text string, spans array<struct<start:int,end:int>>")
    assert df.select(secrets.redact("text", "spans", "#")).first()[0] == "##678#cd#fg"


def test_secret_digest_of_a_report(spark, tmp_path):
    """The report's digest and counts against a plain scan, with an empty and a null text."""
    texts = ["token = 'abc123def' and AKIA" + "Q7" * 9 + " 0123456789abcdef01234567", "", None, "nothing here"]
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in secrets.secret_report(spark, str(tmp_path)).collect()}
    want = []
    for rank, rule in enumerate(secrets.BASE_RULES):
        want += [(m.start(), rank, f"{rule.kind}:{m.start()}:{m.end()}") for m in re.finditer(rule.pattern, texts[0])]
    listed = ",".join(w[2] for w in sorted(want))
    assert got[0]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert (got[0]["n_assign"], got[0]["n_access"], got[0]["n_hex"]) == (1, 1, 1)
    assert all(got[i]["base_sha256"] == hashlib.sha256(b"").hexdigest() for i in (1, 2, 3))
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert secrets.find_secrets(empty).collect() == []


def test_a_notice_repeated_many_times(spark):
    notice = "Released under the MIT License. Some words follow here. "
    df = spark.createDataFrame([(1, notice * 3000), (1, notice), (2, None)], "doc_id bigint, text string")
    found = [r["licenses"] for r in licenses.find_licenses(df).collect()]
    assert sorted(map(len, found)) == [0, 1, 3000]
    assert licenses.find_licenses(df.limit(0)).collect() == []


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(40)]
    texts += [texts[0], "password=hunter2222 " + texts[1], texts[2] + " one more", None, "", None, " ".join("xyz" * 2000)]
    rows = [(i if i % 11 else None, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, DOCS)
    for name in CLASHES:
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    folder = str(tmp_path_factory.mktemp("odd"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("a", " ".join(texts[5].split()[10:25])), ("b", None)], "item_id string, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("number", range(5))
def test_stages_take_odd_tables(spark, odd_folder, number):
    name, stage = corpus_pipeline.STAGES[number]
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    kept = stage(spark, docs, odd_folder)
    rows = kept.collect()
    if number < 4:
        assert kept.columns == docs.columns
        assert all(r[c] == f"own {c}" for r in rows for c in CLASHES), name
        expected = {0: docs.count(), 1: 44, 2: docs.count() - 1, 3: docs.count()}
        assert len(rows) == expected[number]
    else:
        assert all(r[f"document_{c}"] == f"own {c}" for r in rows for c in CLASHES[:5])
        assert rows and all(r["copies"] > 0 and r["secrets"] == "own secrets" for r in rows)
    assert stage(spark, docs.limit(0), odd_folder).collect() == []
