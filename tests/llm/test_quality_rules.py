"""Quality counts against a plain version, and bands on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voltaic.llm import quality_rules
from voltaic.llm.vocabularies import PIECE_VOCABULARY, vocabulary_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string"
ODD = [None, "", " \n\t ", "a", "a b", "a b c a b c", "x x x x x", "one\n\none\n \n one\none", "é　ß #*$%&|<> ##",
       "a b c d a b c e\x0bf g\x0c", "日本 語 " * 40, "line one here\n" * 30, "\x00 \x85 \xa0 tail"]


@pytest.fixture(scope="module")
def model():
    with open(vocabulary_file(PIECE_VOCABULARY), "rb") as file:
        return file.read()


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside))


def test_counts_match_a_plain_version(spark, model):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(["a ", "b ", "c\n", "d", "# "]) for _ in range(rng.randrange(300)))
                   for _ in range(60)]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).withColumn("n_words", F.lit("x"))
    for row in quality_rules.measure_quality(df, model).collect():
        got = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert got == plain(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_script_counts_every_letter():
    assert quality_rules.script(("д" + "a" * 99) * 100) == "latin"
    assert quality_rules.script(" " * 500 + "д1") == "cyrillic"
    assert quality_rules.script("12 …") == quality_rules.script("") == "none"


def sentences(rng, n):
    known = ("the river runs past old houses where people often meet to talk about weather work and their children "
             "while boats carry stone timber and fruit from distant towns to busy markets every morning").split()
    return " ".join(rng.choice(known) for _ in range(n))


def test_unusual_texts_are_rejected(spark, model):
    rng = random.Random(8)
    texts = [sentences(rng, rng.randrange(80, 400)) for _ in range(300)]
    digits = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(100)) for _ in range(5)]
    cyrillic = ["В лесу родилась ёлочка " + " ".join(str(i) for i in range(60))]
    rows = [(i, t, "en") for i, t in enumerate(texts + digits)] + [(900, cyrillic[0], None), (901, None, "en")]
    measured = quality_rules.measure_quality(spark.createDataFrame(rows, SCHEMA), model).cache()
    got = {r["doc_id"]: r for r in
           quality_rules.judge_quality(measured, quality_rules.usual_bands(measured)).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["kept"] for i in range(300))
    assert not any(got[300 + i]["kept"] or got[300 + i]["base_failed"] for i in range(5))
    assert got[900]["kept"] and got[900]["band"] == "cyrillic"  # too few to have bands
    assert got[901]["base_failed"] and not got[901]["kept"]


def test_quality_of_an_empty_table(spark, model):
    measured = quality_rules.measure_quality(spark.createDataFrame([], SCHEMA), model)
    assert quality_rules.judge_quality(measured, quality_rules.usual_bands(measured)).collect() == []
