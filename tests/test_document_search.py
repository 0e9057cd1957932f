"""Passages for questions against a plain search in Python; the index grows and shrinks with the documents."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from voltaic.operators import document_search as ds
from voltaic.plans import retrieval as jobs
from voltaic.plans.common import load

DOCUMENTS = "doc_id bigint, text string"


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (text or "").lower())


def searched(documents, questions, k):
    """Every question against every passage."""
    passages = [(doc, i // 200, set(w[i:i + 200])) for doc, w in ((d, words(t)) for d, t in documents)
                for i in range(0, len(w), 200)]
    found_in = Counter(word for _, _, held in passages for word in held)
    out = {}
    for question, text in questions:
        asked = set(words(text))
        scored = [(-round(sum(math.log(len(passages) / found_in[w]) for w in asked & held), 6), doc, passage)
                  for doc, passage, held in passages if asked & held]
        out[question] = [(rank, doc, passage, -score) for rank, (score, doc, passage)
                         in enumerate(sorted(scored)[:k], 1)]
    return out


def check(found, want):
    got = {}
    for r in sorted(found, key=lambda r: (r["question_id"], r["rank"])):
        got.setdefault(r["question_id"], []).append(r)
    assert set(got) == {q for q, rows in want.items() if rows}
    for question, rows in got.items():
        assert [(r["rank"], r["doc_id"], r["passage"]) for r in rows] == [r[:3] for r in want[question]]
        assert [r["score"] for r in rows] == pytest.approx([r[3] for r in want[question]], abs=2e-6)


@pytest.mark.parametrize("probes", [ds.PROBES, 3])
def test_search_equals_a_plain_one(spark, odd_dir, scratch, monkeypatch, probes):
    monkeypatch.setattr(ds, "PROBES", probes)
    documents = load(spark, odd_dir, "documents", ["doc_id", "text"])
    questions = load(spark, odd_dir, "benchmark").toDF("question_id", "text")
    ds.update_index(documents, scratch)
    found = ds.search(ds.read_index(spark, scratch), documents, questions, f"{scratch}/work").collect()
    check(found, searched([tuple(r) for r in documents.collect()], [tuple(r) for r in questions.collect()], 5))


@pytest.mark.parametrize("probes", [ds.PROBES, 3])
def test_search_for_very_many_questions(spark, odd_dir, scratch, monkeypatch, probes):
    monkeypatch.setattr(ds, "TABLE", 0)
    test_search_equals_a_plain_one(spark, odd_dir, scratch, monkeypatch, probes)


def test_few_questions_move_only_their_best_passages():
    terms = pa.table({"question_id": [1, 1, 2], "word": ["a", "b", "a"], "weight": [0.0, 2.0, 0.0]})
    passages = pa.RecordBatch.from_pydict({"text_key": [f"t{i}" for i in range(1000)], "passage": [0] * 1000,
                                           "first_doc": range(1000), "words": [["a", "c"]] * 999 + [["b"]]})
    found = [r for part in ds._scorer(terms, 3)(iter([passages] * 2)) for r in part.to_pylist()]
    assert len(found) <= 12
    assert sorted(r["first_doc"] for r in found if r["question_id"] == 1)[-1] == 999
    assert {r["first_doc"] for r in found if r["question_id"] == 2} == {0, 1, 2}


def test_copies_ties_and_odd_texts(spark, scratch):
    documents = [(i, "same Words here") for i in range(30, 10, -1)] + [(1, None), (2, ""), (3, "…!"), (4, "हिन्दी ½ x1"),
                 (5, "w " * 450 + "end."), (5, "w " * 450 + "end."), (6, "same other")]
    questions = [(1, "SAME words?"), (2, "हिन्दी"), (3, "end"), (4, None), (5, "nowhere"), (6, "w"), (7, "same " * 900)]
    docs = spark.createDataFrame(documents, DOCUMENTS)
    asked = spark.createDataFrame(questions, "question_id bigint, text string")
    ds.update_index(docs, scratch)
    found = ds.search(ds.read_index(spark, scratch), docs, asked, f"{scratch}/work", 3).collect()
    check(found, searched(documents, questions, 3))


def test_only_new_texts_are_indexed_and_old_ones_dropped(spark, scratch):
    def index(rows):
        added = ds.update_index(spark.createDataFrame(rows, DOCUMENTS), scratch)
        return added, ds.read_index(spark, scratch).select("text_key").distinct().count()

    first = [(i, f"text {i}") for i in range(10)] + [(10, ""), (11, None), (12, "text 1")]
    assert index([]) == (0, 0)
    assert index(first) == (11, 11)
    assert index(first) == (0, 11)
    assert index([(0, "changed"), *first[1:]]) == (1, 12), "one text of twelve is stale, which is left for later"
    assert index(first[:3]) == (0, 3)
    changed = spark.createDataFrame([(0, "changed")], DOCUMENTS)
    question = spark.createDataFrame([(1, "text")], "question_id bigint, text string")
    ds.update_index(changed, scratch)
    assert ds.search(ds.read_index(spark, scratch), changed, question, f"{scratch}/work").collect() == []


def test_answers_keep_their_sources_and_are_asked_once(spark, sf_tiny, scratch):
    def model(prompts, max_tokens, system=None):
        import pandas as pd
        with open(f"{scratch}/calls", "a", encoding="utf-8") as file:
            file.writelines("call\n" for _ in prompts)
        return pd.DataFrame({"text": prompts.str[-40:], "prompt_tokens": 1, "completion_tokens": 1,
                             "error": [None] * len(prompts)})

    questions = load(spark, sf_tiny, "benchmark").count()
    for _ in range(2):
        found = jobs.document_question_answering(spark, sf_tiny, model_fn=model, root=f"{scratch}/answers").toPandas()
        assert found.question_id.nunique() == questions and found.answer.notna().all()
        assert (found.groupby("question_id").answer.nunique() == 1).all()
        assert not found.duplicated(["question_id", "rank"]).any()
        with open(f"{scratch}/calls", encoding="utf-8") as file:
            assert len(file.readlines()) == questions
