"""Aligned tokens of two tokenizers against a plain walk over both.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from voltaic.llm import token_alignment, token_counts, vocabularies

TEXTS = [
    "The cat's hat, unbelievably, costs 1234 €.", "The cat's hat, unbelievably, costs 1234 €.", None, "", " ", "\n\n",
    "Straße und Ärger\nin  zwei   Zeilen\t!", "日本語のテキスト 🙂", "<|endoftext|> and </s> and <0x41> are plain text",
    "a▁b is not given back by the second side", "x" * 5000 + " " + "hat " * 3000, " lead", "trail ",
    "blanks" + " " * 30000 + "between" + "\n" * 20000,
]


@pytest.fixture(scope="module")
def sides():
    ranks = vocabularies.read_byte_vocabulary(vocabularies.vocabulary_file(vocabularies.BYTE_VOCABULARY))
    with open(vocabularies.vocabulary_file(vocabularies.PIECE_VOCABULARY), "rb") as file:
        return ranks, file.read()


def plain_groups(text, ranks, model):
    """Groups of (A ids, B ids), found by walking both token lists."""
    if not text:
        return []
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    a_bytes, b_bytes = {i: t for t, i in ranks.items()}, vocabularies.piece_bytes(pieces)
    a, b = vocabularies.byte_encoder(ranks)(" " + text), pieces.encode(text)
    if b"".join(b_bytes[i] for i in b) != f" {text}".encode():
        return []
    a_ends = set(np.cumsum([len(a_bytes[i]) for i in a]).tolist())
    common = a_ends & set(np.cumsum([len(b_bytes[i]) for i in b]).tolist())
    out = []
    for side, (ids, names) in enumerate(((a, a_bytes), (b, b_bytes))):
        at, group, groups = 0, [], []
        for i in ids:
            at += len(names[i])
            group.append(i)
            if at in common:
                groups.append(group)
                group = []
        out.append(groups)
    return list(zip(*out, strict=True))


def test_alignment_matches_a_plain_walk(spark, sides):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)],
                               "doc_id bigint, text string, n_a int, a_ids string").repartition(3)
    aligned = token_alignment.align_tokens(df, *sides).cache()
    got = {r["doc_id"]: r for r in
           token_alignment.summarize(aligned, token_alignment.count_links(aligned).toArrow()).collect()}
    assert len(got) == len(TEXTS)
    want = [plain_groups(t, *sides) for t in TEXTS]
    assert sum(map(bool, want)) > 8 and not want[9]
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, groups in enumerate(want):
        row = got[i]
        assert row["n_a"] == sum(len(a) for a, _ in groups) and row["n_b"] == sum(len(b) for _, b in groups)
        assert row["n_groups"] == row["n_links"] == len(groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in links)
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row["groups_sha256"] == (hashlib.sha256(spelled.encode()).hexdigest() if groups else "")


def test_alignment_of_an_empty_table(spark, sides):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = token_alignment.align_tokens(empty, *sides)
    assert token_alignment.summarize(aligned, token_alignment.count_links(aligned).toArrow()).collect() == []


def test_long_texts_merge_in_stretches():
    rng = np.random.default_rng(3)
    ends = np.arange(1, 20001)
    a, b = (np.append(np.sort(rng.choice(ends[:-1], n, replace=False)), 20000) for n in (9000, 4000))
    a_links, b_links = token_alignment.merge_ends(a, b, np.array([7, 20000]))
    assert (a[a_links] == b[b_links]).all() and set(a[a_links]) == set(a) & set(b)


def test_both_forms_of_the_byte_vocabulary_agree(sides):
    ranks = vocabularies.read_ranks(vocabularies.vocabulary_file(vocabularies.BYTE_RANKS))
    assert sides[0] == ranks


def test_very_long_white_space(spark, sides):
    """Runs of white space beyond what the splitter takes; shorter ones are encoded both ways."""
    encode = vocabularies.byte_encoder(sides[0])
    short = "a" + " \n" * 5500 + " b" + "\t" * 12000 + "c" + "  " * 6000
    pieces = tiktoken.Encoding("plain", pat_str=vocabularies.PATTERN, mergeable_ranks=sides[0],
                                            special_tokens={})
    assert encode(short) == pieces.encode_ordinary(short)
    df = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b\n" + "\n" * 1_000_000)], "doc_id bigint, text string")
    row = token_counts.count_tokens(df, sides[0]).first()
    assert row["n_tokens"] == sum(s["n_tokens"] for s in row["sections"]) > 0
    assert os.environ["TOKENIZER_DIR"]
