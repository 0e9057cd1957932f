"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    ngram_join,
    secrets,
    token_counts,
    toxicity,
    vector_search,
    web_archive,
)
from voltaic.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns that operators use inside, to see that clashes do no harm.
CLASHES = {"tokens": 1, "text_key": "x", "score": 0.5, "size": 3, "secrets": "none", "extra": 2}


def documents(spark, texts, clashes=True, **columns):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name, value in (CLASHES if clashes else {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def near_copy(rng, base, edits):
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"x{rng.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def copies():
    """Groups of copies with edits, some unrelated texts, and odd ones."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, 80)) for _ in range(20)]
    for _ in range(3):
        base = words(rng, 120)
        texts += [" ".join(near_copy(rng, base, rng.randrange(6))) for _ in range(25)]
        texts += [" ".join(base[:n]) for n in (60, 90, 100, 110)]
    return [*texts, None, "", " \t\n", "one", "One", "two words", "two  WORDS", texts[0].upper(), "é" * 3000]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_components(texts):
    sets, of = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and of[i] != of[j] and 100 * len(a & b) >= 80 * len(a | b):
                    low, high = sorted((of[i], of[j]))
                    of = [low if x == high else x for x in of]
                    changed = True
    return sets, of


def test_near_duplicates_match_all_pairs(spark, copies):
    sets, of = brute_components(copies)
    got = {r["doc_id"]: r for r in ngram_join.near_duplicates(documents(spark, copies)).collect()}
    assert len(got) == len(copies)
    assert [got[i]["n_shingles"] for i in range(len(copies))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(copies))] == of


def test_short_text_links_to_a_longer_copy(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        # 63 shingles, all among the 78 of the longer text.
        base = words(rng, 67)
        texts += [" ".join(base), " ".join(base + words(rng, 15))]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert ngram_join.near_duplicates(documents(spark, ["a"]).where("false")).count() == 0
    twice = documents(spark, ["a b c", "d", None])
    got = ngram_join.near_duplicates(twice.unionByName(twice)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(i, i) for i in (0, 0, 1, 1, 2, 2)]


def test_sampled_overlap_bound():
    need, n, p = ngram_join.least_shared(), ngram_join.SAMPLE, 0.8
    assert sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(need)) <= ngram_join.MISS


def test_components_follow_long_paths(spark, scratch):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), scratch)
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[20] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, []),
           (None, [1.0] * 16), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<float>")
    got = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = u @ u[q]
        scores[q] = -9
        best = set(np.lexsort((np.arange(1500), -scores))[:5])
        assert len(got[q]) == 5
        assert all(abs(s - scores[v]) < 1e-12 for v, s in got[q])
        hits += len(best & {v for v, _ in got[q]})
    assert hits >= 0.9 * 30 * 5
    assert got[0][0][0] == 20
    assert vector_search.nearest(df.where("vec_id = 2001"), F.lit(True)).count() == 0


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(1)
    a, b = rng.random(7), rng.random(5)
    order = [a[i] + b[j] for i, j in vector_search.nearest_cells(a, b)]
    assert len(order) == 35
    assert order == sorted(order)


# Invented credentials in many positions, also broken and overlapping ones.
SECRETS = [
    'x password = "hunter2hunter2" y', "TOKEN:abc", "secret=token:abcdefgh", "api_key='k1234567' apikey=zzzzzzz",
    "AKIA" + "B" * 16 + " AKIAshort", "é " + "0123456789abcdef" * 2, "a" * 23 + " " + "b" * 24, None, "",
    "password=secret=AKIA" + "Z" * 20, "ghp_" + "Zk" * 20, "no secrets here", "-----BEGIN RSA PRIVATE KEY-----",
]


def brute_secrets(text):
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_plain_scan(spark):
    found = secrets.find_secrets(documents(spark, SECRETS).drop("secrets")).orderBy("doc_id")
    rows = found.withColumn("clean", secrets.redact("text", "secrets")).collect()
    for row, text in zip(rows, SECRETS, strict=True):
        base = [(s["start"], s["rank"], s["end"]) for s in row["secrets"] if s["rank"] < 3]
        assert base == brute_secrets(text)
        assert not brute_secrets(row["clean"])
    assert [s["kind"] for s in rows[10]["secrets"]] == ["github"]
    assert rows[11]["clean"] == SECRETS[11]


def test_long_logins_in_addresses_are_found(spark):
    # Made-up credentials.
    login = "://" + "u" * 300 + ":" + "Zk" * 500 + "@"
    texts = [f"see https{login}host.example/x", "https://host.example:80/a@b"]
    found = secrets.find_secrets(documents(spark, texts).drop("secrets")).orderBy("doc_id").withColumn(
        "clean", secrets.redact("text", "secrets")).collect()
    assert [r["clean"] for r in found] == ["see https[secret]host.example/x", texts[1]]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    (clause,) = secrets.trigram_query("(token|api_?key)=x*")
    assert clause == {frozenset({"tok", "oke", "ken", "en="}), frozenset({"api", "pik", "ike", "key", "ey="}),
                      frozenset({"api", "pi_", "i_k", "_ke", "key", "ey="})}


def test_benchmark_hits_match_all_windows(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (30, 12, 10, 9, 4, 1)]
    texts = [" ".join(words(rng, 100)) for _ in range(10)]
    for item in items:
        at = rng.randrange(5)
        texts.append(" ".join(words(rng, 40) + item[at % len(item):] + words(rng, 30)))
        texts.append("Start, " + " - ".join(item).upper() + "! End")
    texts += [" ".join(items[0] + items[0][:11]), " ".join(items[0][:9]), None, "", "...", " ".join(items[4] * 3)]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (0, " ".join(items[0]))]
    got = {r["doc_id"]: r for r in decontamination.find_benchmark_text(
        documents(spark, texts), spark.createDataFrame(bench, "item_id bigint, text string")).collect()}

    def split(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for i, text in enumerate(texts):
        mine, hit, ids = split(text), set(), set()
        for item, other in bench:
            other = split(other)
            n = min(10, len(other))
            windows = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)} if n else set()
            for k in range(len(mine) - n + 1):
                if tuple(mine[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(mine), len(hit), sorted(ids)), text


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 300))), "en", rng.choice(["a", "b", "b", "b", None]), 0)
            for i in range(800)]
    rows += [(900, None, None, "empty", None), (901, "", None, "a", 0), rows[0]]
    df = spark.createDataFrame(rows, DOCS)
    first = mixing.mix_sources(df).collect()
    assert len(first) == len(rows)
    again = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in first) == sorted((r["doc_id"], r["taken"]) for r in again)
    for source in {r["source"] for r in first}:
        mine = [r for r in first if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 0.01 * mine[0]["target"] + 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in mine)
    assert mixing.mix_sources(df.where("false")).count() == 0


def test_targets_reshare_the_excess(spark):
    sizes = {"a": 1000, "b": 10, "c": 100, "d": 500, None: 40}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    weight = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    want, free, left = {}, set(sizes), sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    want |= {s: weight[s] * level for s in free}
    assert got == pytest.approx(want)


def test_toxicity_learns_where(spark):
    rng = random.Random(8)
    texts, toxic = [], []
    for i in range(600):
        lines = [" ".join(f"ba{rng.randrange(300)}lu" for _ in range(8)) for _ in range(6)]
        if i % 3 == 0:
            lines[rng.randrange(6)] += f" grobian{rng.randrange(50)}"  # an invented swear word with endings
        texts.append(". ".join(lines))
        toxic.append(i % 3 == 0)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    docs = documents(spark, [*texts, None, "", "x" * 50_000]).drop("score")
    model = toxicity.train(docs, labels)
    rows = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert len(rows) == 603
    held = [r for r in docs.where(toxicity.held_out()).select("doc_id").collect() if r["doc_id"] < 600]
    right = sum((rows[r["doc_id"]]["toxicity"] >= 0.5) == toxic[r["doc_id"]] for r in held)
    assert right >= 0.97 * len(held)
    for row in rows[:600]:
        for s in row["toxic_sentences"]:
            assert "grobian" in row["text"][s["start"]:s["end"]]
    assert [r["toxicity"] for r in rows[600:]] == [0, 0, 0]


def test_language_held_out(spark):
    rng = random.Random(6)
    stock = {"aa": "kalo mira tuvo senda", "bb": "ströp klüg wand echt", "cc": "ziox quet plon vrik"}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(stock))
        parts = stock[lang].split()
        rows.append((i, " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(40)), lang))
    rows += [(400, None, "aa"), (401, "123 !?", "bb"), (402, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_language(docs, language.learn_dictionaries(docs)).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[:300]) >= 285
    assert {got[i]["lang_pred"] for i in (400, 401, 402)} == {"und"}
    assert language.identify_language(docs, {}).where("lang_pred != 'und'").count() == 0


def test_licenses_survive_edits(spark):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100).split()
    changed = mit[:10] + ["kindly"] + mit[10:30] + mit[32:]
    texts = ["a b c " + " ".join(changed) + " d e", "Licensed under the Apache\nLicense, VERSION 2.0. More",
             " ".join(mit[:12]), None, "", "the license"]
    got = [r["licenses"] for r in licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[m["license"] for m in x] for x in got] == [["MIT"], ["Apache-2.0"], [], [], [], []]
    assert (got[0][0]["start"], got[0][0]["end"]) == (3, 3 + len(changed))
    assert 0.9 < got[0][0]["coverage"] < 1


def test_related_licenses_keep_their_names(spark):
    gnu = ("This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} "
           "License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your "
           "option) any later version.")
    commons = "This work is licensed under a Creative Commons {} License."
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100)
    cases = [
        (gnu.format(";", "General Public", ";", "2"), ["GPL-2.0"]),
        (gnu.format(":", "General Public", ",", "3"), ["GPL-3.0"]),
        (gnu.format(":", "Affero General Public", ",", "3"), ["AGPL-3.0"]),
        (gnu.format(";", "Lesser General Public", ";", "2.1").replace("program", "library"), ["LGPL-2.1"]),
        (gnu.format(":", "General Public", ",", "9"), []),
        (commons.format("Attribution 4.0 International"), ["CC-BY-4.0"]),
        (commons.format("Attribution-NonCommercial 4.0 International"), ["CC-BY-NC-4.0"]),
        (commons.format("Attribution Non-Commercial 4.0 International"), ["CC-BY-NC-4.0"]),
        (commons.format("Attribution-ShareAlike 3.0 Unported"), ["CC-BY-SA-3.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Released under the BSD License.", ["BSD"]),
        ("Released under the Acme License.", []),
        ("Released under an MIT License.", ["MIT"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was "
         "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        (mit, ["MIT"]),
        (mit.replace(", subject to the following conditions:", "."), ["MIT-0"]),
    ]
    got = licenses.find_licenses(documents(spark, [t for t, _ in cases])).orderBy("doc_id").collect()
    for (text, names), row in zip(cases, got, strict=True):
        assert sorted(m["license"] for m in row["licenses"]) == sorted(names), text
    assert (got[0]["licenses"][0]["start"], got[0]["licenses"][0]["end"]) == (0, len(cases[0][0].split()))


def test_every_template_names_itself(spark):
    got = licenses.find_licenses(documents(spark, [t for _, t in licenses.TEMPLATES])).orderBy("doc_id").collect()
    assert [[m["license"] for m in r["licenses"]] for r in got] == [[n] for n, _ in licenses.TEMPLATES]


def test_token_counts_add_up(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"abab": 258}
    rows = [(0, "abab ab\nab é", [0, 2, 8]), (1, "ab", None), (2, None, [5]), (3, "", []), (4, "éa", [99, 1, 1])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, begins array<int>")
    got = {r["doc_id"]: r for r in token_counts.count_tokens(df, ranks).collect()}
    for r in got.values():
        assert sum(s["n_tokens"] for s in r["sections"]) == r["n_tokens"]
    # "abab" is one token; it crosses the boundary at 2 and counts where it begins.
    assert [s["n_tokens"] for s in got[0]["sections"]][:2] == [1, got[0]["n_tokens"] - 1 - got[0]["sections"][2]["n_tokens"]]
    assert [s["start"] for s in got[4]["sections"]] == [0, 2, 3]
    assert token_counts.count_tokens(df.drop("begins"), ranks).where("doc_id = 0").first()["sections"][1]["start"] == 8


def test_archive_round_trip(spark, scratch):
    html = ["<p>ä\r\n\r\nWARC/1.1</p>", "same", "same", None, "", "x" * 200_000, "same"]
    urls = ["http://b.example.com/x?q=1", "https://a.example.com/", None, "no url\r\nX: y", "http://[", "", "http://b.example.com/x?q=1"]
    rows = [(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = web_archive.write_archive(pages, scratch)
    got = {r["page_id"]: r for r in web_archive.read_archive(index, scratch).collect()}
    assert len(got) == len(rows)
    assert {i: r["refers_to"] for i, r in got.items()} == {0: None, 1: None, 2: 1, 3: None, 4: 3, 5: None, 6: 1}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        source = got[i]["refers_to"] if got[i]["record_type"] == "revisit" else i
        assert bytes(got[source]["payload"]) == data
        assert len(got[i]["payload_digest"]) == 32
    found = web_archive.find_captures(index, scratch, urls[0])
    assert sorted(r["page_id"] for r in found) == [0, 6]
    first = next(r for r in found if r["page_id"] == 0)
    assert base64.b32decode(first["payload_digest"]) == hashlib.sha1(html[0].encode()).digest()
    assert web_archive.read_archive(web_archive.write_archive(pages.where("false"), f"{scratch}/none"), f"{scratch}/none").count() == 0
