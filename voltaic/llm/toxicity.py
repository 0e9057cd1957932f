"""Toxicity by multiple-instance learning: which documents, and which sentences in them.

Labels say that a document is toxic, not where.  A document is taken as a bag of
sentences and is toxic if at least one of them is: its score is the noisy-or of its
sentence scores, ``1 - prod(1 - p)``.  Training this against document labels teaches
the sentence scores, which then locate the offending sentences.

Features are five-byte pieces of words, which catch stems in languages that inflect
or compound.  Only pieces that are clearly more frequent in toxic documents
count; a sentence without any scores 0, so long clean texts don't add up to toxic ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.sources.tables import read_table

# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
BITS = 20
PIECE = 5
MAX_FEATURES = 4096
# Toxic documents with a piece, times the log of how much more frequent it is in them.
MIN_EVIDENCE = 8
STEPS = 200
# Sentences below this probability say nothing; thousands of them would add up.
FAINT = 0.1

_ALL = np.arange(256)
_PLAIN = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL)
_PLAIN = np.where((_ALL < 128) & ~(((_PLAIN >= 97) & (_PLAIN <= 122)) | ((_ALL >= 48) & (_ALL <= 57))),
                  32, _PLAIN).astype(np.uint8)
_ENDS = np.isin(_ALL, [ord(c) for c in ".!?\n"])


def _features(data: np.ndarray) -> np.ndarray:
    """One feature per position: the five bytes that begin there."""
    text = _PLAIN[data].astype(np.uint64)
    n = max(0, len(text) - PIECE + 1)
    packed = np.zeros(n, np.uint64)
    for j in range(PIECE):
        packed |= text[j:j + n] << np.uint64(8 * j)
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def _evidence(text: str | None, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (sentence, feature) pairs of a text, and its bytes.

    ``chosen`` gives each feature's number, or -1 for those that don't count.  A piece
    may begin with the mark that ends the sentence before it; others that cross a mark are left out.
    """
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    number = chosen[_features(data)]
    at = np.flatnonzero(number >= 0)
    if not len(at):
        return at, at, data
    ends = np.flatnonzero(_ENDS[data])
    sentence = np.searchsorted(ends, at + PIECE - 1)
    whole = sentence == np.searchsorted(ends, at + 1)
    pairs = np.unique(sentence[whole] * len(chosen) + number[at[whole]])
    return pairs // len(chosen), pairs % len(chosen), data


class Model:
    """Weights of the chosen features and the bias of a sentence."""

    def __init__(self, chosen: np.ndarray, weights: np.ndarray, bias: float):
        self.chosen, self.weights, self.bias = chosen, weights, bias

    def sentences(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sentences with evidence, their probabilities, and the text's bytes."""
        sentence, feature, data = _evidence(text, self.chosen)
        if not len(sentence):
            return sentence, np.empty(0), data
        ids, place = np.unique(sentence, return_inverse=True)
        z = self.bias + np.bincount(place, self.weights[feature])
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return ids[p >= FAINT], p[p >= FAINT], data


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit by gradient steps on the likelihood of the document labels."""
    size = 1 << BITS
    chosen = np.full(size, -1, np.int64)
    counts = np.zeros((2, size))
    everything = np.arange(size)
    for text, y in zip(texts, toxic, strict=True):
        counts[int(y), np.unique(_evidence(text, everything)[1])] += 1
    totals = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    rates = (counts + 0.5) / (totals[:, None] + 1)
    gain = np.log(rates[1] / rates[0])
    clear = np.flatnonzero((counts[1] * gain >= MIN_EVIDENCE) & (gain > np.log(4)))
    best = clear[np.argsort(-gain[clear] * counts[1][clear], kind="stable")][:MAX_FEATURES]
    chosen[best] = np.arange(len(best))
    weights, bias = gain[best] / 2, -2.0

    doc, bag, feature, bags = [], [], [], 0
    for i, text in enumerate(texts):
        sentence, f, _ = _evidence(text, chosen)
        if len(sentence):
            ids, place = np.unique(sentence, return_inverse=True)
            doc.append(np.full(len(ids), i))
            bag.append(bags + place)
            feature.append(f)
            bags += len(ids)
    if not bags:
        return Model(chosen, weights, bias)
    doc, bag, feature = map(np.concatenate, (doc, bag, feature))
    theta = np.append(weights, bias)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        z = theta[-1] + np.bincount(bag, theta[feature], bags)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))[doc]
        slope = np.where(toxic[doc] > 0, -p * clean / np.maximum(1 - clean, 1e-9), p)
        g = np.append(np.bincount(feature, slope[bag], len(weights)), slope.sum()) / len(texts)
        g[:-1] += 1e-4 * theta[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta = theta - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(chosen, theta[:-1], float(theta[-1]))


def held_out() -> Column:
    """A fifth of all documents, by id, is kept for measuring; rows without id are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Conflicting labels of a document count as toxic; null labels are ignored.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for y in (0, 1)]
    # Two bounded samples, so the broadcast is bounded too.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .orderBy("doc_id", "text").collect())
    return fit([r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows], float))


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spans(ids: np.ndarray, p: np.ndarray, data: np.ndarray) -> list[dict]:
        bad = ids[p >= 0.5]
        if not len(bad):
            return []
        ends = np.append(np.flatnonzero(_ENDS[data]) + 1, len(data) - 1)
        begins = np.append(1, ends[:-1])
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80)) - 1  # without the leading space
        last = int(chars[len(data) - 1])
        return [{"start": int(chars[begins[min(i, len(ends) - 1)]]),
                 "end": min(last, int(chars[ends[min(i, len(ends) - 1)]])), "score": float(s)}
                for i, s in zip(bad, p[p >= 0.5], strict=True)]

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.sentences(t.as_py()) for t in batch["text"]]
            scores = [float(1 - np.prod(1 - p)) for _, p, _ in found]
            columns = [c for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array([spans(*f) for f in found], kind)],
                [*columns, "toxicity", "toxic_sentences"])

    return score


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` (spans in characters with their score).

    All columns of ``docs`` stay; earlier columns of these two names are replaced.  Null
    and empty texts score 0, repeated rows the same.
    """
    ship_package_code()
    docs = docs.drop("toxicity", "toxic_sentences")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scorer(model), f"{fields}, toxicity double, "
                           "toxic_sentences array<struct<start:int,end:int,score:double>>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = train(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
