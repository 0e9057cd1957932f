"""Quality rules: plain counts, and how well a text fits a public tokenizer's vocabulary.

A tokenizer has words of ordinary text as single tokens.  Text of another kind (encoded data,
shouting, tables of fragments, the same few words again and again) shows in three measures: characters per
token, the share of characters that the vocabulary lacks and spells as bytes, and the entropy of the tokens.
What is usual differs by language, so each language has its own bands, taken from all of its documents;
documents without a language go by their script.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast
from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import run_folder, stored
from voltaic.llm.vocabularies import PIECE_VOCABULARY, groups_of_texts, vocabulary_file
from voltaic.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEATED_RUN = 3
# Entropy is that of stretches of this many tokens, so that long and short texts compare.
STRETCH = 256
# A band reaches this many times as far from the median as the quartile on that side.
REACH = 4.5
# Bands are at least this wide on each side, however alike the documents are.
CHARS_MARGIN = 0.15  # of the median
BYTES_MARGIN = 0.05
ENTROPY_MARGIN = 0.03
# Languages with fewer documents have no bands: too little to tell what is usual.
MIN_DOCUMENTS = 100

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "byte_share", "entropy")

Batches = Iterator[pa.RecordBatch]


def repeated_words(words: list[bytes], run: int = REPEATED_RUN) -> int:
    """Words that lie in a run of ``run`` words which occurs more than once, all occurrences included."""
    n = len(words) - run + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = ids[:n]
    for j in range(1, run):
        # Numbered anew after each word, so that they stay small.
        runs = np.unique(runs * len(numbers) + ids[j:j + n], return_inverse=True)[1]
    often = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for j in range(run):
        covered[j:j + n] |= often
    return int(covered.sum())


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines that repeat an earlier one, and words in repeated runs."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def script(text: str) -> str:
    """The script of most letters, such as ``latin``; ``none`` without letters."""
    seen: dict[str, int] = {}
    for c, times in Counter(text).items():
        if c.isalpha():
            name = unicodedata.name(c, "other").split()[0].split("-")[0].lower()
            seen[name] = seen.get(name, 0) + times
    return max(sorted(seen), key=seen.__getitem__, default="none")


def evenness(tokens: np.ndarray) -> float:
    """Entropy of the tokens of each stretch, as a share of what different tokens would have; the mean of all."""
    pieces = np.array_split(tokens, max(1, len(tokens) // STRETCH))
    found = []
    for piece in pieces:
        if len(piece) > 1:
            times = np.unique(piece, return_counts=True)[1]
            found.append(1 - float(times @ np.log2(times)) / (len(piece) * math.log2(len(piece))))
    return sum(found) / len(found) if found else 0.0


def _measurer(model: bytes) -> Callable[[Batches], Batches]:
    def measure(batches: Batches) -> Batches:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Control characters are spelled as bytes too, but are no foreign characters.
        foreign = np.array([pieces.is_byte(i) and int(pieces.id_to_piece(i)[3:5], 16) > 127
                            for i in range(pieces.get_piece_size())])

        def of(text: str | None, lang: str | None) -> tuple:
            if not text:
                return *(0,) * len(_COUNTS), lang or "none", None, None, None
            counts = plain_counts(text)
            tokens = np.array(pieces.encode(text, num_threads=1), np.int32)
            if not len(tokens):
                return *counts, lang or "none", None, None, None
            return (*counts, lang or script(text), counts[1] / len(tokens), float(foreign[tokens].mean()),
                    evenness(tokens))

        kinds = [pa.int64()] * len(_COUNTS) + [pa.string()] + [pa.float64()] * len(_MEASURES)
        for batch in batches:
            for part in groups_of_texts(batch):
                found = [of(t.as_py(), lang.as_py()) for t, lang in zip(part["text"], part["lang"], strict=True)]
                columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns],
                                                 ["doc_id", *_COUNTS, "band", *_MEASURES])

    return measure


def measure_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts and tokenizer measures of each text.

    ``docs`` needs ``doc_id, text, lang``; ``model`` is the content of a piece vocabulary with byte fallback.
    Returns ``doc_id``, the counts of ``plain_counts``, ``band`` (language or else script), ``chars_per_token``,
    ``byte_share`` and ``entropy``.  Null and empty texts count 0 and have no measures.
    """
    ship_package_code()
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    measures = ", ".join(f"{c} double" for c in _MEASURES)
    return docs.select("doc_id", "text", "lang").mapInArrow(
        _measurer(model), f"doc_id bigint, {counts}, band string, {measures}")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def usual_bands(measured: DataFrame, reach: float = REACH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """What is usual in each language: ``band, min_chars, max_chars, max_bytes, min_entropy``.

    Taken from all documents that pass the plain counts.
    """
    def edge(c: str, side: int, margin: Column | float) -> Column:
        middle = F.col(c)[1]
        away = F.greatest(reach * F.abs(F.col(c)[1 + side] - middle), F.lit(margin))
        return middle + side * away

    return (measured.where(~base_failed()).groupBy("band")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c) for c in _MEASURES])
            .where(F.col("n") >= min_documents)
            .select("band", edge("chars_per_token", -1, CHARS_MARGIN * F.col("chars_per_token")[1]).alias("min_chars"),
                    edge("chars_per_token", 1, CHARS_MARGIN * F.col("chars_per_token")[1]).alias("max_chars"),
                    edge("byte_share", 1, BYTES_MARGIN).alias("max_bytes"),
                    edge("entropy", -1, ENTROPY_MARGIN).alias("min_entropy")))


def judge_quality(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: false if the plain counts fail or a measure is outside its band.

    Languages without bands are judged by the plain counts alone.
    """
    usual = (F.col("chars_per_token").between(F.col("min_chars"), F.col("max_chars"))
             & (F.col("byte_share") <= F.col("max_bytes")) & (F.col("entropy") >= F.col("min_entropy")))
    return (measured.join(bounded_broadcast(bands), "band", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))))


def quality_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, measures and verdict of every document.

    The vocabulary is read from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
    """
    with open(vocabulary_file(PIECE_VOCABULARY, tokenizer_dir), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    measured = stored(measure_quality(docs, model), run_folder(spark, "quality"), "measured")
    return judge_quality(measured, stored(usual_bands(measured), run_folder(spark, "quality"), "bands")).select(
        "doc_id", "n_words", *_COUNTS[1:], "base_failed", "kept", *_MEASURES, "band")
