"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each language gets a
raw-content zstandard dictionary of sample texts; a document is compressed with
every one of them, and the smallest result names its language.  When the
smallest two are nearly equal, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.sources.tables import read_table

UNKNOWN = "und"
# Sample texts per language and size of its dictionary; both bound what is learned from.
SAMPLE_TEXTS = 128
DICTIONARY_BYTES = 128 << 10
# Texts are compressed in blocks of this size, so that a long text can't replace
# the dictionary as its own context.
BLOCK = 4 << 10
LEVEL = 3
NARROW = 0.01

# Marks are parts of letters: vowel signs, accents.
_NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str) -> bytes:
    """Words alone, in lower case: digits, signs and layout say little about a language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode() if _LETTER.search(text) else b""


def held_out() -> Column:
    """A third of all documents, by id, is kept for measuring; rows without id are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text per language, from ``doc_id, text, lang``.

    A hash spreads each language's documents over ``SAMPLE_TEXTS`` drawers, and each drawer
    gives one; that takes no more than a sum per language, however many documents it has.
    Of a text longer than a dictionary, a piece of that length from a place chosen by hash is used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()
                       & (F.length("text") > 0))
    spread = F.xxhash64("doc_id")
    spare = F.greatest(F.length("text") - DICTIONARY_BYTES, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(spread, spare) + 1).cast("int"), F.lit(DICTIONARY_BYTES))
    picked = (known.groupBy("lang", F.pmod(spread, F.lit(SAMPLE_TEXTS)).alias("drawer"))
              .agg(F.min(F.struct(spread.alias("h"), "doc_id"))["doc_id"].alias("doc_id")).drop("drawer"))
    rows = (known.join(picked, ["lang", "doc_id"]).select("lang", "doc_id", piece.alias("text"))
            .orderBy("lang", "doc_id", "text").collect())
    out: dict[str, list[bytes]] = {}
    share = DICTIONARY_BYTES // SAMPLE_TEXTS
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(_letters(row["text"]))
    for lang, parts in texts.items():
        each = max(share, DICTIONARY_BYTES // len(parts))
        out[lang] = [p[:each] for p in parts]
    return {lang: b" ".join(parts) for lang, parts in _without_strays(out).items()}


def _coder(sample: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False)


def _without_strays(samples: dict[str, list[bytes]]) -> dict[str, list[bytes]]:
    """Samples without texts that another language's samples compress better: wrong labels
    and mixtures.  A text is measured against its own language without itself."""
    coders = {lang: _coder(b" ".join(parts)) for lang, parts in samples.items()}

    def fits(lang: str, i: int) -> bool:
        parts = samples[lang]
        own = len(_coder(b" ".join(parts[:i] + parts[i + 1:])).compress(parts[i]))
        return all(own <= len(c.compress(parts[i])) for other, c in coders.items() if other != lang)

    kept = {lang: [p for i, p in enumerate(parts) if len(parts) == 1 or fits(lang, i)]
            for lang, parts in samples.items()}
    return {lang: parts or samples[lang] for lang, parts in kept.items()}


def _classifier(samples: dict[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {lang: _coder(sample) for lang, sample in sorted(samples.items())}

        def of(text: str | None) -> tuple[str, float, bool]:
            data = _letters(text or "")
            if not data or not coders:
                return UNKNOWN, 0.0, True
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in coders.items())
            if len(sizes) == 1:
                return sizes[0][1], 1.0, False
            margin = 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], min(1.0, 0.5 + 5 * margin), margin < NARROW

        for batch in batches:
            found = [of(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([f[k] for f in found], t)
                                    for k, t in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang_pred", "score", "rejected"])

    return classify


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` per document.

    Null texts and texts without letters are ``und``.  The score is 0.5 for a tie and rises
    with the margin between the best two; equal sizes go to the first language by name.  Repeated rows
    each get the same result.
    """
    ship_package_code()
    return docs.select("doc_id", "text").mapInArrow(
        _classifier(samples), "doc_id bigint, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    found = identify_language(docs, learn_dictionaries(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
