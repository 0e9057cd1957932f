"""Token counts per section from one encoding of the whole document.

Encoding each section on its own gives other tokens than the whole text has.  Here a
document is encoded once; the tokens' positions follow from their lengths, and an
interval join gives each token to a section.  A token that crosses a boundary belongs to the
section that holds its first byte, so the counts of the sections always add up to that of the
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.vocabularies import BYTE_RANKS, byte_encoder, read_ranks, vocabulary_file
from voltaic.sources.tables import read_table

_SECTION = pa.list_(pa.struct([("start", pa.int32()), ("n_tokens", pa.int32())]))


def attribute(starts: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens per section, given where tokens and sections begin (both ascending, sections from 0)."""
    return np.bincount(np.searchsorted(sections, starts, side="right") - 1, minlength=len(sections))


def _counter(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)

        def of(text: str, begins: list[int] | None) -> tuple[int, list[dict]]:
            sizes = lengths[np.array(encode(text), np.int64)]
            if begins is None:
                places = line_starts(text)
            else:
                # From characters to bytes; a character begins at every byte that continues none.
                data = np.frombuffer(text.encode(), np.uint8)
                chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                places = np.unique(chars[np.clip([0, *begins], 0, len(chars) - 1)])
            counts = attribute(np.cumsum(sizes) - sizes, places)
            return len(sizes), [{"start": int(s), "n_tokens": int(n)} for s, n in zip(places, counts, strict=True)]

        for batch in batches:
            begins = batch["begins"].to_pylist() if "begins" in batch.schema.names else [None] * len(batch)
            found = [of(t.as_py() or "", b) for t, b in zip(batch["text"], begins, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], _SECTION)],
                ["doc_id", "n_tokens", "sections"])

    return count


def line_starts(text: str) -> np.ndarray:
    """Where each line of a text begins, in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(0, np.flatnonzero(data == 10) + 1)


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of each document and of its sections.

    ``docs`` needs ``doc_id, text``.  With ``begins``, an array of the characters at which sections
    begin, in any order, sections are those; without it, or where it is null, they are lines.  The first
    section begins at 0 in any case; repeated begins count once.  Null and empty texts have one
    section without tokens.  Returns ``doc_id, n_tokens, sections`` (start in UTF-8 bytes, n_tokens).
    """
    ship_package_code()
    return docs.select([c for c in ("doc_id", "text", "begins") if c in docs.columns]).mapInArrow(
        _counter(ranks), "doc_id bigint, n_tokens bigint, sections array<struct<start:int,n_tokens:int>>")


def tokens_by_line(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and each of its lines.

    The vocabulary is read from ``tokenizer_dir``, by default the folder that the environment variable
    TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, ranks)
