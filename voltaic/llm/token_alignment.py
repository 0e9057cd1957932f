"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text's bytes at their own places.  Where both cut at the same byte,
the two tokens that end there are linked, and the text falls into groups: the fewest
tokens of either side that stand for the same bytes.

The token ends of all texts of a batch are merged in lockstep.  One state vector holds a
pointer into either side for each text; a step advances, for every text at once, the
pointer whose token ends first, or both where they end together.  That is a link and a
cut.  Finished texts leave the vector.  A long text takes part as several stretches, which is
exact because tokens that end at the same byte always fall into the same one; so one long
text doesn't hold up a batch.

Linked tokens end alike, so the shorter one is the end of the longer.  A token has no more
ends than bytes, so two vocabularies have fewer possible pairs than bytes in all their tokens:
under a million, whatever the corpus.  That bounds the table of pair counts that every task gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import bound_batches, run_folder, stored
from voltaic.llm.vocabularies import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    byte_encoder,
    groups_of_texts,
    piece_bytes,
    read_byte_vocabulary,
    vocabulary_file,
)
from voltaic.sources.tables import read_table

# Bytes of text that one pointer pair of the state vector works through, at most.
STRETCH = 1024

_LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
ALIGNMENT = "doc_id bigint, " + ", ".join(f"{c} binary" for c in _LISTS)

Batches = Iterator[pa.RecordBatch]


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A and B tokens that end together.

    All three arrays hold ascending places on one axis, on which texts follow each other.
    """
    none = np.empty(0, np.int64)
    if not len(text_ends):
        return none, none
    bounds = np.union1d(text_ends, np.arange(STRETCH, text_ends[-1], STRETCH))
    stops = np.stack([np.searchsorted(ends, bounds, side="right") for ends in (a_ends, b_ends)])
    # Rows: next A token, next B token, where A stops, where B stops.
    state = np.concatenate([np.concatenate([np.zeros((2, 1), np.int64), stops[:, :-1]], axis=1), stops])
    a_links, b_links = [none], [none]
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.shape[1]:
            break
        ahead = a_ends[state[0]] - b_ends[state[1]]
        a_links.append(state[0][ahead == 0])
        b_links.append(state[1][ahead == 0])
        state[0] += ahead <= 0
        state[1] += ahead >= 0
    # Links never cross, so both sides sorted pair up again.
    return np.sort(np.concatenate(a_links)), np.sort(np.concatenate(b_links))


def _pack(values: np.ndarray, counts: np.ndarray | list[int]) -> pa.Array:
    """Lists of whole numbers, one after the other in ``values``, as four little-endian bytes each."""
    ends = np.append(0, np.cumsum(counts)).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(counts),
                                 [None, pa.py_buffer(ends), pa.py_buffer(values.astype("<i4"))])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and where each row's begin (one place more than rows)."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, "<i4", (ends[-1] - ends[0]) // 4, ends[0]) if data else np.empty(0)
    return values.astype(np.int64), (ends - ends[0]) // 4


def _aligner(ranks: dict[bytes, int], model: bytes) -> Callable[[Batches], Batches]:
    def align(batches: Batches) -> Batches:
        encode = byte_encoder(ranks)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        b_bytes = piece_bytes(pieces)
        a_length, b_length = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(t) for t in b_bytes])
        a_length[list(ranks.values())] = [len(t) for t in ranks]

        def tokens(text: str | None) -> tuple[list[int], list[int]]:
            if not text:
                return [], []
            b = pieces.encode(text, num_threads=1)
            # Side A has a token for every byte, so it always gives the text back.
            same = b"".join(map(b_bytes.__getitem__, b)) == f" {text}".encode()
            return (encode(f" {text}"), b) if same else ([], [])

        for batch in batches:
            for part in groups_of_texts(batch):
                found = [tokens(t.as_py()) for t in part["text"]]
                n_a, n_b = ([len(f[side]) for f in found] for side in (0, 1))
                a, b = (np.concatenate([np.array(f[side], np.int64) for f in found]) for side in (0, 1))
                a_ends, b_ends = np.cumsum(a_length[a]), np.cumsum(b_length[b])
                last = np.cumsum(n_a)
                a_links, b_links = merge_ends(a_ends, b_ends, np.unique(a_ends[last[last > 0] - 1]))
                groups = np.diff(np.searchsorted(a_links, last), prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], _pack(a, n_a), _pack(b, n_b), _pack(np.diff(a_links, prepend=-1), groups),
                     _pack(np.diff(b_links, prepend=-1), groups)], ["doc_id", *_LISTS])

    return align


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Tokens of each text by two tokenizers, and the groups in which they stand for the same bytes.

    ``docs`` needs ``doc_id, text``.  Side A is the byte-level vocabulary ``ranks``, side B the piece model
    ``model`` (the file's content), which puts a blank before the text; A gets that blank too.  Returns
    ``doc_id, a_ids, b_ids, a_sizes, b_sizes``: all tokens in order, and how many of them each group
    takes.  These lists are packed as four little-endian bytes per number (``unpack``), which Spark passes on
    without touching each one.  Null and empty texts have none, nor has a text that a side doesn't give back byte for
    byte.  Every row gets its own result, repeated ones too.
    """
    ship_package_code()
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_aligner(ranks, model), ALIGNMENT)


def _linked(batch: pa.RecordBatch) -> np.ndarray:
    """The pairs of last tokens of all groups of a batch, as one number each."""
    a, b, a_sizes, b_sizes = (unpack(batch[c])[0] for c in _LISTS)
    return a[np.cumsum(a_sizes) - 1] << 32 | b[np.cumsum(b_sizes) - 1]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a_id, b_id, links``."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            pairs, times = np.unique(_linked(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                 pa.array(times.astype(np.int64))], ["a_id", "b_id", "links"])

    ship_package_code()
    return (aligned.mapInArrow(count, "a_id int, b_id int, links bigint")
            .groupBy("a_id", "b_id").agg(F.sum("links").alias("links")))


def spell_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray,
                 spelled: np.ndarray) -> bytes:
    """A text's groups as ``a1,a2|b1;a3|b2,b3``; ``spelled`` has each id before a comma, a bar and a semicolon."""
    a_stop, b_stop = np.cumsum(a_sizes), np.cumsum(b_sizes)
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_signs, b_signs = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_signs[a_stop - 1], b_signs[b_stop - 1] = 1, 2
    order[np.arange(len(a_ids)) + np.repeat(b_stop - b_sizes, a_sizes)] = 3 * a_ids + a_signs
    order[np.arange(len(b_ids)) + np.repeat(a_stop, b_sizes)] = 3 * b_ids + b_signs
    return b"".join(spelled[order].tolist())[:-1]


def summarize(aligned: DataFrame, counts: pa.Table) -> DataFrame:
    """Figures of each text's alignment, with how common its links are in the whole corpus.

    ``counts`` is the content of ``count_links``.  A link is a best one if no other A token is linked
    more often with its B token.
    """
    a, b, links = (counts[c].to_numpy().astype(np.int64) for c in ("a_id", "b_id", "links"))
    pairs = a << 32 | b
    order = np.argsort(pairs)
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, links)
    pairs, times, best = pairs[order], links[order], (links == most[b])[order]

    def describe(batches: Batches) -> Batches:
        spelled = np.empty(0, object)
        for batch in batches:
            ids, ends = zip(*(unpack(batch[c]) for c in _LISTS), strict=True)
            largest = int(max(ids[0].max(initial=0), ids[1].max(initial=0)))
            if 3 * largest >= len(spelled):
                spelled = np.array([b"%d%c" % (i, sign) for i in range(2 * largest + 1) for sign in b",|;"], object)
            place = np.searchsorted(pairs, _linked(batch))
            sums = np.append(0, np.cumsum(times[place]))[ends[2]]
            bests = np.append(0, np.cumsum(best[place]))[ends[2]]
            digests = [hashlib.sha256(spell_groups(*(x[e[i]:e[i + 1]] for x, e in zip(ids, ends, strict=True)),
                                                   spelled)).hexdigest() if ends[0][i + 1] > ends[0][i] else ""
                       for i in range(len(batch))]
            groups = np.diff(ends[2])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c.astype(np.int64)) for c in (
                    np.diff(ends[0]), np.diff(ends[1]), groups, groups, np.diff(bests), np.diff(sums))),
                 pa.array(digests, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    ship_package_code()
    return aligned.mapInArrow(describe, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                        "n_best bigint, count_sum bigint, groups_sha256 string")


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    The vocabularies are read from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
    """
    ranks = read_byte_vocabulary(vocabulary_file(BYTE_VOCABULARY, tokenizer_dir))
    with open(vocabulary_file(PIECE_VOCABULARY, tokenizer_dir), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    aligned = stored(align_tokens(docs, ranks, model), run_folder(spark, "token_alignment"), "aligned")
    return summarize(aligned, count_links(aligned).toArrow())
