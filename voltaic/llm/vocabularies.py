"""Public tokenizer vocabularies as plain bytes, and encoders that take texts of any shape."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How the byte-level vocabularies expect text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter recurses over white space; runs from this length on are split off before.
LONG_SPACE = re.compile(r"\s{10000,}")
# Texts are encoded in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 20


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary in JSON.

    Its entries spell each byte as one printable character: printable Latin-1 bytes as
    themselves, the others in turn from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    return {bytes(byte_of[c] for c in entry): number for entry, number in entries.items()}


def byte_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes text by a byte-level vocabulary whose ids follow the order of its merges.

    The last blank of a run belongs to the word after it, so the run without it is one
    piece, which a second coder takes unsplit.  At the end of a text the whole run is one.
    """
    words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        out, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
            end = run.end() - (run.end() < len(text))
            out += words.encode_ordinary(text[at:run.start()]) + whole.encode_ordinary(text[run.start():end])
            at = end
        return out + words.encode_ordinary(text[at:]) if at else words.encode_ordinary(text)

    return encode


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: its text with blanks for U+2581, or the byte that it names."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]


def groups_of_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch, in order, in slices with about ``GROUP_BYTES`` of text each."""
    group = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64) // GROUP_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(start, end - start)
