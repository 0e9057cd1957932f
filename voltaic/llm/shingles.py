"""Hashed word shingles of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed in pieces of about this many bytes, so long ones need little memory.
PIECE = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_OF_BYTE = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * _ODD)
_OF_PLACE = mix(np.arange(2, 66, dtype=np.uint64) * _ODD) | np.uint64(1)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word (split at ASCII white space, A-Z as a-z), in order."""
    out = []
    for piece in _pieces(np.frombuffer((text or "").encode(), np.uint8)):
        piece = _LOWER[piece]
        inside = _IN_WORD[piece]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if not len(edges):
            continue
        lengths = edges[1::2] - edges[::2]
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        power = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
        out.append(mix(np.add.reduceat(_OF_BYTE[piece[inside]] * power[place], first)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words gives its whole sequence as one; one without words, nothing.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    run = min(width, len(words))
    n = len(words) - run + 1
    total = np.full(n, run, np.uint64)
    for j in range(run):
        total += words[j:j + n] * _OF_PLACE[j]
    return np.unique(mix(total))
