"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts hashed together; a longer text is hashed by itself

_FACTOR = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all the others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_FACTOR), series(pow(_FACTOR, -1, 1 << 64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word; words end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACES[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    size = 1 << (max(len(data), CHUNK_BYTES + 1) - 1).bit_length()
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _chunk_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    hashes, starts = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    if len(rolled):
        for i in range(words):
            rolled = mix(rolled * np.uint64(_FACTOR) + hashes[i: i + len(rolled)])
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            yield np.unique(rolled[a: b - words + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(_FACTOR) + h)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A-Z are lower-cased; words are separated by ASCII white space.  A text
    with fewer words has its whole word sequence as one shingle; a NULL text
    or one without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode().lower()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield from _chunk_sets(chunk, words)
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield from _chunk_sets(chunk, words)
