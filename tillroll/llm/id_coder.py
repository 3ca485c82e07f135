"""Arithmetic coding of token ids from mixed predictions of three orders.

A sequence of ids is cut into blocks of ``BLOCK`` ids, each coded from a fresh
state and closed by a checksum, so that a damaged block spoils no other.  In a
block, order 2 predicts the id that last followed the two ids before, order 1
the one that last followed the id before, and order 0 the most frequent id.
How often each order was right lately, at each level of confidence, is mixed
into the frequencies that a range coder works with.  An id that nobody
predicted is coded by how frequent it is in the whole sequence; these
frequencies are stored once and every block starts from them.

Blocks are coded side by side: every step handles one id of each block in
array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
TABLE = 4096  # slots for predictions per order and block
LIMIT = 1 << 11  # frequencies are halved beyond this sum

FREQUENCIES = 1 << 18  # what the frequencies of a sequence's ids are scaled to, about

_U = np.uint64
_HALF = _U(1 << 32)
_LOW_HALF = _U((1 << 32) - 1)
_WORD = _U(32)


class Predictor:
    """Predictions and their mixed frequencies for many blocks at once."""

    def __init__(self, lanes: int) -> None:
        self.lane = np.arange(lanes)
        self.guess = np.zeros((2, lanes, TABLE), np.int32)
        self.trust = np.zeros((2, lanes, TABLE), np.int8)
        self.seen = np.zeros((lanes, TABLE), np.int16)
        self.common = np.zeros(lanes, np.int64)
        self.common_seen = np.zeros(lanes, np.int16)
        self.before = np.zeros((2, lanes), np.int64)
        self.hits = np.ones((3, lanes, 4, 4), np.int64)  # by order, lane and trust: which order was right

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids of orders 2, 1 and 0, and the frequencies of each being right or none."""
        last, older = self.before
        self.slots = ((last * 40503 + older * 30011 + 7) % TABLE, (last * 40503 + 11) % TABLE)
        self.levels = [self.trust[k, self.lane, self.slots[k]] for k in (0, 1)] + [np.zeros(len(self.lane), np.int8)]
        ids = np.stack([self.guess[0, self.lane, self.slots[0]], self.guess[1, self.lane, self.slots[1]], self.common])
        return ids, sum(self.hits[k, self.lane, self.levels[k]] for k in range(3))

    def update(self, ids: np.ndarray, branch: np.ndarray) -> None:
        lane = self.lane
        for k in range(3):
            level = self.levels[k]
            self.hits[k, lane, level, branch] += 24
            full = np.flatnonzero(self.hits[k, lane, level].sum(axis=1) > LIMIT)
            self.hits[k, full, level[full]] = (self.hits[k, full, level[full]] + 1) >> 1
        for k in (0, 1):
            at, trust = self.slots[k], self.levels[k]
            right = self.guess[k, lane, at] == ids
            self.guess[k, lane, at] = np.where(right | (trust > 1), self.guess[k, lane, at], ids)
            self.trust[k, lane, at] = np.where(right, np.minimum(trust + 1, 3), np.maximum(trust - 2, 0))
        slot = ids % TABLE
        self.seen[lane, slot] += 1
        count = self.seen[lane, slot]
        better = count > self.common_seen
        self.common, self.common_seen = np.where(better, ids, self.common), np.where(better, count, self.common_seen)
        self.before = np.stack([ids, self.before[0]])


def _settled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose upper half can be moved out, and their span; a span too small for the next id is cut short."""
    same = (low ^ (low + span)) < _HALF
    tight = ~same & (span < _HALF)
    return same | tight, np.where(tight, (~low + _U(1)) & _LOW_HALF, span)


def id_frequencies(ids: np.ndarray) -> np.ndarray:
    """Scaled frequencies of the ids from 0 to the largest; only ids that don't occur have 0."""
    counts = np.bincount(ids).astype(np.int64)
    return np.where(counts > 0, 1 + counts * FREQUENCIES // max(len(ids), 1), 0).astype("<u4")


def encode_blocks(ids: np.ndarray, frequencies: np.ndarray) -> list[bytes]:
    """One byte string per block: number of ids, CRC-32 of the ids, code words.

    ``frequencies`` are those of :func:`id_frequencies`, which decoding needs too.
    """
    among_all = frequencies.astype(_U)
    ends_of_all = np.cumsum(among_all)
    starts = np.arange(0, len(ids), BLOCK)
    sizes = np.minimum(len(ids) - starts, BLOCK)
    lanes = len(starts)
    padded = np.full(lanes * BLOCK, ids[0] if len(ids) else 0, np.int64)  # only ids that occur can be coded
    padded[: len(ids)] = ids
    padded = padded.reshape(lanes, BLOCK)
    model, low, span = Predictor(lanes), np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
    words = np.zeros((lanes, BLOCK + 16), "<u4")
    used = np.zeros(lanes, np.int64)
    for step in range(int(sizes.max(initial=0))):
        now = padded[:, step]
        guesses, mixed = model.predict()
        branch = np.where(guesses[0] == now, 0, np.where(guesses[1] == now, 1, np.where(guesses[2] == now, 2, 3)))
        below = (np.cumsum(mixed, axis=1) - mixed)[model.lane, branch].astype(_U)
        share = span // mixed.sum(axis=1).astype(_U)
        low = low + share * below
        span = share * mixed[model.lane, branch].astype(_U)
        share = span // ends_of_all[-1]
        free = branch == 3
        low = np.where(free, low + share * (ends_of_all[now] - among_all[now]), low)
        span = np.where(free, share * among_all[now], span)
        model.update(now, branch)
        out, span = _settled(low, span)
        while out.any():
            lane = np.flatnonzero(out & (step < sizes))
            if used.max() + 2 >= words.shape[1]:
                words = np.concatenate([words, np.zeros_like(words)], axis=1)
            words[lane, used[lane]] = (low[lane] >> _WORD).astype("<u4")
            used[lane] += 1
            low, span = np.where(out, low << _WORD, low), np.where(out, span << _WORD, span)
            out, span = _settled(low, span)
        done = np.flatnonzero(sizes == step + 1)
        words[done, used[done]] = (low[done] >> _WORD).astype("<u4")
        words[done, used[done] + 1] = (low[done] & _LOW_HALF).astype("<u4")
        used[done] += 2
    return [
        struct.pack("<II", n, zlib.crc32(ids[a: a + n].astype("<u4").tobytes())) + words[i, : used[i]].tobytes()
        for i, (a, n) in enumerate(zip(starts.tolist(), sizes.tolist()))
    ]


def decode_blocks(blocks: list[bytes], frequencies: np.ndarray) -> np.ndarray:
    """The ids of :func:`encode_blocks`; raises ``ValueError`` when a checksum does not match."""
    among_all = frequencies.astype(_U)
    ends_of_all = np.cumsum(among_all)
    heads = [struct.unpack_from("<II", block) for block in blocks]
    lanes, sizes = len(blocks), np.array([n for n, _ in heads], np.int64)
    words = np.zeros((lanes, max([len(b) // 4 for b in blocks], default=0) + 4), _U)
    for i, block in enumerate(blocks):
        found = np.frombuffer(block, "<u4", offset=8)
        words[i, : len(found)] = found
    model, low, span = Predictor(lanes), np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
    code, used = (words[:, 0] << _WORD) | words[:, 1], np.full(lanes, 2)
    ids = np.zeros((lanes, BLOCK), np.int64)
    for step in range(int(sizes.max(initial=0))):
        guesses, mixed = model.predict()
        ends = np.cumsum(mixed, axis=1)
        share = span // ends[:, 3].astype(_U)
        value = np.minimum((code - low) // share, (ends[:, 3] - 1).astype(_U)).astype(np.int64)
        branch = (value[:, None] >= ends[:, :3]).sum(axis=1)
        frequency = mixed[model.lane, branch]
        low = low + share * (ends[model.lane, branch] - frequency).astype(_U)
        span = share * frequency.astype(_U)
        share = span // ends_of_all[-1]
        free = branch == 3
        place = np.minimum((code - low) // np.maximum(share, _U(1)), ends_of_all[-1] - _U(1))
        unguessed = np.searchsorted(ends_of_all, place, side="right")
        now = np.where(free, unguessed, guesses[np.minimum(branch, 2), model.lane])
        low = np.where(free, low + share * (ends_of_all[unguessed] - among_all[unguessed]), low)
        span = np.where(free, share * among_all[unguessed], span)
        ids[:, step] = now
        model.update(now, branch)
        out, span = _settled(low, span)
        while out.any():
            following = words[model.lane, np.minimum(used, words.shape[1] - 1)]
            code = np.where(out, (code << _WORD) | following, code)
            used = used + out
            low, span = np.where(out, low << _WORD, low), np.where(out, span << _WORD, span)
            out, span = _settled(low, span)
    parts = [ids[i, :n].astype("<u4") for i, n in enumerate(sizes.tolist())]
    for number, (part, (_, checksum)) in enumerate(zip(parts, heads)):
        if zlib.crc32(part.tobytes()) != checksum:
            raise ValueError(f"block {number} is damaged")
    return np.concatenate(parts) if parts else np.empty(0, "<u4")
