"""Minimal perfect hash over pairs of 64-bit hashes, with values in plain arrays.

Every key gets a slot of its own in 0 .. n-1 at under four bits a key. The slot
indexes arrays of values, so a table of n keys needs no buckets and no pointers.
"""

from __future__ import annotations

import numpy as np

from feedlearn.llm import words

_LEVEL = 0x9E3779B97F4A7C15


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64(level * _LEVEL % (1 << 64))
    return (words.mix(first + words.mix(second + salt)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct keys (``first``, ``second``).

    Each level is a bit array of twice as many places as keys are left. A key that
    has a place to itself takes it, the others go on to the next level. The slot is
    the number of places taken before.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 + before for bits, before in zip(levels, taken[:-1], strict=True)]

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        levels = []
        while len(first):
            size = 2 * len(first) + 1
            place = _places(first, second, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = ~alone[place]
            first, second = first[left], second[left]
        return cls(levels)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not built in gets any slot, or -1."""
        out = np.full(len(first), -1, np.int64)
        open_ = np.arange(len(first))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            place = _places(first[open_], second[open_], level, len(bits))
            hit = bits[place]
            out[open_[hit]] = rank[place[hit]]
            open_ = open_[~hit]
        return out

    def to_bytes(self) -> tuple[list[int], bytes]:
        """The levels' sizes, and their packed bits one after the other."""
        return [len(bits) for bits in self.levels], b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, sizes: list[int], packed: bytes) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            used = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8, used, at), count=size).astype(bool))
            at += used
        return cls(levels)
