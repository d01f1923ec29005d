"""Vectorised words of UTF-8 text: their byte spans and 64-bit hashes."""

from __future__ import annotations

import numpy as np

_HASH_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Byte values with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words parted by ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words without ASCII signs: digits, a-z and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = True
LETTERS[97:123] = True
LETTERS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, _HASH_BYTES + 1), _powers(_STEP_INVERSE, _HASH_BYTES + 1)


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and each row's bounds in that list.

    ``kind`` marks the byte values that words consist of. Words end with their row.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1]
    first, last = inside & ~before, before & ~inside
    cut = edges[inside[edges] & before[edges]]
    first[cut] = True
    last[cut] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans in ascending order; equal bytes hash alike anywhere."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + _HASH_BYTES, side="right")))
        size = int(ends[high - 1] - base)
        up, down = (_UP, _DOWN) if size <= _HASH_BYTES else (_powers(_STEP, size + 1), _powers(_STEP_INVERSE, size + 1))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[base : base + size]] * up[:size], out=total[1:])
        s, e = starts[low:high] - base, ends[low:high] - base
        out[low:high] = (total[e] - total[s]) * down[s]
        low = high
    return mix(out)


def hash_runs(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of the ``width`` bytes from each position on that has as many."""
    out = np.empty(len(data) - width + 1, np.uint64)
    for low in range(0, len(out), _HASH_BYTES - width):
        part = data[low : low + _HASH_BYTES - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * _UP[: len(part)], out=total[1:])
        n = len(part) - width + 1
        out[low : low + n] = mix((total[width:] - total[:-width]) * _DOWN[:n])
    return out


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, with repeats, and the rows' bounds.

    A row of fewer words gives its whole sequence as one; a row of none gives none.
    """
    n = np.diff(bounds)
    made = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(n)), made)
    at = bounds[:-1][row] + np.arange(out_bounds[-1]) - out_bounds[:-1][row]
    stop = bounds[1:][row]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        word = np.where(at + k < stop, padded[at + k], np.uint64(0))
        out = mix(out + word * np.uint64(2 * k + 1) + np.uint64(k))
    return out, out_bounds


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values, cut to their upper 48 bits and sorted, and the rows' bounds.

    Takes at most 65,536 rows at a time: row and value share one sorted 64-bit word.
    """
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((row << np.uint64(48)) | (values >> np.uint64(16)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    keys = keys[fresh]
    starts = np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(48)
    return keys & np.uint64((1 << 48) - 1), np.append(np.searchsorted(keys, starts), len(keys))
