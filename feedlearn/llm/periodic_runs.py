"""Find stretches of text that repeat themselves, and keep one period of each.

A run is a stretch of words in which each word equals the one a fixed number of words
before, and which cannot be made longer. In each run of at least three periods some
Lyndon word (one smaller than all its proper suffixes) follows itself, under one of two
opposite orders of the words. The first phase of Baier's suffix sorting groups the
suffixes of a text by the longest Lyndon word that they begin with. Members of a group
that follow each other directly are therefore such repeats, and comparing the words on
both sides shows how far the run goes.

Only passages of words that stand 16 in a row elsewhere in the text can be part of a
run, so the others are left out before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlearn.llm import words
from feedlearn.llm.arrowmap import annotate

#: A run has at least so many words and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_repeats(ranks: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, times) of each longest Lyndon word that follows itself directly.

    ``ranks`` are numbers from 0 on, and the end of the text is smaller than all. Groups
    are taken from the largest down. Left of a taken member lies a smaller suffix, whose
    Lyndon word takes in the member's as often as it stands there: that suffix moves to a
    new group, right above its old one.
    """
    n = len(ranks)
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours not taken yet; the last entries are spare
    size = [1] * n
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    at = len(members) - 1
    while at >= 0:
        found: list[tuple[int, int, int]] = []  # suffix to the left, first member there, number of members
        last = -2
        for i in members[at]:
            if group[i] != at:
                continue
            before, after = left[i], right[i]
            left[after], right[before] = before, after
            if before == last:
                times += 1
                continue
            if last != -2:
                found.append((last, first, times))
            last, first, times = before, i, 1
        if last != -2:
            found.append((last, first, times))
            length = size[first]
            several = [x for x in found if x[2] > 1]
            for _, first, times in several:
                yield first, length, times
            if several:  # the more often, the larger
                found.sort(key=lambda x: -x[2])
            made: dict[tuple[int, int], int] = {}
            for i, _, times in found:
                if i < 0:
                    continue
                old = group[i]
                new = made.get((old, times))
                if new is None:
                    new = made[old, times] = len(members)
                    members.append([])
                    higher = above[old]
                    below.append(old)
                    above.append(higher)
                    above[old] = below[higher] = new
                members[new].append(i)
                group[i] = new
                size[i] += times * length
        members[at] = []
        at = below[at]


def find_runs(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a text of word hashes, by start and period."""
    kinds, ranks = np.unique(hashes, return_inverse=True)
    runs = set()
    for order in (ranks, len(kinds) - 1 - ranks):
        for start, period, times in lyndon_repeats(order.tolist()):
            if times < LEAST_PERIODS - 1 or (times + 2) * period <= LEAST_WORDS:
                continue
            end, reach = start + times * period, min(start, period)
            # On each side less than a period can follow, or the word would stand there once more.
            unlike = np.flatnonzero(ranks[start - reach : start] != ranks[start - reach + period : start + period])
            low = start - reach + (unlike[-1] + 1 if len(unlike) else 0)
            after = ranks[end : end + period]
            unlike = np.flatnonzero(after != ranks[end - period : end - period + len(after)])
            high = end + (unlike[0] if len(unlike) else len(after))
            if high - low >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.add((int(low), int(high - low), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_passages(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of passages of words that stand elsewhere in the same row, 16 at least in a row.

    Shifted by its period, a run overlaps itself by at least two thirds of the least length.
    """
    width = 2 * LEAST_WORDS // 3
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    grams, reach = hashes, 1
    while reach < width:
        step = min(reach, width - reach)
        grams = words.mix(grams[:-step] * np.uint64(3) + grams[step:]) if len(grams) > step else grams[:0]
        reach += step
    at = np.flatnonzero(np.arange(len(grams)) + width <= bounds[1:][row[: len(grams)]])
    keys = grams[at] ^ words.mix(row[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.sort(at[again])
    if not len(at):
        return at, at
    parts = np.flatnonzero((at[1:] > at[:-1] + width) | (row[at[1:]] != row[at[:-1]])) + 1
    return at[np.append(0, parts)], at[np.append(parts - 1, len(at) - 1)] + width


def _work(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    starts, ends, bounds = words.word_spans(data, offsets, words.SPACED)
    hashes = words.hash_spans(data, starts, ends)
    found, owners = [], []
    dropped = np.zeros(len(starts) + 1, np.int64)
    for low, high in zip(*repeated_passages(hashes, bounds), strict=True):
        row = int(np.searchsorted(bounds, low, side="right")) - 1
        for start, length, period in find_runs(hashes[low:high]):
            found.append((start + low - bounds[row], length, period))
            owners.append(row)
            dropped[low + start + period] += 1
            dropped[low + start + length] -= 1
    stays = np.cumsum(dropped[:-1]) == 0
    # A word that stays takes the byte before it along as its space, unless it is now the first.
    before = np.concatenate([[0], np.cumsum(stays)])
    leads = before[:-1] == np.repeat(before[bounds[:-1]], np.diff(bounds))
    n = len(data) + 1
    change = np.bincount((starts - ~leads)[stays], minlength=n) - np.bincount(ends[stays], minlength=n)
    keep = np.cumsum(change[:-1]) > 0
    sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
    text = np.where(words.SPACED[data], data, np.uint8(32))[keep].tobytes()
    columns = np.array(found, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], RUN.names)
    return {
        "n_words": pa.array(np.diff(bounds)),
        "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(offsets))).astype(np.int32)), runs),
        "collapsed": pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(text)),
    }


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default), ``n_words``, ``runs`` and ``collapsed``.

    Words are parted by ASCII white space. ``runs`` lists start, length and smallest
    period, in words, of each stretch of at least 24 words and three periods.
    ``collapsed`` has the text's words, joined by one space, without those that lie in a
    run after its first period. Null and empty texts have no words. Each row is judged
    alone, so repeated rows give the same; texts may have any length, one at a time is
    held. A column with the name of a new one gives way to it.
    """
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
    return annotate(docs, text, lambda: _work, fields, keep)
