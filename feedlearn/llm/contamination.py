"""Find benchmark passages in training documents with suffix arrays.

Documents are taken in shards of a few megabytes. A shard's word positions are
sorted by the text that follows them, which makes a suffix array. The suffixes
of all benchmark items are looked up in it together by binary search, one word
deeper at a time, until a suffix has matched a whole window or matches nothing.
The range that a window ends up with holds every place where it occurs.
Overlapping windows add up to the longest verbatim matches.

A shard holds whole documents, so a document's result needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.llm import words
from feedlearn.llm.arrowmap import annotate, lists, text_bytes

#: Benchmark characters that are sent to the tasks at once; more are searched in further passes.
PASS_CHARS = 20_000_000


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, after lower-casing A-Z, and the texts' bounds."""
    folded = words.LOWER[data]
    starts, ends, bounds = words.word_spans(folded, offsets, words.LETTERS)
    return words.hash_spans(folded, starts, ends), bounds


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``ids`` (each below their number + 1) ordered by the ``depth`` or more ids from there on."""
    rank, known = ids.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if len(key) else key
        known *= 2
    return order


def _first(ids, order, low, high, depth, wanted, after: bool) -> np.ndarray:
    """First place in each range of the suffix array whose word at ``depth`` reaches (or passes) the wanted one."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if len(open_) == 0:
            return low
        middle = (low[open_] + high[open_]) // 2
        word = ids[np.minimum(order[middle] + depth, len(ids) - 1)]
        left = word <= wanted[open_] if after else word < wanted[open_]
        low[open_[left]] = middle[left] + 1
        high[open_[~left]] = middle[~left]


def find_suffixes(ids: np.ndarray, order: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of the suffix array that begin with the first ``lengths[i]`` words of suffix i."""
    low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(order), np.int64)
    for depth in range(suffixes.shape[1]):
        live = np.flatnonzero((lengths > depth) & (low < high))
        if len(live) == 0:
            break
        wanted = suffixes[live, depth]
        begin = _first(ids, order, low[live], high[live], depth, wanted, after=False)
        high[live] = _first(ids, order, begin, high[live], depth, wanted, after=True)
        low[live] = begin
    return low, high


def windows_of(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of each item: item numbers, word hashes and lengths in words."""
    n = np.diff(bounds)
    made = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    item = np.repeat(np.arange(len(n)), made)
    start = bounds[:-1][item] + np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    padded = np.concatenate([hashes, np.zeros(window, np.uint64)])
    return item, padded[start[:, None] + np.arange(window)], np.minimum(n, window)[item]


def benchmark_parts(items: DataFrame, most_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Item ids, word hashes and bounds of the benchmark, in parts of a bounded size."""
    ids, texts, held = [], [], 0
    for item_id, text in chain(items.toLocalIterator(), [(None, None)]):
        if texts and (item_id is None or held + len(text) > most_chars):
            yield np.array(ids), *letter_words(*text_bytes(pa.array(texts, pa.string())))
            ids, texts, held = [], [], 0
        if item_id is not None:
            ids.append(item_id)
            texts.append(text)
            held += len(text)


def merge_runs(runs: Column) -> Column:
    """Sorted runs (start, length) with those that touch or overlap made one."""

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        end = F.greatest(last["start"] + last["length"], run["start"] + run["length"])
        joined = F.struct(last["start"].alias("start"), (end - last["start"]).alias("length"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["start"] + F.try_element_at(done, F.lit(-1))["length"] >= run["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(run))
        )

    return F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), add)


def searcher(held: Broadcast, window: int, names: list[str]):
    """The work that searches a part of the benchmark in the suffix array of each block of documents."""

    def make_work():
        item_ids, item_hashes, item_bounds = held.value
        owner, rows, sizes = windows_of(item_hashes, item_bounds, window)

        def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
            hashes, bounds = letter_words(data, offsets)
            n = np.diff(bounds)
            # Id 0 parts documents; the words' ids follow the order of their hashes.
            known, inverse = np.unique(hashes, return_inverse=True)
            ids = np.zeros(len(hashes) + len(n) + 1, np.int64)
            ids[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = inverse + 1
            at = np.minimum(np.searchsorted(known, rows), max(len(known) - 1, 0))
            present = (known[at] == rows) if len(known) else np.zeros(rows.shape, bool)
            possible = (present | (np.arange(window) >= sizes[:, None])).all(axis=1)
            length = sizes[possible]
            order = suffix_array(ids, window)
            low, high = find_suffixes(ids, order, at[possible] + 1, length)
            count = high - low
            which = np.repeat(np.arange(len(low)), count)
            spot = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
            cover = np.bincount(spot, minlength=len(ids) + 1) - np.bincount(spot + length[which], minlength=len(ids) + 1)
            edge = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8)))
            start, end = edge[::2], edge[1::2]
            first, each = bounds[:-1] + np.arange(len(n)), np.arange(len(n) + 1)
            row = np.searchsorted(first, start, side="right") - 1
            doc = np.searchsorted(first, spot, side="right") - 1
            pairs = np.unique(np.stack([doc, item_ids[owner[possible][which]]]), axis=1)
            runs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (start - first[row], end - start)], ["start", "length"]
            )
            made = (
                pa.array(n),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(row, each).astype(np.int32)), runs),
                lists(pairs[1], np.searchsorted(pairs[0], each), pa.int64()),
            )
            return dict(zip(names, made, strict=True))

        return work

    return make_work


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of every row (all by default), then n_words, matches and items.

    ``benchmark`` has item_id and text. A window is ``window`` consecutive words of an
    item, or all words of a shorter one; words are runs of digits
    and letters, compared without regard to the case of A-Z. ``matches`` lists the runs of words that lie in occurrences of windows as
    (start, length) in words, and ``items`` the item_ids found, ascending. Null and
    empty texts have no words and match nothing, as do items without words or item_id.
    Repeated rows each give a row. Columns named like new ones are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    run = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
    new = ["n_words", "matches", "items"]
    kept = [name for name in (docs.columns if keep is None else keep) if name not in new]
    result = docs.select(*kept, F.col(text).alias("__searched"))
    parts = list(map(docs.sparkSession.sparkContext.broadcast, benchmark_parts(items, PASS_CHARS)))
    nothing = docs.sparkSession.sparkContext.broadcast((np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(1, np.int64)))
    for i, held in enumerate(parts or [nothing]):
        fields = [
            T.StructField("n_words", T.LongType()),
            T.StructField(f"__matches{i}", T.ArrayType(run)),
            T.StructField(f"__items{i}", T.ArrayType(T.LongType())),
        ]
        result = annotate(result, "__searched", searcher(held, window, [f.name for f in fields]), fields)
    matches = [F.col(f"__matches{i}") for i in range(max(1, len(parts)))]
    found = [F.col(f"__items{i}") for i in range(max(1, len(parts)))]
    return result.select(
        *kept,
        "n_words",
        (matches[0] if len(matches) == 1 else merge_runs(F.concat(*matches))).alias("matches"),
        (found[0] if len(found) == 1 else F.array_sort(F.array_distinct(F.concat(*found)))).alias("items"),
    )
