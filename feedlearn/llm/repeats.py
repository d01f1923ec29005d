"""Remove passages that an earlier document has already, found with suffix arrays.

A string of 50 bytes counts as repeated if it also starts in a document with a
smaller id. Every such string is filed under the smallest hash among its runs of 20
bytes, so equal strings have one key, and strings that start next to each other
mostly share theirs and travel as one piece of text. Only pieces whose key several
documents have are sent on. A common phrase would give one key to very many different
pieces; strings with such a key are filed under the hash of all their bytes instead.

The pieces of some keys at a time are one text, whose suffixes are sorted in two
stages: suffixes smaller than their successors are sorted directly, the others are
induced from them by a scan over the buckets of first bytes. Neighbours in that
order with 50 bytes in common are equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.llm import words
from feedlearn.llm.arrowmap import lists, text_blocks
from feedlearn.llm.sharing import shared_keys

SEED = 20
_SORT_BYTES = 1 << 20
_DRAWN = 16  # one of so many documents is searched for crowded keys


def string_keys(
    data: np.ndarray, offsets: np.ndarray, length: int, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: keys, rows, first starts and ends (after the last start).

    Strings with one of the ``crowded`` keys have the hash of the whole string as their key.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    least = words.hash_runs(data, SEED)
    width, reach = length - SEED + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    if len(crowded):
        change = np.append(True, least[1:] != least[:-1])
        split = np.isin(least[change], crowded)
        if split.any():
            least = np.where(split[np.cumsum(change) - 1], words.hash_runs(data, length), least)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[1:][row]
    starts = inside.copy()
    starts[1:] &= (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(starts)
    ends = np.minimum(np.append(first[1:], len(least)), offsets[1:][row[first]] - length + 1)
    return least[first], row[first], first, ends


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by at least their first ``depth`` bytes."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1]) + 1
    heads = text[np.concatenate([[0], change])].astype(np.int16)
    rises = np.append(heads[1:] > heads[:-1], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[0], change, [n]])))
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")]
    own = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = induced[byte]
        last = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        larger = [last]
        while len(last):  # larger suffixes that begin with this byte twice or more
            last = last[last > 0] - 1
            last = last[text[last] == byte]
            larger.append(last)
        placed = np.concatenate([*larger, direct[own[byte] : own[byte + 1]]])
        out.append(placed)
        before = placed[placed > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        heads, at = np.unique(text[before], return_index=True)
        for head, part in zip(heads, np.split(before, at[1:]), strict=False):
            induced[head].append(part)
    return np.concatenate(out)


def repeated_starts(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, start) of the strings of ``length`` bytes that also start in a piece of a smaller document."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(x) for x in pieces])
    first = np.concatenate([[0], np.cumsum(sizes)])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_order(text, length)
    order = order[order + length <= first[1:][piece[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)[order].view(f"S{length}").ravel()
    new = np.append(True, strings[1:] != strings[:-1])
    doc = docs[piece[order]]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[doc > smallest])
    return piece[found], found - first[piece[found]]


def crowded_keys(texts: DataFrame, length: int, most: int) -> np.ndarray:
    """Keys with more than about ``most`` different pieces, judged by a part of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                keys, _, first, end = string_keys(data, offsets, length, np.zeros(0, np.uint64))
                found = words.hash_spans(data, first, end + length - 1)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, found)], names=["key", "piece"])

    drawn = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWN)) == 0).select("text")
    pieces = drawn.mapInArrow(run, "key long, piece long").distinct()
    found = pieces.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > most // _DRAWN).select("key").toArrow()
    return np.sort(found.column("key").to_numpy().view(np.uint64))


def _piece_rows(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces (key, doc_id, start, piece) of each document for the keys that it shares."""
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text"):
            keys, row, first, end = string_keys(data, offsets, length, crowded)
            listed = part.column("keys")
            owner = np.repeat(np.arange(part.num_rows), listed.value_lengths().fill_null(0).to_numpy())
            wanted = listed.flatten().to_numpy().view(np.uint64)
            salt = words.mix(np.arange(part.num_rows, dtype=np.uint64) + np.uint64(1))
            chosen = np.flatnonzero(np.isin(keys ^ salt[row], wanted ^ salt[owner]))
            raw, begin, stop = data.tobytes(), first[chosen], end[chosen] + length - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[chosen].view(np.int64)),
                    part.column("doc_id").take(pa.array(row[chosen])),
                    pa.array(begin - offsets[row[chosen]]),
                    pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True)], pa.binary()),
                ],
                names=["key", "doc_id", "start", "piece"],
            )


def _removed_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges (doc_id, start, end) to remove, from pieces ordered by key, piece and doc_id."""
    names = ["doc_id", "start", "end"]
    held: list[tuple[int, int, bytes]] = []  # pieces of whole keys, and then those of the key at hand
    done = size = 0
    last_key = last_piece = first_doc = None

    def sort_held(n: int) -> pa.RecordBatch:
        docs, starts, pieces = zip(*held[:n], strict=True)
        docs = np.array(docs)
        piece, at = repeated_starts(list(pieces), docs, length)
        new = np.append(True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)) if len(at) else np.zeros(0, bool)
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(at)) - 1 if len(at) else low
        begin = np.array(starts)[piece]
        rows = (docs[piece[low]], begin[low] + at[low], begin[high] + at[high] + length)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], names=names)

    for batch in batches:
        whole = []
        for key, doc, start, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != last_key:
                if len(held) == done + 1:  # a key with a single text left has nothing to compare
                    size -= len(held.pop()[2])
                done = len(held)
                if size >= _SORT_BYTES:
                    yield sort_held(done)
                    held.clear()
                    done = size = 0
            if key != last_key or piece != last_piece:
                last_key, last_piece, first_doc = key, piece, doc
            if doc > first_doc:
                whole.append((doc, start, start + len(piece)))
            else:
                held.append((doc, start, piece))
                size += len(piece)
        if whole:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*whole, strict=True)], names=names)
    if len(held) > done + 1 or done:
        yield sort_held(len(held))


def _clean_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text"):
            cuts = part.column("cuts")
            row = np.repeat(np.arange(part.num_rows), cuts.value_lengths().fill_null(0).to_numpy())
            low, high = (x.to_numpy() + offsets[row] for x in cuts.flatten().flatten())
            cover = np.cumsum(np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)) > 0
            cut = cover[:-1]
            before = np.append(False, cut[:-1])
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            before[inner] = False
            after = np.append(cut[1:], False)
            after[inner - 1] = False
            start, end = np.flatnonzero(cut & ~before), np.flatnonzero(cut & ~after) + 1
            owner = np.searchsorted(offsets, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(end - start)], ["start", "length"])
            left = data[~cut].tobytes()
            bounds = np.concatenate([[0], np.cumsum(~cut)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)), runs),
                    pa.array([left[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, most_pieces: int = 1 << 14
) -> DataFrame:
    """Each row's doc_id, n_bytes, ``removed`` runs (start, length) in bytes, and the ``kept`` bytes.

    Every byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller doc_id goes; strings are judged on the input. ``doc_id`` is an integer
    that names a text: repeated rows are one document, so they do not remove each other.
    Rows without a doc_id are kept whole. Null texts are empty; an empty table gives an
    empty result. A key with more than about ``most_pieces`` different pieces is split.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Of equal texts only the first is searched; the others go as a whole.
    named = source.where("doc_id IS NOT NULL").select(
        "doc_id",
        F.xxhash64("text").alias("a"),
        F.xxhash64(F.reverse("text")).alias("b"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("end"),
    )
    copies = (
        named.join(named.groupBy("a", "b").agg(F.min("doc_id").alias("first")), ["a", "b"])
        .where((F.col("doc_id") > F.col("first")) & (F.col("end") >= length))
        .select("doc_id", F.lit(0).cast("long").alias("start"), "end")
        .distinct()
    )

    crowded = docs.sparkSession.sparkContext.broadcast(crowded_keys(source, length, most_pieces))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                found, row, _, _ = string_keys(data, offsets, length, crowded.value)
                searched = part.column("end").is_null().to_numpy(zero_copy_only=False)[row]
                found, row = found[searched], row[searched]
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists(found.view(np.int64), bounds, pa.int64())], names=["doc_id", "keys"]
                )

    # The joins with the texts deal them by doc_id alike, so Spark shuffles them once.
    filed = source.join(copies, "doc_id", "left").select("doc_id", "text", "end").mapInArrow(keys, "doc_id long, keys array<long>")
    shared = shared_keys(filed.select(F.explode("keys").alias("key"), "doc_id").where("doc_id IS NOT NULL"))
    wanted = shared.groupBy(F.col("member").alias("doc_id")).agg(F.collect_list("key").alias("keys"))
    pieces = (
        source.join(wanted, "doc_id", "left")
        .select("doc_id", "text", "keys")
        .mapInArrow(lambda batches: _piece_rows(batches, length, crowded.value), "key long, doc_id long, start long, piece binary")
    )
    ranges = (
        pieces.repartition("key")
        .sortWithinPartitions("key", "piece", "doc_id")
        .mapInArrow(
            lambda batches: _removed_rows(
                (b.select(["key", "doc_id", "start", "piece"]) for b in batches), length
            ),
            "doc_id long, start long, end long",
        )
    )
    cuts = ranges.union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    return (
        source.join(cuts, "doc_id", "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(
            _clean_rows, "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"
        )
    )
