"""Drop lines that many documents have, such as menus, licences and footers.

Every distinct line is known by two hashes. A minimal perfect hash gives each of them
a slot in plain arrays: a fingerprint, the number of documents with the line, and the
largest doc_id among them. The index is made in shards, by ranges of the hash, and
each shard answers for the lines of all documents that fall in its range.

A line that a large share of all documents has would send that many questions to one
shard. The most frequent lines, whose number is bounded, therefore form a shard of
their own that every task holds, and documents look them up in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.llm import words
from feedlearn.llm.arrowmap import text_blocks
from feedlearn.llm.perfect_hash import PerfectHash
from feedlearn.llm.tables import Workspace

_SHARD_ROWS = 1 << 18  # lines of documents that one shard answers for
_FREQUENT = 1 << 16  # no more lines than this can each have this share of all

_INDEX = "shard long, sizes array<int>, bits binary, marks binary, counts binary, last binary"
_OTHER_BYTES = np.arange(256, dtype=np.uint8)[::-1].copy()


class Lines(NamedTuple):
    """Lines of a block of rows: byte spans, bounds in rows, and those long enough with their hashes."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    long: np.ndarray
    line: np.ndarray
    mark: np.ndarray


def split_lines(data: np.ndarray, offsets: np.ndarray, least_chars: int) -> Lines:
    """Lines parted by \\n. They are compared without white space around them, and with A-Z as a-z."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    bounds = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    solid = np.append(np.flatnonzero(words.SPACED[data]), len(data))
    low = solid[np.searchsorted(solid, starts)]
    high = solid[np.searchsorted(solid, ends) - 1] + 1
    chars = np.zeros(len(data) + 2, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:-1])
    long = np.flatnonzero((low < ends) & (chars[np.minimum(high, len(data))] - chars[low] >= least_chars))
    low, high, lower = low[long], high[long], words.LOWER[data]
    line = words.hash_spans(lower, low, high)
    mark = words.mix(words.hash_spans(_OTHER_BYTES[lower], low, high) + (high - low).astype(np.uint64))
    return Lines(starts, ends, bounds, long, line, mark)


class LineIndex(NamedTuple):
    """Arrays by slot of a perfect hash: fingerprint, number of documents, largest doc_id."""

    slots: PerfectHash
    marks: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, rows: pa.Table) -> LineIndex:
        line, mark, counts, last = (rows.column(name).to_numpy() for name in ("line", "mark", "n", "last"))
        line, mark = line.view(np.uint64), mark.view(np.uint64)
        slots = PerfectHash.build(line, mark)
        order = np.argsort(slots.slots(line, mark))
        return cls(slots, mark[order], np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)[order], last[order])

    def goes(self, line: np.ndarray, mark: np.ndarray, doc: np.ndarray, least_docs: int) -> np.ndarray:
        """Whether each document loses the line: enough have it, and one with a larger doc_id."""
        if not len(self.marks):
            return np.zeros(len(line), bool)
        slot = self.slots.slots(line, mark)
        known = (slot >= 0) & (self.marks[slot] == mark)
        return known & (self.counts[slot] >= least_docs) & (doc < self.last[slot])


def _line_rows(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """(line, mark, doc_id) for each different line of each document."""
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text"):
            found = split_lines(data, offsets, least_chars)
            row = np.searchsorted(found.bounds, found.long, side="right") - 1
            order = np.lexsort((found.mark, found.line, row))
            keys = row[order], found.line[order], found.mark[order]
            new = np.ones(len(order), bool)
            new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
            row, line, mark = (key[new] for key in keys)
            columns = [pa.array(line.view(np.int64)), pa.array(mark.view(np.int64)), part.column("doc_id").take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, names=["line", "mark", "doc_id"])


def _shard_row(key: tuple, rows: pa.Table) -> pa.Table:
    index = LineIndex.build(rows)
    sizes, bits = index.slots.to_bytes()
    arrays = [[index.marks.tobytes()], [index.counts.tobytes()], [index.last.tobytes()]]
    return pa.table(
        [pa.array([key[0].as_py()], pa.int64()), pa.array([sizes], pa.list_(pa.int32())), pa.array([bits]), *arrays],
        names=["shard", "sizes", "bits", "marks", "counts", "last"],
    )


def _read_shard(row: dict) -> LineIndex:
    arrays = (np.frombuffer(row[name], kind) for name, kind in (("marks", np.uint64), ("counts", np.uint32), ("last", np.int64)))
    return LineIndex(PerfectHash.from_bytes(row["sizes"], row["bits"]), *arrays)


def _kept_rows(batches: Iterator[pa.RecordBatch], least_chars: int, least_docs: int, frequent: LineIndex) -> Iterator[pa.RecordBatch]:
    """Each document without the lines that its shards named or that are among the frequent ones."""
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text"):
            found = split_lines(data, offsets, least_chars)
            row = np.searchsorted(found.bounds, found.long, side="right") - 1
            named = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            doc = part.column("doc_id").fill_null(0).to_numpy()
            gone = named[row] & frequent.goes(found.line, found.mark, doc[row], least_docs)
            listed = part.column("lines")
            owner = np.repeat(np.arange(part.num_rows), listed.value_lengths().fill_null(0).to_numpy())
            wanted = listed.flatten().to_numpy().view(np.uint64)
            salt = words.mix(np.arange(part.num_rows, dtype=np.uint64) + np.uint64(1))
            gone |= np.isin(found.line ^ salt[row], wanted ^ salt[owner])

            stays = np.ones(len(found.starts), bool)
            stays[found.long[gone]] = False
            # A line that stays takes the \n before it along, unless it is now the first.
            before = np.concatenate([[0], np.cumsum(stays)])
            leads = before[:-1] == np.repeat(before[found.bounds[:-1]], np.diff(found.bounds))
            low = found.starts - ~leads
            n = len(data) + 1
            change = np.bincount(low[stays], minlength=n) - np.bincount(found.ends[stays], minlength=n)
            keep = np.cumsum(change[:-1]) > 0
            sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
            text = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[keep].tobytes()))
            n_lines = np.diff(found.bounds)
            n_dropped = n_lines - (before[found.bounds[1:]] - before[found.bounds[:-1]])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_lines), pa.array(n_dropped), text],
                names=["doc_id", "n_lines", "n_dropped", "kept"],
            )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 20, least_docs: int = 3
) -> DataFrame:
    """Each row's doc_id, ``n_lines``, ``n_dropped`` of them, and the ``kept`` lines, joined by \\n.

    A line of at least ``least_chars`` characters that at least ``least_docs`` documents
    have stays only in that with the largest doc_id, an integer. Case and white space
    around a line make no difference. Rows without a doc_id stay whole and do not count.
    Rows that repeat a doc_id count as documents of their own, and keep or lose a line
    together. A null or empty text is one empty line; texts may have any length, one at
    a time is held. An empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    work = Workspace(docs, "lines")
    lines = work.keep(
        source.where("doc_id IS NOT NULL").mapInArrow(
            lambda batches: _line_rows(batches, least_chars), "line long, mark long, doc_id long"
        )
    )
    counted = work.keep(lines.groupBy("line", "mark").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") > total // _FREQUENT + least_docs
    frequent = counted.where(is_frequent)
    held = docs.sparkSession.sparkContext.broadcast(LineIndex.build(frequent.toArrow()))

    shard = F.shiftrightunsigned("line", 1) % (total // _SHARD_ROWS + 1)
    index = counted.where(~is_frequent).groupBy(shard.alias("shard")).applyInArrow(_shard_row, _INDEX)
    asked = lines.join(F.broadcast(frequent.select("line", "mark")), ["line", "mark"], "left_anti").withColumn("shard", shard)

    def answer(key: tuple, questions: pa.Table, shards: pa.Table) -> pa.Table:
        arrays = _read_shard(shards.to_pylist()[0])
        line, mark, doc = (questions.column(name).to_numpy() for name in ("line", "mark", "doc_id"))
        gone = arrays.goes(line.view(np.uint64), mark.view(np.uint64), doc, least_docs)
        return pa.table([doc[gone], line[gone]], names=["doc_id", "line"])

    named = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(answer, "doc_id long, line long")
    per_doc = named.groupBy("doc_id", F.lit(0).cast("long").alias("spread")).agg(F.collect_set("line").alias("lines"))
    # Rows without a doc_id have nothing to join; their text spreads them over the tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    return (
        source.withColumn("spread", spread)
        .join(per_doc, ["doc_id", "spread"], "left")
        .select("doc_id", "text", "lines")
        .mapInArrow(
            lambda batches: _kept_rows(batches, least_chars, least_docs, held.value),
            "doc_id long, n_lines long, n_dropped long, kept string",
        )
    )
