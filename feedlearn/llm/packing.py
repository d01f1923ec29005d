"""Pack documents into training sequences of a fixed length.

Texts become token ids and are cut into pieces of at most one sequence. Pieces
are dealt to groups at random. Each group is packed on its own by first-fit
decreasing: the longest piece first, each into the first sequence with room for
it, which a tournament tree over the sequences' free room finds in logarithmic
time. What then sits in part-filled sequences is cut once more, so that it fills
whole ones, and the last rest of a group takes lengths that are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.llm import words
from feedlearn.llm.arrowmap import text_blocks

#: Pieces that are packed together; with sequences of 2,048 tokens, at most 64 MB of ids.
GROUP_PIECES = 8192


_CLOSING = np.isin(np.arange(256), list(b".,;:!?"))
_ASCII_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def fold_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, save before other than ASCII, with which a letter may make up one character."""
    plain = np.ones(len(data), bool)
    plain[:-1] = data[1:] < 128
    return np.where(plain, words.LOWER[data], data)


def part_closing_signs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of words and the texts' bounds, with a sign that closes a word as a word of its own."""
    closed = (ends - starts > 1) & _CLOSING[data[ends - 1]] & _ASCII_LETTERS[data[ends - 2]]
    at = np.flatnonzero(closed)
    signs = ends[at] - 1
    before = np.concatenate([[0], np.cumsum(closed)])
    return np.insert(starts, at + 1, signs), np.insert(ends, at, signs), rows + before[rows]


class WordTokenizer:
    """Token ids of many texts at once, for tokenizers that fold case and never join over white space or after a word.

    Each distinct run of characters between ASCII white space is tokenized once.
    """

    _MOST_KNOWN = 2_000_000
    _TOGETHER = 512

    def __init__(self, path: str):
        # A Spark task has one core; further threads would only contend with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the texts' bounds."""
        raw = data.tobytes()
        if b"<|" not in raw:  # the names of special tokens are told by their case
            data = fold_case(data)
            raw = data.tobytes()
        starts, ends, rows = part_closing_signs(data, *words.word_spans(data, offsets, words.SPACED))
        if len(starts) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes, first, word = np.unique(words.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self._MOST_KNOWN:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        unknown = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        unknown[inside] = self.known[place[inside]] != hashes[inside]
        if unknown.any():
            new = first[unknown]
            spans = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
            self._learn(hashes[unknown], [raw[start:end].decode("utf-8", "replace") for start, end in spans])
            place = np.searchsorted(self.known, hashes)
        entry = self.at[place][word]
        begin, length = self.bounds[entry], self.bounds[entry + 1] - self.bounds[entry]
        total = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(begin - total[:-1], length) + np.arange(total[-1])
        return self.ids[source], total[rows]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Tokenize new words, several hundred a call."""
        made, lengths = [self.ids], []
        parts = [texts[low : low + self._TOGETHER] for low in range(0, len(texts), self._TOGETHER)]
        encoded = self.tokenizer.encode_batch(parts, is_pretokenized=True, add_special_tokens=False)
        for part, found in zip(parts, encoded, strict=True):
            made.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        entries = np.arange(len(texts)) + len(self.bounds) - 1
        known, at = np.concatenate([self.known, hashes]), np.concatenate([self.at, entries])
        order = np.argsort(known, kind="stable")
        self.known, self.at = known[order], at[order]
        self.ids = np.concatenate(made)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(lengths))])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words it knows from one task to the next."""
    return WordTokenizer(path)


class RoomTree:
    """A tournament tree over sequences: each inner node knows the most free room below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, (sequences - 1).bit_length())
        self.most = [room] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence with room for it, and return its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        most[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack_group(lengths: list[int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Parts (piece, start in it, length, sequence, offset) that hold every token of the pieces once."""
    tree = RoomTree(len(lengths), room)
    sequences: list[list[int]] = [[] for _ in lengths]
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        if lengths[piece]:
            sequences[tree.place(lengths[piece])].append(piece)
    parts, loose, number = [], [], 0
    for held in filter(None, sequences):
        if sum(lengths[i] for i in held) == room:
            offset = 0
            for piece in held:
                parts.append((piece, 0, lengths[piece], number, offset))
                offset += lengths[piece]
            number += 1
        else:
            loose += held
    left = sum(lengths[i] for i in loose)
    size = offset = 0
    for piece in loose:
        start = 0
        while start < lengths[piece]:
            if offset == size:  # the next sequence: a whole one, or the largest power of two that is left
                size, offset = (room if left >= room else 1 << (left.bit_length() - 1)), 0
                left -= size
                number += 1
            take = min(lengths[piece] - start, size - offset)
            parts.append((piece, start, take, number - 1, offset))
            start, offset = start + take, offset + take
    return parts


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    room: int = 2048,
    end_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    A document is its text's token ids, then ``end_id``; a null or empty text is
    ``end_id`` alone. ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers. A sequence has ``room`` tokens or a smaller power of two, so none needs
    padding. ``tokenizer`` is the file of a word-wise tokenizer, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Repeated rows are packed
    as often as they occur; an empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(path)
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                ids, bounds = encoder.encode(data, offsets)
                rows = []
                for name, low, high in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                    rows += [
                        (name, start, len(own), own[start : start + room].tobytes()) for start in range(0, len(own), room)
                    ]
                columns = list(zip(*rows, strict=True))
                kinds = (part.schema.field(0).type, pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "start", "doc_tokens", "ids"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        done = 0

        def packed() -> pa.RecordBatch:
            nonlocal done
            table = pa.Table.from_batches(held)
            ids = table.column("ids").to_pylist()
            parts = pack_group([len(x) // 4 for x in ids], room)
            piece, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*parts, strict=True))
            rows = table.select(["doc_id", "start", "doc_tokens"]).take(pa.array(piece)).combine_chunks()
            out = [
                rows.column("doc_id").combine_chunks(),
                pa.array(rows.column("start").to_numpy() + start),
                pa.array(length),
                rows.column("doc_tokens").combine_chunks(),
                pa.array(sequence + (task + done)),
                pa.array(offset),
                pa.array([ids[p][4 * s : 4 * (s + n)] for p, s, n in zip(piece, start, length, strict=True)], pa.binary()),
            ]
            done += int(sequence.max()) + 1
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays(out, names=names)

        for batch in batches:
            while batch.num_rows:
                take = batch.slice(0, GROUP_PIECES - sum(x.num_rows for x in held))
                held.append(take)
                batch = batch.slice(take.num_rows)
                if sum(x.num_rows for x in held) == GROUP_PIECES:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    pieces = source.mapInArrow(tokenize, f"doc_id {kind}, start long, doc_tokens long, ids binary")
    # A fixed order makes a repeated task pack as the first attempt did.
    dealt = (
        pieces.withColumn("deal", F.xxhash64(F.lit(seed), "doc_id", "start"))
        .repartition("deal")
        .sortWithinPartitions("deal", "doc_id", "start")
        .drop("deal")
    )
    fields = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return dealt.mapInArrow(pack, f"doc_id {kind}, {fields}")
