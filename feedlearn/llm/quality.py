"""Score the quality of whole texts with a byte-level convolutional network.

Every text is covered by overlapping chunks of 16 bytes, one every 8 bytes.
Learned filters look at each chunk, the strongest answer of each filter over the
whole text is kept, and a logistic layer combines the answers into one
probability. Besides its value, each byte shows the filters whether its word
repeats the word before it.

Training and scoring are NumPy inside Spark tasks. The network is fitted in one
task on a bounded sample of labelled rows; scoring passes once over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.llm import words
from feedlearn.llm.arrowmap import annotate, text_bytes

STEP = 8
_SYMBOLS = 512  # byte values, then the same in a repeated word


@dataclass
class ByteNet:
    """Parameters: byte vectors, filters (two steps of bytes each), their biases and the output layer."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, seed: int, depth: int = 8, filters: int = 32) -> ByteNet:
        rng = np.random.default_rng(seed)
        size = 2 * STEP * depth
        return cls(
            rng.normal(0, 0.5, (_SYMBOLS, depth)).astype(np.float32),
            rng.normal(0, size**-0.5, (size, filters)).astype(np.float32),
            np.zeros(filters, np.float32),
            np.append(rng.normal(0, 0.1, filters), 0).astype(np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.out]

    def answers(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each filter's answer to the chunk that begins at each step; ``first``: the texts' first steps."""
        steps = self.vectors[symbols].reshape(len(symbols) // STEP, -1)
        half = steps.shape[1]
        chunks = steps @ self.filters[:half]
        chunks[:-1] += (steps @ self.filters[half:])[1:]
        chunks[np.append(first[1:], len(chunks)) - 1] = -np.inf  # the padding after each text
        return chunks

    def combine(self, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(strongest + self.bias, 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.out[:-1] + self.out[-1], -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols, first = as_steps(data, offsets)
        return self.combine(np.maximum.reduceat(self.answers(symbols, first), first, axis=0))[1]


def as_steps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols, each padded with zeros to whole steps and one more; their first steps."""
    starts, ends, bounds = words.word_spans(data, offsets, words.SPACED)
    hashes = words.hash_spans(data, starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][np.diff(bounds) > 0]] = False
    flags = np.zeros(len(data) + 1, np.int8)
    flags[starts[again]] += 1
    flags[ends[again]] -= 1
    values = data.astype(np.int16) + (np.cumsum(flags[:-1], dtype=np.int16) << 8)
    steps = -(-np.diff(offsets) // STEP) + 2
    first = np.concatenate([[0], np.cumsum(steps)])
    symbols = np.zeros(first[-1] * STEP, np.int16)
    symbols[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], np.diff(offsets))] = values
    return symbols, first[:-1]


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, seed: int, steps: int, batch: int = 64) -> ByteNet:
    """Fit a network by Adam on weighted log loss; a filter learns from the chunk it answered to most."""
    net = ByteNet.fresh(seed)
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    depth, step = net.vectors.shape[1], 0
    while step < steps:
        order = rng.permutation(len(labels))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            rate = 0.01 * max(0, 1 - step / steps) + 0.0005
            symbols, first = as_steps(*text_bytes(texts.take(pa.array(rows))))
            answers = net.answers(symbols, first)
            ends = np.append(first[1:], len(answers))
            best = np.stack([answers[a:b].argmax(axis=0) + a for a, b in zip(first, ends, strict=True)])
            hidden, p = net.combine(np.take_along_axis(answers, best, axis=0))
            error = ((p - labels[rows]) * weights[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.out[:-1] * (hidden > 0)
            seen = symbols[best[:, :, None] * STEP + np.arange(2 * STEP)]
            chunk = net.vectors[seen].reshape(*best.shape, -1)
            to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, depth)
            vectors = np.stack([np.bincount(seen.ravel(), to_bytes[:, d], _SYMBOLS) for d in range(depth)], axis=1)
            slopes = [
                vectors.astype(np.float32),
                np.einsum("rf,rfc->cf", back, chunk),
                back.sum(axis=0),
                np.append(error @ hidden, error.sum()),
            ]
            step += 1
            for value, slope, (mean, square) in zip(net.parts(), slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def train_quality_net(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 4000,
    steps: int = 500,
    seed: int = 0,
) -> ByteNet | None:
    """Fit a network on at most ``max_rows`` labelled rows, half of them from each label if there are enough.

    Rows are drawn by a hash of their id and weighted so that each label counts as in
    all of ``labels``. Labels other than 0 and 1 are ignored. Without a text for either
    label there is nothing to learn, and the result is None.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    halves = [
        known.where(F.col("label") == value).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows // 2)
        for value in (0, 1)
    ]
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        F.broadcast(halves[0].union(halves[1])), "doc_id"  # at most max_rows ids
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("doc_id")
        y = table.column("label").to_numpy()
        share = np.array([counts.get(0, 0), counts.get(1, 0)]) / sum(counts.values())
        drawn = np.bincount(y, minlength=2) / len(y)
        if drawn.min() == 0:
            return
        net = fit(table.column("text").combine_chunks(), y, (share / drawn)[y], seed, steps)
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in net.parts()])], names=["part"])

    # Only the sample moves to the task that learns; coalescing would read all documents there.
    parts = [row[0] for row in sample.repartition(1).mapInArrow(run, "part binary").collect()]
    if not parts:
        return None
    shapes = [p.shape for p in ByteNet.fresh(0).parts()]
    return ByteNet(*(np.frombuffer(p, np.float32).reshape(s) for p, s in zip(parts, shapes, strict=True)))


def score_quality(docs: DataFrame, net: ByteNet | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row (all by default) and its ``score`` from 0 to 1.

    A null text scores like an empty one. Without a network every score is 0.5. A
    column named ``score`` is replaced.
    """

    def make_work():
        def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
            scores = np.full(len(offsets) - 1, 0.5) if net is None else net.score(data, offsets).astype(float)
            return {"score": pa.array(scores)}

        return work

    return annotate(docs, text, make_work, [T.StructField("score", T.DoubleType())], keep)
