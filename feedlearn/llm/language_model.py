"""Score texts with a Katz backoff model of word pairs, and with plain word frequencies for comparison.

A text is a sequence of words and one end. Counts of words, and of words after the
word before, are discounted by Good-Turing. What that leaves for words not seen in a
context is shared out by the plain word probabilities, with a weight that makes the
context's probabilities sum to exactly one; what it leaves there is the probability
of an unknown word.

No table is sent to all tasks. Texts are dealt into chunks. A chunk first sends
the counts of its distinct words to a table parted by word, and gets back their sums. Then it sends
its distinct pairs, with their counts, to the parts of a table parted by context. The pairs
of a frequent context are dealt over several parts by their followers. A part answers each
chunk, in the order of its question, with the pairs' total counts and a few sums for each
context. From these the chunk works out discounts and backoff weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlearn.llm import words
from feedlearn.llm.arrowmap import text_blocks
from feedlearn.llm.tables import Workspace

_HELD_WORDS = 4_000_000
_START, _END = np.uint64(1), np.uint64(2)  # stand for the edges of a text among the hashes of words
_FOLLOWER_BITS = np.uint64(40)  # tell the followers of one context apart
_SUMS = ("total", "ones", "twos", "threes", "fours", "fives", "plain")  # of the pairs of a context
_NUMBERS = ("part", "chunk", "n_words", "n_contexts", "n_pairs")


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    folded = words.LOWER[data]
    starts, ends, bounds = words.word_spans(folded, offsets, words.SPACED)
    return words.hash_spans(folded, starts, ends), bounds


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, n): how often each word and the end occur, summed in the task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                held += [word_hashes(data, offsets)[0], np.full(part.num_rows, _END)]
                size += len(held[-2]) + part.num_rows
                if size > _HELD_WORDS:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def good_turing(seen: np.ndarray) -> np.ndarray:
    """Factors for counts by count, index 0 for all larger ones; ``seen[r]`` entries have count r, up to 6.

    Where the counts of counts give no factor between 0 and 1, half a count is taken off.
    """
    most = len(seen) - 2
    tail = (most + 1) * seen[most + 1] / seen[1] if seen[1] else 1.0
    out = np.ones(most + 1)
    for r in range(1, most + 1):
        factor = ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail) if seen[r] and tail != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * factors[np.where(n < len(factors), n, 0)]


class WordModel:
    """Probabilities of words without context; an unknown word has what discounts leave."""

    def __init__(self, tokens: int, seen: np.ndarray):
        self.factors = good_turing(seen)
        counts = np.arange(len(self.factors))
        left = float((seen[: len(counts)] * (counts - discounted(counts, self.factors))).sum())
        self.total = tokens + (0 if left else 1)
        self.unknown = (left or 1) / self.total

    def __call__(self, n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, discounted(n, self.factors) / self.total, self.unknown)


def counts_of_counts(n: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(n, 7), minlength=8)[:7]


def context_sums(contexts: np.ndarray, n: np.ndarray, plain: np.ndarray, rows: int) -> np.ndarray:
    """``_SUMS`` of ``rows`` contexts: all counts, pairs that occur once to five times, and followers' plain mass."""
    few = [np.bincount(contexts[n == count], minlength=rows) for count in range(1, 6)]
    return np.stack([np.bincount(contexts, n, rows), *few, np.bincount(contexts, np.where(n > 0, plain, 0), rows)])


def weigh(contexts: np.ndarray, n: np.ndarray, sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of pairs with the counts ``n``, and backoff weights of the contexts."""
    total, few, others = sums[0], sums[1:-1], 1 - sums[-1]
    taken = total - (np.arange(1, 6) * (1 - factors[1:])) @ few
    # A context with frequent followers only has no discount; one more count keeps room for others.
    total = total + (taken >= total)
    return discounted(n, factors) / total[contexts], (1 - taken / total) / np.maximum(others, 1e-12)


def context_table(contexts: np.ndarray, n: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of distinct (context, follower) pairs and backoff weights of the contexts.

    ``contexts`` has the number of each pair's context, ascending from 0; ``n`` are the pairs'
    counts, some of them 0, and ``plain`` the followers' probabilities without context.
    """
    sums = context_sums(contexts, n, plain, int(contexts[-1]) + 1)
    return weigh(contexts, n, sums, good_turing(counts_of_counts(n)))


def _pack(*columns: np.ndarray) -> list[bytes]:
    """Compressed numbers, with the first bytes of all before the second ones and so on."""
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T for c in columns)
    return [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in planes]


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def _steps(ordered: np.ndarray) -> np.ndarray:
    """Ascending numbers as differences, which pack better; ``cumsum`` undoes it."""
    return np.diff(ordered, prepend=np.uint64(0))


def _ends(ordered: np.ndarray, parts: int) -> list[int]:
    """Where each of ``parts`` equal ranges of 64-bit hashes begins and ends among ascending ones."""
    edges = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)
    return [0, *np.searchsorted(ordered, edges).tolist(), len(ordered)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``np.unique`` with first places and inverse, as 32-bit numbers and with fewer copies at a time."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    ordered = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    distinct, first = ordered[fresh], order[fresh]
    del ordered
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(fresh, dtype=np.int32) - np.int32(1)
    return distinct, first, inverse


class Chunk:
    """The words of a chunk of texts, and, once their counts are known, its pairs.

    A part of a table is a range of hashes, so what is in order is also in the order of parts.
    Millions of words share a task's memory with what they are compared with, so each is kept
    as its 32-bit number among the chunk's distinct ones.
    """

    def __init__(self, texts: pa.Table, parts: int):
        self.parts = parts
        after, sizes = [], []
        self.ids = []
        for batch in texts.to_batches():
            for part, data, offsets in text_blocks(batch, "text"):
                hashes, bounds = word_hashes(data, offsets)
                after.append(np.insert(hashes, bounds[1:], _END))
                sizes.append(np.diff(bounds) + 1)
                self.ids.append(part.column("doc_id"))
        self.sizes, hashes = np.concatenate(sizes), np.concatenate(after)
        del after
        self.words, _, self.word = _distinct(hashes)
        del hashes
        self.row = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.learns = texts.column("learns").to_numpy()[self.row]
        self.word_ends = _ends(self.words, parts)

    def read(self, replies: pa.Table, name: str, ends: list[int], kind: type) -> np.ndarray:
        """The column ``name`` of the parts' replies, put together."""
        out = np.zeros(ends[-1], kind)
        for part, packed in zip(*(replies.column(c).to_pylist() for c in ("part", name)), strict=True):
            low, high = ends[part : part + 2]
            out[low:high] = _unpack(packed, high - low, kind)
        return out

    def pair_up(self, counts: np.ndarray, spread: np.ndarray) -> None:
        """Number the distinct pairs and deal them to parts.

        ``counts`` are those of ``words``, and ``spread`` the number of parts that share the
        pairs of each as a context. All of these are asked for their sums.
        """
        self.counts = counts
        # Before a text's first word stands the end of another text. It is as frequent as the start, and stands for it.
        before = np.roll(self.word, 1)
        held = np.bincount(before, minlength=len(self.words)) > 0
        number = (np.cumsum(held) - 1).astype(np.uint64) << _FOLLOWER_BITS
        self.contexts = self.words[held]
        self.contexts[self.contexts == _END] = _START
        # A word's count tells it from others as well, so half of its hash will do.
        follower = (self.words >> np.uint64(32)) | (np.minimum(counts, 255).astype(np.uint64) << np.uint64(32))
        keys = number[before]
        del before
        keys |= follower[self.word]
        self.keys, first, self.inverse = _distinct(keys)
        del keys
        self.follower_count = counts[self.word[first]]
        self.context = (self.keys >> _FOLLOWER_BITS).astype(np.int32)
        spread = spread[held].astype(np.int64)
        begin = np.cumsum(spread) - spread
        owner = np.repeat(np.arange(len(spread)), spread)
        home = np.repeat(np.arange(self.parts), np.diff(_ends(self.contexts, self.parts)))
        part = (home[owner] + np.arange(len(owner)) - begin[owner]) % self.parts
        order = np.argsort(part, kind="stable")
        rank = np.argsort(order, kind="stable").astype(np.int32)
        place = rank[begin[self.context] + self.keys.astype(np.uint32) % spread[self.context]]
        self.order = np.argsort(place, kind="stable").astype(np.int32)
        self.asked = owner[order]
        self.runs = np.bincount(place, minlength=len(order))
        self.context_ends = np.searchsorted(part[order], np.arange(self.parts + 1)).tolist()
        self.pair_ends = np.concatenate([[0], np.cumsum(self.runs)])[self.context_ends].tolist()

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, len(self.sizes))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows with the columns ``names``, each a number or packed ones."""
    kinds = [pa.int64() if name in _NUMBERS else pa.binary() for name in names]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def _schema(names: list[str]) -> str:
    return ", ".join(f"{name} {'long' if name in _NUMBERS else 'binary'}" for name in names)


def score_texts(
    docs: DataFrame,
    learns: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 16 << 20,
    most_uses: int = 1 << 18,
) -> DataFrame:
    """Each row's doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The models learn from the rows for which ``learns`` holds (all by default). Words are
    parted by ASCII white space and compared without regard to the case of A-Z; the end
    of a text is a token too. ``score`` is the Katz model's log10 probability of the text,
    in which all unknown words are one. ``base_score`` is the sum of
    log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens with c, N and V the count of
    the token, of all tokens and of distinct ones in the training texts (train_tokens is
    N); n_known counts the tokens with c > 0. A null text is empty and has its end alone.
    Repeated rows each give a row, and an empty table gives an empty result.

    Texts are dealt into chunks of about ``chunk_bytes``, and the pairs of a context over
    one part more for every ``most_uses`` times that it occurs. Neither changes the scores.
    """
    work = Workspace(docs, "language-model")
    source = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.lit(True) if learns is None else learns, F.lit(False)).alias("learns"),
    )
    parts = int((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes) + 1
    counts = work.keep(word_counts(source.where("learns")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, scale = total[0], total[0] + 0.5 * (total[1] + 1)
    seen = np.zeros(7)
    for row in counts.where("n <= 6").groupBy("n").agg(F.count("*").alias("entries")).collect():
        seen[row["n"]] = row["entries"]
    plain = WordModel(tokens, seen)

    # Each step below groups the texts by chunk alike, so Spark shuffles them once.
    dealt = source.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("chunk"), "doc_id", "text", "learns")
    texts = dealt.groupBy("chunk")

    def ask_words(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, parts)
        n, unlearned = (np.bincount(chunk.word, x, len(chunk.words)).astype(np.uint32) for x in (chunk.learns, ~chunk.learns))
        rows = []
        for part in range(parts):
            own = slice(*chunk.word_ends[part : part + 2])
            rows.append((part, table.column("chunk")[0].as_py(), own.stop - own.start, *_pack(_steps(chunk.words[own]), n[own], unlearned[own])))
        return _table(rows, word_names)

    def count_words(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        keys = [np.cumsum(_unpack(row["words"], row["n_words"], np.uint64), dtype=np.uint64) for row in asked]
        _, _, inverse = _distinct(np.concatenate(keys))
        total, unlearned = (
            np.bincount(inverse, np.concatenate([_unpack(row[name], row["n_words"], np.uint32) for row in asked]), 1).astype(np.int64)
            for name in ("n", "unlearned")
        )
        spread = np.minimum((total + unlearned) // most_uses + 1, parts)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return _table(
            [
                (row["chunk"], row["part"], *_pack(total[own], spread[own]))
                for row, own in zip(asked, np.split(inverse, ends), strict=True)
            ],
            count_names,
        )

    def pair_up(chunk: Chunk, counts: pa.Table) -> None:
        chunk.pair_up(*(chunk.read(counts, name, chunk.word_ends, np.int64) for name in ("count", "spread")))

    def ask_pairs(table: pa.Table, counts: pa.Table) -> pa.Table:
        chunk = Chunk(table, parts)
        pair_up(chunk, counts)
        n = np.bincount(chunk.inverse, chunk.learns, len(chunk.keys)).astype(np.uint32)[chunk.order]
        follower, count = chunk.keys.astype(np.uint32)[chunk.order], chunk.follower_count[chunk.order]
        contexts = chunk.contexts[chunk.asked]
        rows = []
        for part in range(parts):
            c, p = (slice(*ends[part : part + 2]) for ends in (chunk.context_ends, chunk.pair_ends))
            packed = _pack(_steps(contexts[c]), chunk.runs[c].astype(np.uint32), follower[p], n[p], count[p])
            rows.append((part, table.column("chunk")[0].as_py(), c.stop - c.start, p.stop - p.start, *packed))
        return _table(rows, pair_names)

    def count_pairs(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()

        def column(name: str, size: str, kind: type) -> np.ndarray:
            return np.concatenate([_unpack(row[name], row[size], kind) for row in asked])

        contexts = [np.cumsum(_unpack(row["contexts"], row["n_contexts"], np.uint64), dtype=np.uint64) for row in asked]
        distinct, number = np.unique(np.concatenate(contexts), return_inverse=True)
        count = column("count", "n_pairs", np.int64)
        keys = np.repeat(number, column("runs", "n_contexts", np.uint32)).astype(np.uint64) << _FOLLOWER_BITS
        keys |= column("followers", "n_pairs", np.uint32).astype(np.uint64) | (np.minimum(count, 255).astype(np.uint64) << np.uint64(32))
        keys, first, inverse = _distinct(keys)
        total = np.bincount(inverse, column("n", "n_pairs", np.uint32), len(keys)).astype(np.int64)
        sums = context_sums((keys >> _FOLLOWER_BITS).astype(np.int64), total, plain(count[first]), len(distinct))
        seen = counts_of_counts(total).tobytes()
        pairs = np.split(inverse, np.cumsum([row["n_pairs"] for row in asked])[:-1])
        own = np.split(number, np.cumsum([row["n_contexts"] for row in asked])[:-1])
        return _table(
            [(row["chunk"], row["part"], seen, *_pack(total[p], *sums[:, c])) for row, p, c in zip(asked, pairs, own, strict=True)],
            sum_names,
        )

    word_names, count_names = ["part", "chunk", "n_words", "words", "n", "unlearned"], ["chunk", "part", "count", "spread"]
    pair_names = ["part", "chunk", "n_contexts", "n_pairs", "contexts", "runs", "followers", "n", "count"]
    sum_names = ["chunk", "part", "seen", "pairs", *_SUMS]
    counted = texts.applyInArrow(ask_words, _schema(word_names)).groupBy("part").applyInArrow(count_words, _schema(count_names))
    asked = texts.cogroup(counted.groupBy("chunk")).applyInArrow(ask_pairs, _schema(pair_names))
    summed = asked.groupBy("part").applyInArrow(count_pairs, _schema(sum_names))
    replies = counted.unionByName(summed, allowMissingColumns=True)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, parts)
        is_count = pc.is_valid(replies.column("count"))
        pair_up(chunk, replies.filter(is_count))
        summed = replies.filter(pc.invert(is_count))
        # Every part replies to every chunk, so all chunks have the same factors.
        factors = good_turing(sum(np.frombuffer(seen, np.int64) for seen in summed.column("seen").to_pylist()))
        n = np.empty(len(chunk.keys), np.int64)
        n[chunk.order] = chunk.read(summed, "pairs", chunk.pair_ends, np.int64)
        sums = [np.bincount(chunk.asked, chunk.read(summed, name, chunk.context_ends, float), len(chunk.contexts)) for name in _SUMS]
        p, weight = weigh(chunk.context, n, np.stack(sums), factors)
        value = np.log10(np.where(p > 0, p, weight[chunk.context] * plain(chunk.follower_count)))
        return pa.table(
            {
                "doc_id": pa.chunked_array(chunk.ids),
                "n_tokens": chunk.sizes,
                "n_known": chunk.by_text((chunk.counts > 0)[chunk.word]).astype(np.int64),
                "train_tokens": np.full(len(chunk.sizes), tokens, np.int64),
                "base_score": chunk.by_text(np.log10((chunk.counts + 0.5) / scale)[chunk.word]),
                "score": chunk.by_text(value[chunk.inverse]),
            }
        )

    kind = source.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(replies.groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
