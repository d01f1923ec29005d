"""Near-duplicate documents: an exact Jaccard join on word shingles by parity sketches.

A document is the set of its word shingles. Each shingle flips one bit of a
sketch, so the sketches of two sets differ in at most as many bits as the sets
have elements in only one of them. Two sets within the wanted similarity differ
in at most ``d`` elements, where ``d`` follows from the larger size:

1. Sizes fall into bands. The sketch of a band is dealt into more than ``d``
   blocks, so two similar sets agree in whole blocks. A block is kept as the XOR
   of the positions flipped in it. Blocks with the fewest elements are left out:
   with ``d + 1 + e`` blocks, the fullest one in which two sets agree is never
   among the ``e`` emptiest of either.
2. Sets that share a block are candidates. Within a block each set is first held
   against one other; only sets that are then still in different components are
   compared with each other, by the Hamming distance of short sketches, nearest first.
3. Candidates are verified on their whole texts. Links give components.

Equal sets count as one set throughout, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.llm import words
from feedlearn.llm.arrowmap import annotate, lists, text_bytes
from feedlearn.llm.components import connected_components
from feedlearn.llm.sharing import shared_keys
from feedlearn.llm.tables import Workspace

SKETCH_BYTES = 128
_BAND_GROWTH = 1.5
_TILE = 4096
_FEW = 8  # links found in a pass are few when below this part of all


def allowed_difference(total: int | np.ndarray, share: tuple[int, int]):
    """The most elements that sets of ``total`` elements together may not have in common."""
    num, den = share
    return total * (den - num) // (den + num)


def band_edges(top: int) -> np.ndarray:
    """Smallest sizes of the size bands, up to a band that starts beyond ``top``."""
    edges = [1]
    while edges[-1] <= top:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND_GROWTH)))
    return np.array(edges)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the texts' bounds."""
    folded = words.LOWER[data]
    starts, ends, bounds = words.word_spans(folded, offsets, words.SPACED)
    return words.distinct_per_row(*words.shingles(words.hash_spans(folded, starts, ends), bounds, width))


def xor_by(cells: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.bitwise_xor.at(out, cells, values)
    return out


def block_keys(values: np.ndarray, share: tuple[int, int], first: int, after: int) -> np.ndarray:
    """Keys of one set's sketch blocks for the band of sizes ``first`` to ``after - 1``."""
    differing = int(allowed_difference(2 * (after - 1), share))
    blocks = differing + 1 + (differing + 3) // 4
    block = ((values * np.uint64(blocks)) >> np.uint64(48)).astype(np.int64)
    filled = np.bincount(block, minlength=blocks)
    keys = xor_by(block, words.mix(values + np.uint64(1)), blocks)
    fullest = np.argsort(-(filled * blocks + np.arange(blocks)))[: differing + 1]
    return words.mix(keys[fullest] + words.mix(fullest.astype(np.uint64) + np.uint64(first << 24)))


def sketches(docs: DataFrame, doc_id: str, text: str, width: int, share: tuple[int, int]) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id, and on a set's first row in a task its sketch and block keys."""

    def make_work():
        seen: set[int] = set()

        def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
            values, bounds = shingle_sets(data, offsets, width)
            sizes = np.diff(bounds)
            rows = len(sizes)
            row = np.repeat(np.arange(rows), sizes)
            spread = words.mix(values + np.uint64(7))
            set_ids = words.mix(xor_by(row, spread, rows) + sizes.astype(np.uint64)).view(np.int64)
            bits = np.zeros(rows * SKETCH_BYTES, np.uint8)
            at = (spread & np.uint64(SKETCH_BYTES * 8 - 1)).astype(np.int64)
            np.bitwise_xor.at(bits, row * SKETCH_BYTES + (at >> 3), (1 << (at & 7)).astype(np.uint8))
            edges = band_edges(int(sizes.max(initial=0)) * share[1] // share[0] + 1).tolist()
            keys, ends, short = [np.zeros(0, np.uint64)], [0], []
            for i, (size, name) in enumerate(zip(sizes.tolist(), set_ids.tolist(), strict=True)):
                total = ends[-1]
                fresh = size > 0 and name not in seen
                short.append(bits[i * SKETCH_BYTES : (i + 1) * SKETCH_BYTES].tobytes() if fresh else None)
                if fresh:
                    seen.add(name)
                    for first, after in zip(edges, edges[1:]):
                        # A set joins its own band and those of larger sets that it may be similar to.
                        # Where sets may not differ at all, similar ones are equal, so one set already.
                        if after > size and size * share[1] >= share[0] * first and allowed_difference(2 * (after - 1), share):
                            keys.append(block_keys(values[bounds[i] : bounds[i + 1]], share, first, after))
                            total += len(keys[-1])
                ends.append(total)
            return {
                "n_shingles": pa.array(sizes),
                "set_id": pa.array(set_ids),
                "sketch": pa.array(short, pa.binary()),
                "keys": lists(np.concatenate(keys).view(np.int64), np.array(ends), pa.int64()),
            }

        return work

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
    ]
    return annotate(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", make_work, fields, ["doc_id"])


def tile_starts(table: pa.Table) -> np.ndarray:
    """Which rows of a table ordered by tile begin a tile."""
    fresh = np.zeros(table.num_rows, bool)
    fresh[:1] = True
    for name in ("key", "low", "high"):
        values = table.column(name).to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return fresh


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of many tiles each; no tile is cut where a batch ends."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = np.flatnonzero(tile_starts(held))
        if len(starts) > 1:
            yield held.slice(0, starts[-1])
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held


def near_in_tiles(table: pa.Table, share: tuple[int, int], nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of one tile and different components whose sketches allow a link.

    Every row is held against the next one of its tile, then the one after, and so on,
    for all tiles of the table at once.
    """
    sets, component, size, part, low, high = (
        table.column(name).to_numpy() for name in ("set_id", "component", "n_shingles", "part", "low", "high")
    )
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(sets), -1)
    starts = np.flatnonzero(tile_starts(table))
    end = np.repeat(np.append(starts[1:], len(sets)), np.diff(np.append(starts, len(sets))))
    across = low != high
    best = np.full(len(sets), SKETCH_BYTES * 8 + 1)
    nearest = np.zeros(len(sets), np.int64)
    found = [np.zeros((2, 0), np.int64)]
    row, step = np.arange(len(sets)), 1
    while len(row := row[row + step < end[row]]):
        other = row + step
        step += 1
        most = allowed_difference(size[row] + size[other], share)
        near = (component[row] != component[other]) & (np.abs(size[row] - size[other]) <= most)
        near &= ~across[row] | (part[row] != part[other])
        one, two, most = row[near], other[near], most[near]
        apart = np.bitwise_count(bits[one] ^ bits[two]).sum(axis=1, dtype=np.int64)
        allowed = apart <= most
        if nearest_only:
            allowed &= apart < best[one]
            best[one[allowed]] = apart[allowed]
            nearest[one[allowed]] = two[allowed]
        else:
            found.append(np.stack([one[allowed], two[allowed]]))
    if nearest_only:
        one = np.flatnonzero(best <= SKETCH_BYTES * 8)
        found.append(np.stack([one, nearest[one]]))
    one, two = sets[np.concatenate(found, axis=1)]
    return np.minimum(one, two), np.maximum(one, two)


def close_in_tiles(rows: DataFrame, share: tuple[int, int], nearest_only: bool) -> DataFrame:
    """Pairs (a, b) of sets in one block and different components whose sketches allow a link.

    ``rows``: key, set_id, component, n_shingles, sketch, members (sets with the key).
    A block of many sets is cut into tiles of some thousand sets against as many. With
    ``nearest_only``, a set gives one pair a tile at most.
    """
    parts = F.ceil(F.col("members") / _TILE)
    part = F.pmod(F.xxhash64("set_id"), parts)
    tiled = (
        rows.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .select("key", "low", "high", "part", "set_id", "component", "n_shingles", "sketch")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            a, b = near_in_tiles(table, share, nearest_only)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    tile = ["key", "low", "high"]
    ordered = tiled.repartition(*tile).sortWithinPartitions(*tile, "set_id")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def verified(pairs: DataFrame, texts: DataFrame, width: int, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets are similar enough, by exact count."""
    sides = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, two = (shingle_sets(*text_bytes(batch.column(c).slice(i, 1)), width)[0] for c in (2, 3))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep[i] = both * share[1] >= share[0] * (len(one) + len(two) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    share: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id.

    Two texts are linked when 100 * |common shingles| >= 80 * |all their shingles|
    (``share``); a text of fewer than ``width`` words is one shingle. component_id is
    the smallest doc_id that links lead to, the row's own included. Words are parted
    by ASCII white space and compared without regard to the case of A-Z. Texts that
    are null or without words link with nothing. Repeated rows each give a row, equal
    texts share a component, and an empty table gives an empty result.
    """
    work = Workspace(docs, "near-duplicates")
    table = work.keep(sketches(docs, doc_id, text, width, share))
    sets = table.where("sketch IS NOT NULL").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "sketch")
    blocks = table.where("size(keys) > 0").select(F.explode("keys").alias("key"), "set_id")
    shared = work.keep(shared_keys(blocks).withColumnRenamed("member", "set_id"))
    members = shared.select("key", "set_id")
    candidates = members.select("set_id").distinct()
    chosen = table.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(candidates, "set_id")
    texts = work.keep(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(chosen, "doc_id").select("set_id", "text")
    )
    short = work.keep(sets.join(candidates, "set_id"))

    stars = shared.where("set_id != first").groupBy(F.col("set_id").alias("b")).agg(F.min("first").alias("a"))
    stars = work.keep(stars.select("a", "b"))
    links = work.keep(verified(stars, texts, width, share))
    joined = connected_components(links, work)

    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    # Components grow by their sets' nearest neighbours until that finds few more links. What is
    # then still apart is compared in full; those are mostly pairs just short of the similarity.
    nearest_only, known = True, links.count()
    while True:
        labels = joined.withColumnRenamed("node", "set_id")
        rows = members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        mixed = (
            rows.groupBy("key")
            .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"))
            .where("least < most")
            .select("key", "members")
        )
        # Only sets with such a key need their sketches.
        others = close_in_tiles(rows.join(mixed, "key").join(short, "set_id"), share, nearest_only)
        pairs = work.keep(others.join(tested, ["a", "b"], "left_anti"))
        more = work.keep(verified(pairs, texts, width, share))
        tested = tested.union(pairs)
        added = more.count()
        known += added
        if added:
            links = links.union(more)
            joined = connected_components(links, work)
        if not nearest_only:
            break
        nearest_only = added * _FEW > known

    classes = (
        table.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("set_id", "component_id")
    alone = table.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        table.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id").union(alone)
    )
