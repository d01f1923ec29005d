"""Link near-duplicate vectors through an inverted index with product quantisation.

Centroids part the space into lists. Every vector lies in the list of its nearest
centroid, as a code: its offset from the centroid, cut into subspaces, each given by
the nearest of a few prototypes. Every vector is also a query. It visits each list
whose border with its own list is near enough. How near is measured first: some
vectors are compared with all others, which shows how far linked vectors lie from the
borders between them. Where too few of these have links to tell, queries go half the
length of a link beyond a border, which reaches every link from one of its ends. In a list, distances to all codes come from a table of the
query's distances to the prototypes. What the codes' known errors leave possible is
decided by the exact cosine. A pair that only one of the two finds counts for both.

Equal vectors are one entry with a weight. A long list, or one with many queries, is
cut into tiles. A tile answers with sums and a spanning tree, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.llm.arrowmap import lists
from feedlearn.llm.components import connected_components
from feedlearn.llm.tables import Workspace

_TILE = 2048
_STEPS = 256
_ENOUGH = 100  # vectors with links that tell how far links reach over borders


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centres by Lloyd's method, from the first ``k`` rows; empty ones stay where they are."""
    centres = rows[:k].copy()
    for _ in range(rounds):
        own = nearest(rows, centres)
        order = np.argsort(own, kind="stable")
        held, first = np.unique(own[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], first, axis=0) / np.diff(np.append(first, len(rows)))[:, None]
    return centres


@dataclass
class Quantiser:
    """List centres and, for each subspace, the prototypes of offsets from them."""

    centres: np.ndarray
    prototypes: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Quantiser:
        centres = k_means(rows, lists)
        offsets = rows - centres[nearest(rows, centres)]
        return cls(centres, [k_means(part, codes) for part in np.array_split(offsets, subspaces, axis=1)])

    def parts(self, offsets: np.ndarray) -> list[np.ndarray]:
        return np.array_split(offsets, len(self.prototypes), axis=1)

    def encode(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of offsets and the distance of each offset from what its code stands for."""
        codes = np.stack([nearest(x, p) for x, p in zip(self.parts(offsets), self.prototypes, strict=True)], axis=1)
        meant = np.concatenate([p[c] for p, c in zip(self.prototypes, codes.T, strict=True)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(offsets - meant, axis=1)

    def distances(self, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every query offset to every code, summed from tables."""
        total = np.zeros((len(offsets), len(codes)))
        for part, prototypes, code in zip(self.parts(offsets), self.prototypes, codes.T, strict=True):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ prototypes.T + (prototypes**2).sum(axis=1)
            total += table[:, code]
        return np.sqrt(np.maximum(total, 0))

    def borders(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own list, and its distance from the border between that and every list."""
        near = rows @ self.centres.T - 0.5 * (self.centres**2).sum(axis=1)
        own = near.argmax(axis=1)
        size = (self.centres**2).sum(axis=1)
        apart = np.sqrt(np.maximum(size[own][:, None] + size - 2 * self.centres[own] @ self.centres.T, 1e-12))
        return own, (near.max(axis=1)[:, None] - near) / apart


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a`` - ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _units(column: pa.Array, dimensions: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def fit_quantiser(sample: DataFrame, dimensions: int, lists: int) -> Quantiser:
    """The quantiser of a bounded sample, fitted in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = [_units(batch.column("vector"), dimensions) for batch in batches if batch.num_rows]
        if units:
            made = Quantiser.fit(np.concatenate(units), lists)
            parts = [made.centres, *made.prototypes]
            columns = [pa.array(range(len(parts)), pa.int32()), pa.array([len(p) for p in parts], pa.int32()), pa.array([p.tobytes() for p in parts])]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "rows", "part"])

    rows = sample.select("vector").mapInArrow(run, "place int, rows int, part binary").collect()
    centres, *prototypes = (np.frombuffer(r["part"]).reshape(r["rows"], -1) for r in sorted(rows, key=lambda r: r["place"]))
    return Quantiser(centres, prototypes)


def border_distances(
    classes: DataFrame, index: Broadcast[Quantiser], ids: np.ndarray, probes: np.ndarray, least: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """How many ``probes`` have links, how far these lie from borders, ascending, and the share up to there.

    What counts is the end of a link that is nearer to the border between the lists of
    both, as one visit finds the pair. Each probe's links weigh as much as another's.
    """
    shared = classes.sparkSession.sparkContext.broadcast((ids, probes))
    width = (2 - 2 * least) ** 0.5 / 2 / _STEPS  # the nearer end is at most half a link away

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, probes = shared.value
        home, away = index.value.borders(probes)
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                units = _units(part.column("vector"), probes.shape[1])
                own, other = index.value.borders(units)
                linked = (units @ probes.T >= least) & (part.column("id").to_numpy()[:, None] != ids)
                row, probe = np.nonzero(linked)
                step = np.ceil(np.minimum(other[row, home[probe]], away[probe, own[row]]) / width).astype(np.int64)
                keys, n = np.unique(probe * (_STEPS + 1) + np.minimum(step, _STEPS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    found = classes.select("id", "vector").mapInArrow(measure, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    probe, step = np.divmod(found.column("key").to_numpy(), _STEPS + 1)
    n = found.column("n").to_numpy()
    share = np.cumsum(np.bincount(step, n / np.bincount(probe, n)[probe], _STEPS + 1))
    return len(np.unique(probe)), np.arange(_STEPS + 1) * width, share / max(share[-1], 1)


def link_vectors(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.9,
    sample_rows: int = 50_000,
    probe_rows: int = 2048,
    found: float = 0.999,
) -> DataFrame:
    """Each row's vec_id, n_links, component_id and kept.

    Two vectors are linked when their cosine, in double precision, is at least
    ``least``. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable, and kept marks the rows that have it. Vectors that
    are null, empty or zero, hold null or non-finite components, or are not as long
    as most, link with nothing. An empty table gives an empty result.

    The index is fitted on at most ``sample_rows`` rows, drawn by a hash, and holds
    every row. Queries visit as many lists as it takes to find the share ``found`` of the
    links that ``probe_rows`` of these rows have in the whole table, or all links if few of
    these rows have any.
    """
    work = Workspace(df, "vectors")
    values = F.col("vector")
    usable = (F.size(values) > 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    ) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).withColumn(
        "usable", F.coalesce(usable, F.lit(False))
    )
    lengths = rows.where("usable").groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    dimensions = common["n"] if common else 0
    fits = F.col("usable") & (F.size("vector") == dimensions)
    # Two hashes name a vector, so that equal ones are found without comparing them all.
    key = F.when(fits, F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.reverse("vector")).alias("b")))
    rows = rows.select("vec_id", key.alias("key"), "vector")
    classes = work.keep(
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    )
    total = classes.count()
    single = rows.select("vec_id", "key")
    if total == 0:
        return single.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))

    n_sample = min(sample_rows, total)
    sample = classes.orderBy(F.xxhash64("id"), "id").select("id", "vector")
    index = df.sparkSession.sparkContext.broadcast(
        fit_quantiser(sample.limit(n_sample), dimensions, max(1, min(n_sample // 16, int(total**0.5))))
    )
    probes = sample.limit(probe_rows).toArrow()
    radius = (2 - 2 * least) ** 0.5
    linked, distances, share = border_distances(
        classes, index, probes.column("id").to_numpy(), _units(probes.column("vector").combine_chunks(), dimensions), least
    )
    reach = radius / 2
    if linked >= _ENOUGH:
        reach = min(reach, max(2 * radius / dimensions**0.5, distances[np.searchsorted(share, min(found, share[-1]))]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                units = _units(part.column("vector"), dimensions)
                own, away = index.value.borders(units)
                row, at = np.nonzero(away <= reach)
                source = np.concatenate([np.arange(len(units)), row])
                bounds = np.searchsorted(row, np.arange(len(units) + 1))
                columns = [
                    pa.array(np.concatenate([own, at])),
                    pa.array(np.arange(len(source)) >= len(units)),
                    part.column("id").take(pa.array(source)),
                    part.column("weight").take(pa.array(source)),
                    pa.array(own[source]),
                    lists(at, np.append(bounds, np.full(len(row), len(row))), pa.int32()),
                    pa.array([x.tobytes() for x in units[source]], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["list", "asks", "id", "weight", "home", "visits", "unit"])

    dealt = work.keep(
        classes.select("id", "weight", "vector").mapInArrow(
            deal, "list long, asks boolean, id long, weight long, home long, visits array<int>, unit binary"
        )
    )
    tiles = dealt.groupBy("list").agg(
        F.ceil(F.sum(F.when(F.col("asks"), 0).otherwise(1)) / _TILE).alias("entry_parts"),
        F.ceil(F.sum(F.when(F.col("asks"), 1).otherwise(0)) / _TILE).alias("query_parts"),
    )
    own_parts = F.when(F.col("asks"), F.col("query_parts")).otherwise(F.col("entry_parts"))
    other_parts = F.when(F.col("asks"), F.col("entry_parts")).otherwise(F.col("query_parts"))
    placed = (
        dealt.join(tiles, "list")
        .where("entry_parts > 0 AND query_parts > 0")
        .withColumn("part", F.pmod(F.xxhash64("id"), own_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), other_parts - 1)))
        .select(
            "list",
            F.when(F.col("asks"), F.col("part")).otherwise(F.col("other")).alias("query_part"),
            F.when(F.col("asks"), F.col("other")).otherwise(F.col("part")).alias("entry_part"),
            "asks", "id", "weight", "home", "visits", "unit",
        )
    )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), float).reshape(len(ids), -1)
        centre = index.value.centres[table.column("list")[0].as_py()]
        query, entry = np.flatnonzero(asks), np.flatnonzero(~asks)
        codes, errors = index.value.encode(units[entry] - centre)
        homes, home = np.unique(table.column("home").to_numpy()[query], return_inverse=True)
        visits = table.column("visits").combine_chunks().take(pa.array(entry))
        row, at = np.repeat(np.arange(len(entry)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()
        known = np.isin(at, homes)
        asks_back = np.zeros((len(entry), len(homes)), bool)  # whether an entry is a query in those lists too
        asks_back[row[known], np.searchsorted(homes, at[known])] = True
        found, links = [], np.zeros(len(ids), np.int64)
        for low in range(0, len(query), 256):
            q = query[low : low + 256]
            possible = index.value.distances(units[q] - centre, codes) <= radius + errors + 1e-6
            some = np.flatnonzero(possible.any(axis=0))
            x = entry[some]
            near = possible[:, some] & (units[q] @ units[x].T >= least) & (ids[q][:, None] != ids[x])
            links[q] += near @ weight[x]
            links[x] += weight[q] @ (near & ~asks_back[some][:, home[low : low + 256]].T)
            i, j = np.nonzero(near)
            found.append(np.stack([q[i], x[j]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        root = spanning(len(ids), a, b)
        told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[told], "links": links[told], "root": ids[root[told]]})

    answers = work.keep(placed.groupBy("list", "query_part", "entry_part").applyInArrow(search, "id long, links long, root long"))
    joined = connected_components(answers.select("id", "root"), work)
    summed = answers.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.select("key", "id", "weight")
        .join(summed, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return single.join(named, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
