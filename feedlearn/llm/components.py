"""Connected components of a graph given as pairs of integers.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then itself and its smaller neighbours likewise
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each
step is an aggregate and a join on the node, so a node with very many links is
summed before it is shuffled, and no neighbourhood is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.llm.tables import Workspace


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest of u and its neighbours as m."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(pairs: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``pairs`` that isn't its component's smallest.

    ``pairs`` has two integer columns. Nulls, repeated pairs and self-links are ignored.
    """
    a, b = (F.col(name).cast("long") for name in pairs.columns[:2])
    edges = work.keep(pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _to_smallest(large.distinct())
        edges = work.keep(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        )
