"""Connected components of a large undirected graph, as DataFrame rounds.

The rounds alternate the *large-star* and *small-star* steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each edge
is kept as ``(u, v)`` with ``v < u``: a node pointing at a smaller one.

- large-star: every node ``u`` finds ``m(u)``, the least of itself and its
  neighbours, and every larger neighbour of ``u`` is re-pointed at ``m(u)``;
- small-star: every node ``u`` finds the least of its smaller neighbours,
  and ``u`` and those neighbours are all pointed at it.

Both steps keep the components and shrink them to stars, in
``O(log^2 n)`` rounds. The per-node minimum is a map-side combined
aggregation, and it is joined back to the edges on the node, so a node with
a third of all edges is never gathered into one task's memory (adaptive
execution splits the skewed join side). Each round ends in a stored
table, so the plan stays short and a lost executor recomputes at most
one round.

The loop stops when the edges form stars: every node points at exactly one
node, and no node that is pointed at points anywhere. The stars are then
exactly the components, so the result is exact whatever number of rounds
it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorscope import session


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct ``(u, v)`` with ``v < u``; self loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = e.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    many_parents = e.groupBy("u").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    parents_pointing = e.select(F.col("v").alias("u")).join(e.select("u"), "u", "left_semi")
    return many_parents.isEmpty() and parents_pointing.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label of every node that has an edge.

    ``edges`` has string (or otherwise ordered) columns ``src`` and ``dst``.
    Returns ``node`` and ``component``, the least node of its component.
    """
    edges = session.materialise(edges.select("src", "dst"), "edges")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    e = session.materialise(_oriented(edges), "stars")
    while not _is_star_forest(e):
        e = session.materialise(_small_star(_large_star(e)), "stars")
    parent = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(parent, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
