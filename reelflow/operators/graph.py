"""Graph algorithms for links and for memberships (for example actor -> film).

Two members are linked when they share a group. All pairs within a group,
quadratic in its size, are never materialized: components need one link from
each member to the smallest of its group, and distances walk from members to
groups and back.

Iterative jobs cut their lineage every round with ``checkpoint()``, which
writes to the reliable folder named by ``spark.checkpoint.dir``, so a lost
executor costs one round rather than the whole computation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component_id)`` for every node of ``links``: the smallest node that links lead to.

    Every round ties a node's larger neighbours, then its smaller ones, to the
    smallest neighbour. This halves long chains, so the number of rounds grows
    with the logarithm of the graph's size. Nodes may have any number of links:
    minima are aggregated before the shuffle and joined back.
    """
    state = None
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        up = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = _cut(up)
        nearest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _cut(down.unionByName(nearest.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            break
        state = now
    roots = links.select(F.explode(F.array(a, b)).alias("u")).distinct().join(edges, "u", "left")
    return roots.select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component_id"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component_id)``: the smallest node id reachable from each node.

    ``nodes`` has one column ``node``; ``edges`` holds ``(node, group)`` memberships.
    """
    first = edges.groupBy(group).agg(F.min(node).alias("first"))
    found = link_components(edges.join(first, group), node, "first").withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component_id", node).alias("component_id"))


def hop_distances(edges: DataFrame, node: str, group: str, source) -> DataFrame:
    """``(node, hops)``: fewest member-to-member links from ``source`` to every reachable node.

    Breadth-first search until no new member is found. A step leads to groups
    that the last step has not used yet, and to their members outside the last
    frontier; anything older is out of reach, so each round reads and writes the
    frontier only.
    """
    member = _cut(edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct())
    frontier = edges.sparkSession.createDataFrame([(source,)], "n long")
    levels, used, hops = [frontier.withColumn("hops", F.lit(0))], member.select("g").limit(0), 0
    while True:
        used = _cut(member.join(frontier, "n").select("g").distinct().join(used, "g", "left_anti"))
        frontier = _cut(member.join(used, "g").select("n").distinct().join(frontier, "n", "left_anti"))
        if frontier.isEmpty():
            return _union(levels).select(F.col("n").alias(node), "hops")
        hops += 1
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if len(levels) == 50:  # keeps the plan of the result small
            levels = [_cut(_union(levels))]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
