"""Graph jobs over links, as iterated DataFrame joins.

Every round is staged in the shared checkpoint folder, so lineage stays one
round long and a lost executor costs one round. Rounds go on until nothing new
appears: no depth or size is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def upstream_closure(edges: DataFrame) -> DataFrame:
    """All (node, upstream, distance) with ``upstream`` reachable from ``node``
    over one or more ``src → dst`` edges, at the least distance; a node never
    lists itself and cycles end the walk.

    Each distance is written once and the result reads all of them together.
    """
    e = edges.select(F.col("src"), F.col("dst")).filter(F.col("src") != F.col("dst")).distinct()
    e = stage(e, "edges")
    frontier = e.select(F.col("src").alias("node"), F.col("dst").alias("upstream"), F.lit(1).alias("distance"))
    known = [frontier]
    while True:
        step = frontier.join(e.select(F.col("src").alias("upstream"), F.col("dst").alias("next")), "upstream").select(
            "node", F.col("next").alias("upstream"), (F.col("distance") + 1).alias("distance")
        ).filter(F.col("node") != F.col("upstream")).dropDuplicates(["node", "upstream"])
        seen = reduce(DataFrame.unionByName, known)
        frontier = stage(step.join(seen, ["node", "upstream"], "left_anti"), "frontier")
        if frontier.isEmpty():
            return seen
        known.append(frontier)


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another node; nodes have the
    same root exactly when a path of undirected ``src``, ``dst`` links joins them.

    Contraction: each node points at the first of itself and its neighbours in
    a fixed hashed order, pointers are followed once more, and the links between
    different targets form the next, smaller graph. Long chains and stars both
    shrink by a factor each round, so rounds grow with the logarithm of the
    longest path. Minima are pre-aggregated before the shuffle, so one node may
    hold any share of the links. Links with a null end are ignored.
    """
    one_way = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    links = stage(one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .distinct(), "links")
    roots = links.select(F.col("src").alias("node"), F.col("src").alias("root")).distinct()

    def order(name):
        return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))

    while not links.isEmpty():
        first = links.groupBy("src").agg(F.min(order("dst")).alias("best")) \
            .select("src", F.least("best", order("src"))["id"].alias("target"))
        first = stage(first, "targets")
        then = first.select(F.col("src").alias("target"), F.col("target").alias("final"))
        targets = stage(first.join(then, "target").select("src", "final"), "targets")
        roots = stage(roots.join(targets.withColumnRenamed("src", "root"), "root", "left")
                      .select("node", F.coalesce("final", "root").alias("root")), "roots")
        links = stage(
            links.join(targets, "src").select(F.col("final").alias("a"), F.col("dst").alias("src"))
            .join(targets, "src").select(F.col("a").alias("src"), F.col("final").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct(), "links")
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, group_id, group_size): group_id is the least node of the component."""
    roots = component_roots(edges)
    placed = nodes.select("node").distinct().join(roots, "node", "left") \
        .select("node", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "root").select("node", "group_id", "group_size")
