"""Connected components of an undirected graph, by alternating star steps.

Each round hangs the neighbours of every node on the smallest node among
them. Edge lists shrink towards stars whose centre is the component's
smallest node, in a number of rounds that grows with the logarithm of the
graph's longest path. A node with very many neighbours is no problem: its
smallest neighbour is a partial aggregate, and the join that follows is one
that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import staged


def _centred(edges: DataFrame, only_larger: bool) -> DataFrame:
    """One star step. ``edges`` holds (node, near) pairs with near < node.

    With ``only_larger`` every node's larger neighbours are moved to the
    smallest node of its neighbourhood; otherwise the smaller ones are.
    """
    if only_larger:
        sides = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    else:
        sides = edges
    centre = sides.groupBy("node").agg(F.min("near").alias("centre"))
    centre = centre.select("node", F.least("node", "centre").alias("centre"))
    linked = sides.join(centre, "node")
    if only_larger:
        moved = linked.where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), "centre")
    else:
        moved = linked.select(F.col("near").alias("node"), "centre").unionByName(centre)
    return (moved.where(F.col("node") != F.col("centre"))
            .select("node", F.col("centre").alias("near")).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges``; root is the smallest node of
    its component. Loops and repeated edges are allowed, null ends are
    ignored, and an empty edge list gives an empty result."""
    links = staged(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        links = staged(_centred(_centred(links, only_larger=True), only_larger=False), "links")
    roots = links.select(F.col("near").alias("node"), F.col("near").alias("root")).distinct()
    return links.select("node", F.col("near").alias("root")).unionByName(roots)
