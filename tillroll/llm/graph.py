"""Connected components as a short series of Spark joins.

Every vertex points to the neighbour (or itself) that comes first in a random
order drawn anew each round; the edges are then redrawn between the vertices
pointed to.  Each round removes a constant share of the vertices on average,
whatever the shape of the graph, so long chains need few rounds.  A vertex
with very many edges costs nothing special: its minimum is combined before the
shuffle, and its edges collapse into one.  Every round is written to the
checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges (src, dst)``.

    ``component`` is the smallest id in the vertex's component.  Edges have no
    direction; loops, repeated edges and edges with a NULL end are ignored,
    and a vertex that has no other edge is left out.
    """
    forward = edges.select("src", "dst").where("src != dst")
    both = forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    rounds: list[DataFrame] = []
    while True:
        both = cut_lineage(both, "edges")
        if both.isEmpty():
            break
        salt = F.lit(len(rounds))

        def drawn(name: str):
            return F.struct(F.xxhash64(F.col(name), salt).alias("draw"), F.col(name).alias("id"))

        first = both.groupBy("src").agg(F.min(drawn("dst")).alias("near"))
        chosen = first.select(F.col("src").alias("id"), F.least(F.col("near"), drawn("src"))["id"].alias("head"))
        chosen = cut_lineage(chosen, "heads")
        rounds.append(chosen)
        both = (
            both.join(chosen.select(F.col("id").alias("src"), F.col("head").alias("s")), "src")
            .join(chosen.select(F.col("id").alias("dst"), F.col("head").alias("d")), "dst")
            .where("s != d")
            .select(F.col("s").alias("src"), F.col("d").alias("dst"))
            .distinct()
        )
    if not rounds:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)

    def follow(labels: DataFrame, step: DataFrame) -> DataFrame:
        onward = step.select(F.col("id").alias("head"), F.col("head").alias("next"))
        return labels.join(onward, "head", "left").select("id", F.coalesce("next", "head").alias("head"))

    labels = reduce(follow, rounds[1:], rounds[0])
    smallest = labels.groupBy("head").agg(F.min("id").alias("component"))
    return labels.join(smallest, "head").select("id", "component")
