"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges for each task. A step over few edges then leaves few shuffle files.
EDGES_PER_TASK = 500_000


def _towards_least(edges: DataFrame, tasks: int) -> DataFrame:
    """For each `u`, its least neighbour `m` beside each of its edges (u, v).

    The minima are combined before the shuffle and written down first, so that
    the join's two sides are plain tables and a hub's edges can be split.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks).checkpoint()
    return edges.join(least, "u").coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for each end of `edges` (a, b); the component is its least id.

    Alternates two steps until nothing changes: first every node points its
    larger neighbours to its least neighbour, then its smaller ones. Each
    step's edges are checkpointed to the shared folder. Edges with a null end
    or equal ends are left out.
    """
    now = (edges.filter("a <> b")
           .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .checkpoint())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                       F.bit_xor(F.xxhash64("v", "u"))).first()
        if seen == mark:
            break
        mark, tasks = seen, 1 + seen[0] // EDGES_PER_TASK
        now = now.coalesce(tasks)
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_towards_least(both.coalesce(tasks), tasks).filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                 .distinct().coalesce(tasks).checkpoint())
        near = _towards_least(large, tasks)
        # The node's own edge to its least neighbour comes out once for each edge.
        now = (near.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
            .filter("u <> v").distinct().coalesce(tasks).checkpoint())
    # By now each edge leads from a node to its component's least one.
    return (now.select(F.explode(F.array(F.struct(F.col("u").alias("id"), "v"),
                                         F.struct(F.col("v").alias("id"), "v"))).alias("e"))
            .select("e.id", F.col("e.v").alias("component")).distinct())
