"""Connected components as iterated Spark joins.

Records are nodes.  They are linked by edges, or by shared attributes: every
attribute value (an identity number, a name tuple) is a *group* that links its
members.  A group becomes one edge from each member to its smallest member, so
a value held by a third of all records adds a third of the rows, never a
quadratic number of pairs.

Components are found with alternating star operations: a node first points its
larger neighbours, then its smaller ones, at the smallest node it knows.  Every
chain roughly halves in each round, whatever the order of its ids, and the loop
runs until each node hangs directly below the smallest node of its component.
The minimum per node is combined inside each map task, and joins on a node with
very many edges may be split by Spark's skew handling.  Each round is
checkpointed, so lost executors never replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _settled(links: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent itself."""
    roles = links.select(
        F.explode(
            F.array(
                F.struct(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                F.struct(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
            )
        ).alias("r")
    )
    per_node = roles.groupBy("r.node").agg(F.sum("r.up").alias("up"), F.max("r.down").alias("down"))
    return per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def _star(links: DataFrame, *, larger: bool) -> DataFrame:
    """Point every node's larger (or smaller) neighbours at the smallest node it knows."""
    ends = links.select(F.col("child").alias("node"), F.col("parent").alias("other"))
    if larger:
        ends = ends.union(links.select("parent", "child"))
    least = ends.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = ends.join(least, "node")
    if larger:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("child"), F.col("low").alias("parent"))
    else:
        moved = joined.select(F.col("other").alias("child"), F.col("low").alias("parent")).union(
            least.select("node", "low")
        )
    return moved.where(F.col("child") != F.col("parent")).distinct()


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (its first two columns) with their component's smallest node.

    Returns ``node, component`` for every node that has an edge to another node.
    Null ends and edges from a node to itself are ignored.
    """
    if edges.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("connected components need a checkpoint directory (spark.checkpoint.dir)")
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"), (a != b).alias("apart"))
    links = links.where("apart").select("child", "parent").distinct().checkpoint()
    while not _settled(links):
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    roots = links.select("parent").distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        roots.select("parent", F.col("parent").alias("component"))
    )


def connected_components(nodes: DataFrame, membership: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (distinct, non-null); ``membership`` has
    ``node`` and ``group`` (any comparable type).  Returns ``node, component``.
    """
    member = membership.select("node", "group").where(F.col("group").isNotNull())
    least = member.groupBy("group").agg(F.min("node").alias("low"))
    found = components_of_edges(member.join(least, "group").select("node", "low"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
