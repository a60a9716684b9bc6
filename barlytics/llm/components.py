"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import store


def _to_least(edges: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of every node with its least neighbour.

    With ``both`` the larger neighbours are linked, else the smaller ones and the node itself. Either
    step keeps the components. Only least values are gathered per node, never its neighbours.
    """
    around = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a"))) if both else edges
    least = around.groupBy("b").agg(F.min("a").alias("least")).withColumn("least", F.least("least", "b"))
    linked = around.join(least, "b")
    if both:
        linked = linked.filter(F.col("a") > F.col("b")).select(F.col("least").alias("a"), F.col("a").alias("b"))
    else:
        linked = linked.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return linked.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b): id and component, its smallest reachable node.

    Each round turns the links nearer to stars around the smallest nodes; the rounds needed grow with
    the logarithm of the graph's size. Links of a node with itself and repeated links don't matter.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = store(edges, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
        state = now
        edges = store(_to_least(_to_least(edges, True), False), "links")
