"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return moved.filter("a > b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has the columns a and b; nulls and self links are ignored. Links
    turn into stars around the smallest node by alternating steps, which take
    a number of rounds that grows with the logarithm of the longest chain. Each
    round is written out, so a lost executor costs no earlier round.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = workspace.materialize(edges, spark, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = workspace.materialize(_stars(_stars(edges, larger=True), larger=False), spark, "components")
    nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
