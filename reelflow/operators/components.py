"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.sources.outputs import staged


def _hung_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Every neighbour (``larger_only``: every larger one) of a node linked to its smallest."""
    both = edges.select(F.col("u").alias("node"), F.col("v").alias("other"))
    both = both.union(both.select("other", "node"))
    if not larger_only:
        both = both.filter("other < node")
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("hub"), F.least("node", "low").alias("low"))
    joined = both.join(smallest, F.col("node") == F.col("hub"))
    links = joined.filter("other > node" if larger_only else "other <> low").select(
        F.col("other").alias("u"), F.col("low").alias("v"))
    if not larger_only:
        links = links.union(smallest.select(F.col("hub").alias("u"), F.col("low").alias("v")))
    return links.filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u``, ``v``): the smallest node it reaches.

    Alternates two steps that keep the components and pull every node towards the smallest one,
    until nothing changes; a chain of n nodes takes about log n passes.  No node's edges are ever
    gathered in one row.  Nulls and loops are ignored; without edges the result is empty.
    """
    def digest(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    stars = staged(edges.select("u", "v").dropna().filter("u <> v").distinct(), "edges")
    before, now = None, digest(stars)
    while now != before:
        stars = staged(_hung_on_smallest(_hung_on_smallest(stars, True), False), "edges")
        before, now = now, digest(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
