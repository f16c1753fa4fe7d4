"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) the smallest node it can reach.

    Alternates two rewriting steps until nothing changes: every node hangs its
    larger neighbours below its smallest neighbour, then its smaller ones.  The
    graph shrinks to stars around the smallest node of each component after a
    number of steps logarithmic in its size; no node's neighbours ever meet in
    one row.  Each step is checkpointed.  Returns ``node`` and ``root``.
    """
    spark = links.sparkSession
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(spark, ordered.distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(spark, small.union(below.select("a", F.col("m").alias("b"))).distinct())
        after = _state(edges)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal before and after a step once the stars are final."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
