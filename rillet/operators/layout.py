"""Data layout: hash, range and rule-based partitioning, replication, rebalancing.

Each function returns the rows with a ``part`` (or ``shard``) column naming
the partition they were placed in, so the layout can be checked or used by a
writer that opens one connection per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tag(df: DataFrame, name: str = "part") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def hash_partitioned(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Rows hashed by ``keys`` into ``n`` partitions; equal keys share a partition."""
    return _tag(df.repartition(n, *keys))


def range_partitioned(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Rows in ``n`` partitions of disjoint, ordered key ranges (bounds sampled by Spark)."""
    return _tag(df.repartitionByRange(n, *keys))


def rule_partitioned(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Rows placed in the partition number computed by ``rule`` (0 .. n-1)."""
    return _tag(df.withColumn("_target", rule.cast("int")).repartitionById(n, "_target").drop("_target"))


def replicated(df: DataFrame, n: int, name: str = "shard") -> DataFrame:
    """Every row once per shard 0 .. n-1, spread so each shard lands in its own partition."""
    copies = df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, name)


def rebalanced(df: DataFrame, n: int) -> DataFrame:
    """Rows spread round-robin over ``n`` partitions, so writers get equal shares."""
    return _tag(df.repartition(n))


def per_partition(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """Run ``fn`` once per partition over Arrow batches (one set-up per partition)."""
    return df.mapInPandas(fn, schema)
