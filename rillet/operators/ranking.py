"""First-n, top-n per group and sorted top-n.

Per-group limits use ``row_number() <= n`` over a window, which Catalyst turns
into a ``WindowGroupLimit``: each task keeps only its local top n per group
before the shuffle, so a group with millions of candidates moves n rows per
task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rnk"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order), ranked from 1."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sorted_top_n(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of a global sort, numbered from 1.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own n best rows and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(pos_col, F.row_number().over(w))
