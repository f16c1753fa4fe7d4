"""Joins and lookups that stay safe when one key holds a large share of rows.

Dimension tables are joined by broadcast only after their size has been
checked (``max_broadcast_rows``); a larger dimension falls back to a shuffled
join.  Outer joins whose preserved side is the small dimension are rewritten
as a broadcast inner join plus the dimension rows with no match, so the large,
possibly skewed fact table is never shuffled on its join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted without collecting them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within bound, else unchanged."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` struct (nulls lowest).

    A single partial-and-final aggregate (``max_by``), so a key with many
    entries is reduced before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*version)
    best = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def lookup(
    facts: DataFrame, dim: DataFrame, on: str, max_rows: int = MAX_BROADCAST_ROWS, how: str = "left"
) -> DataFrame:
    """Join every fact row with its dimension rows by ``on`` (broadcast when small)."""
    return facts.join(checked_broadcast(dim, max_rows), on=on, how=how)


def dim_preserving_join(
    dim: DataFrame, facts: DataFrame, on: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """``dim`` right-outer-joined with ``facts`` without shuffling ``facts`` by key.

    Matched pairs come from a broadcast inner join; dimension rows whose key
    never occurs in ``facts`` are found against the distinct fact keys, an
    aggregate that is reduced before it is shuffled.
    """
    small = checked_broadcast(dim, max_rows)
    matched = facts.join(small, on=on, how="inner")
    used = facts.select(on).where(F.col(on).isNotNull()).distinct()
    unused = dim.join(checked_broadcast(used, max_rows), on=on, how="left_anti")
    return matched.unionByName(unused, allowMissingColumns=True)
