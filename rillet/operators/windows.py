"""Tumbling and sliding (hopping) window aggregation.

Windows are half-open ``[start, start + size)`` and aligned to the epoch.
Batch aggregation works on epoch microseconds.  A sliding window whose size is
many slides long is computed from *panes* (Li et al., "No Pane, No Gain"):
rows are first aggregated per key and pane of ``gcd(size, slide)``, with
partial aggregation before the shuffle, and only the pane results are fanned
out to the ``size / pane`` windows that contain them.  The fan-out therefore
grows with the number of distinct (key, pane) pairs, not with the row count,
which keeps a one-day window sliding by one minute affordable.

When every aggregate is additive (``sum``, ``count``) a long sliding window is
computed without fanning panes out at all: each pane becomes a ``+value``
delta at the first window end that contains it and a ``-value`` delta just
after the last one.  A running sum per key over the deltas (the only rows
that are sorted) gives the value on each interval between consecutive delta
times, and every window end in an interval with at least one row is emitted
directly by ``explode``.  Per key this sorts at most two rows per pane,
however many input rows the key has, so a hot key costs no more than a quiet
one, and the output rows are generated, not shuffled or sorted.

Aggregates are given as ``{name: (kind, column)}`` with kind one of ``sum``,
``count``, ``min``, ``max``; they are all decomposable, so panes merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.times import col, duration_us, from_micros, micros

#: Parts that panes are dealt into, for each of the session's shuffle partitions.
PARTS_PER_SHUFFLE = 4

AggSpec = Mapping[str, tuple[str, "str | Column"]]

_PARTIAL = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}
_MERGE = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def _aggs(spec: AggSpec, table: dict) -> list[Column]:
    return [table[kind](col(c) if kind != "count" or c != "*" else F.lit(1)).alias(name) for name, (kind, c) in spec.items()]


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (integer arithmetic)."""
    return us - F.pmod(us, F.lit(step_us))


def ceil_to(us: Column, step_us: int) -> Column:
    """Smallest multiple of ``step_us`` not below ``us`` (integer arithmetic)."""
    return us + F.pmod(-us, F.lit(step_us))


def tumbling_aggregate(
    df: DataFrame,
    time_us: str | Column,
    size: str | int,
    keys: Sequence[str],
    aggs: AggSpec,
) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start``/``window_end``.

    ``time_us`` is event time in epoch microseconds.
    """
    size_us = duration_us(size)
    start = floor_to(col(time_us), size_us)
    out = df.groupBy(*keys, start.alias("_w")).agg(*_aggs(aggs, _PARTIAL))
    return (
        out.withColumn("window_start", from_micros("_w"))
        .withColumn("window_end", from_micros(F.col("_w") + F.lit(size_us)))
        .drop("_w")
    )


def hopping_aggregate(
    df: DataFrame,
    time_us: str | Column,
    size: str | int,
    slide: str | int,
    keys: Sequence[str],
    aggs: AggSpec,
) -> DataFrame:
    """Aggregate per key and sliding window of ``size`` every ``slide``.

    Window ends fall on multiples of ``slide`` since the epoch.  One row per key
    and window that holds at least one input row.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane_us = math.gcd(size_us, slide_us)
    additive = all(kind in ("sum", "count") for kind, _ in aggs.values())
    if additive and size_us // slide_us > 8:
        return _hopping_by_deltas(df, time_us, size_us, slide_us, pane_us, keys, aggs)
    panes = df.groupBy(*keys, floor_to(col(time_us), pane_us).alias("_pane")).agg(*_aggs(aggs, _PARTIAL))
    # A pane [p, p + pane) lies in every window whose end e (a multiple of the
    # slide) satisfies p + pane <= e <= p + size.  Enumerate those ends with
    # integer arithmetic only.
    first_end = ceil_to(F.col("_pane") + F.lit(pane_us), slide_us)
    last_end = floor_to(F.col("_pane") + F.lit(size_us), slide_us)
    fanned = panes.withColumn("_end", F.explode(F.sequence(first_end, last_end, F.lit(slide_us))))
    merged = fanned.groupBy(*keys, "_end").agg(*_aggs({n: (k, n) for n, (k, _) in aggs.items()}, _MERGE))
    end_us = F.col("_end")
    return (
        merged.withColumn("window_start", from_micros(end_us - F.lit(size_us)))
        .withColumn("window_end", from_micros(end_us))
        .drop("_end")
    )


def event_micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp column, for the window functions above."""
    return micros(ts)


def _hopping_by_deltas(
    df: DataFrame, time_us, size_us: int, slide_us: int, pane_us: int, keys: Sequence[str], aggs: AggSpec
) -> DataFrame:
    names = list(aggs)
    spec = dict(aggs)
    spec["_rows"] = ("count", "*")
    panes = df.groupBy(*keys, floor_to(col(time_us), pane_us).alias("_pane")).agg(*_aggs(spec, _PARTIAL))
    panes = panes.select(
        *keys, *names, "_rows",
        ceil_to(F.col("_pane") + F.lit(pane_us), slide_us).alias("_first"),
        floor_to(F.col("_pane") + F.lit(size_us), slide_us).alias("_last"),
    ).where(F.col("_first") <= F.col("_last"))
    values = [*names, "_rows"]
    # Panes are dealt out by key once, and all that follows stays in place. Many
    # parts keep what one task sorts small.
    parts = PARTS_PER_SHUFFLE * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = panes.repartition(parts, *keys) if keys else panes
    # A pane enters at its first window end and leaves one slide after its last.
    enter = F.struct(F.col("_first").alias("_t"), *[F.col(n) for n in values])
    leave = F.struct((F.col("_last") + F.lit(slide_us)).alias("_t"), *[(-F.col(n)).alias(n) for n in values])
    moves = dealt.select(*keys, F.inline(F.array(enter, leave)))
    deltas = moves.groupBy(*keys, "_t").agg(*[F.sum(n).alias(n) for n in values])
    # Running sums over the deltas give each value on [t, next t); every window
    # end in that interval takes it.  Only delta rows are sorted, never the ends.
    by_key = Window.partitionBy(*keys).orderBy("_t")
    upto = by_key.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(
        *keys, "_t", F.lead("_t").over(by_key).alias("_next"),
        *[F.sum(n).over(upto).alias(n) for n in values],
    ).where((F.col("_rows") > 0) & F.col("_next").isNotNull())
    ends = levels.withColumn(
        "_end", F.explode(F.sequence(F.col("_t"), F.col("_next") - F.lit(slide_us), F.lit(slide_us)))
    )
    return ends.select(
        *keys, *[F.col(n).cast(panes.schema[n].dataType).alias(n) for n in names],
        from_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
        from_micros(F.col("_end")).alias("window_end"),
    )
