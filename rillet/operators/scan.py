"""Ordered per-key scans that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to a
single task, so a key holding a third of the data would stall a cluster.
These scans split each key's rows into *chunks*, contiguous ranges of the
order (for example 2**20 consecutive ids or five minutes of event time), and
work in two levels:

1. window functions inside ``(key, chunk)``, which spreads a hot key over as
   many tasks as it has chunks, and
2. a summary row per ``(key, chunk)`` (its last row, first match, row count
   ...) scanned per key in chunk order, which is small: at most one row per
   chunk, however many rows the chunk holds.

The summaries are joined back on ``(key, chunk)`` to carry values across chunk
boundaries.  The result equals the single-level window over the whole key.
Key and chunk travel as one struct column, whose equality treats nulls as
equal: the chunk windows and the join back then share one hash partitioning,
so only the small summary side is shuffled for the join.

``chunk`` must be an expression that never decreases along ``order`` within a
key.  A null key is a key like any other.

Choosing the width: the rows of one (key, chunk) go to one task, and each key
has one summary row per chunk in the second level.  The defaults (2**20
consecutive ids, or 5 minutes of event time) keep a hot key's chunk within a
task's memory and its summaries to about a million rows even over 10**12 ids,
or under 9,000 per key and month of event time.

Supported steps (all computed in one pass):

* :func:`prev_row` / :func:`next_row` - the adjacent row's columns;
* :func:`next_match` - the first strictly later row meeting a condition;
* :func:`last_match` - the latest earlier (or current) row meeting a condition;
* :func:`running_sum` - sum of a value up to and including the current row;
* :func:`max_before` - largest value among strictly earlier rows.

Each step adds one struct column (null when there is no such row) or one
numeric column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.times import col

CHUNK = "_chunk"
GROUP = "_grp"


@dataclass
class Step:
    kind: str
    name: str
    cols: Sequence[str] = field(default_factory=list)
    cond: Column | None = None
    value: Column | None = None
    inclusive: bool = False


def prev_row(name: str, cols: Sequence[str]) -> Step:
    return Step("prev", name, cols)


def next_row(name: str, cols: Sequence[str]) -> Step:
    return Step("next", name, cols)


def next_match(name: str, cond: Column, cols: Sequence[str]) -> Step:
    return Step("next_match", name, cols, cond=cond)


def last_match(name: str, cond: Column, cols: Sequence[str], inclusive: bool = False) -> Step:
    return Step("last_match", name, cols, cond=cond, inclusive=inclusive)


def running_sum(name: str, value: Column) -> Step:
    return Step("running_sum", name, value=value)


def max_before(name: str, value: Column) -> Step:
    return Step("max_before", name, value=value)


def running_count(name: str, cond: Column | None = None) -> Step:
    one = F.lit(1) if cond is None else F.when(cond, 1).otherwise(0)
    return Step("running_sum", name, value=one.cast("long"))


def id_chunks(c: str | Column, width: int = 1 << 20) -> Column:
    """Chunks of ``width`` consecutive values of an integral order column."""
    c = col(c)
    return c - F.pmod(c, F.lit(width))


def time_chunks(ts: str | Column, width_us: int = 300_000_000) -> Column:
    """Chunks of ``width_us`` microseconds of a timestamp order column."""
    us = F.unix_micros(col(ts))
    return us - F.pmod(us, F.lit(width_us))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    steps: Sequence[Step],
    one_shuffle: bool = False,
) -> DataFrame:
    """Add the columns of ``steps``, each evaluated per key along ``order``.

    With ``one_shuffle`` summaries are made where a chunk's rows are, not from
    rows moved a second time if the steps read all columns.  This pays for
    narrow rows and chunks that mostly hold a few of them, where summing up
    before a shuffle makes little difference.
    """
    work = df.withColumn(CHUNK, chunk).withColumn(GROUP, F.struct(*[F.col(k) for k in keys], F.col(CHUNK)))
    if one_shuffle:
        # The keys travel in the group only.
        work = work.drop(*keys, CHUNK).repartition(GROUP).withColumns({k: F.col(f"{GROUP}.{k}") for k in keys})
    ordering = [F.col(c) for c in order]
    rank = F.struct(*ordering)
    inner = Window.partitionBy(GROUP).orderBy(*ordering)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    # The rows after one are those before it in reverse order, where a frame grows by one row at a time.
    after = Window.partitionBy(GROUP).orderBy(*[c.desc() for c in ordering]).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*[F.col(f"{GROUP}.{k}") for k in keys]).orderBy(F.col(f"{GROUP}.{CHUNK}"))
    outer_before = outer.rowsBetween(Window.unboundedPreceding, -1)
    outer_after = Window.partitionBy(*[F.col(f"{GROUP}.{k}") for k in keys]).orderBy(
        F.col(f"{GROUP}.{CHUNK}").desc()).rowsBetween(Window.unboundedPreceding, -1)

    local: list[Column] = []
    summary: list[Column] = []
    carry: list[Column] = []
    combine: list[Column] = []
    for s in steps:
        packed = F.struct(*[F.col(c) for c in s.cols]) if s.cols else None
        loc, summ, car = f"_l_{s.name}", f"_s_{s.name}", f"_c_{s.name}"
        if s.kind == "prev":
            local.append(F.lag(packed).over(inner).alias(loc))
            summary.append(F.max_by(packed, rank).alias(summ))
            carry.append(F.lag(summ).over(outer).alias(car))
            combine.append(F.coalesce(loc, car).alias(s.name))
        elif s.kind == "next":
            local.append(F.lead(packed).over(inner).alias(loc))
            summary.append(F.min_by(packed, rank).alias(summ))
            carry.append(F.lead(summ).over(outer).alias(car))
            combine.append(F.coalesce(loc, car).alias(s.name))
        elif s.kind == "next_match":
            hit = F.when(s.cond, packed)
            local.append(F.last(hit, ignorenulls=True).over(after).alias(loc))
            summary.append(F.min_by(packed, F.when(s.cond, rank)).alias(summ))
            carry.append(F.last(summ, ignorenulls=True).over(outer_after).alias(car))
            combine.append(F.coalesce(loc, car).alias(s.name))
        elif s.kind == "last_match":
            hit = F.when(s.cond, packed)
            frame = upto if s.inclusive else before
            local.append(F.last(hit, ignorenulls=True).over(frame).alias(loc))
            summary.append(F.max_by(packed, F.when(s.cond, rank)).alias(summ))
            carry.append(F.last(summ, ignorenulls=True).over(outer_before).alias(car))
            combine.append(F.coalesce(loc, car).alias(s.name))
        elif s.kind == "running_sum":
            local.append(F.sum(s.value).over(upto).alias(loc))
            summary.append(F.sum(s.value).alias(summ))
            carry.append(F.sum(summ).over(outer_before).alias(car))
            combine.append(F.coalesce(F.col(loc) + F.col(car), loc, car).alias(s.name))
        elif s.kind == "max_before":
            local.append(F.max(s.value).over(before).alias(loc))
            summary.append(F.max(s.value).alias(summ))
            carry.append(F.max(summ).over(outer_before).alias(car))
            combine.append(F.greatest(loc, car).alias(s.name))
        else:
            raise ValueError(f"unknown scan step {s.kind}")

    with_local = work.select("*", *local)
    summaries = work.groupBy(GROUP).agg(*summary)
    carried = summaries.select(GROUP, *carry)
    joined = with_local.join(carried, on=GROUP, how="left")
    return joined.select(*[F.col(c) for c in df.columns], *combine)
