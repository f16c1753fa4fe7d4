"""Building blocks for event-sequence jobs.

Patterns that must report *every* later partner of an event (every success
after a failure, every stretch of a run) are produced without a theta join.
Partners are numbered per key by a running count (see
:mod:`rillet.operators.scan`), each event learns the range of partner numbers
it pairs with, the range is exploded, and an equi-join on ``(key, number)``
fetches the partner.  Work is proportional to the output, the join key is
unique on the partner side, and no key is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.relational import checked_broadcast


def expand_to_partners(
    events: DataFrame,
    keys: Sequence[str],
    low: Column,
    high: Column,
    partners: DataFrame,
    partner_index: str,
) -> DataFrame:
    """Pair each event with the partners of its key numbered ``low..high``.

    ``partners`` holds ``keys``, ``partner_index`` and the partner's columns;
    ``(keys, partner_index)`` must be unique there.  Events whose range is
    empty (``low > high``) produce nothing.
    """
    ranged = events.where(low <= high).withColumn(partner_index, F.explode(F.sequence(low, high)))
    return ranged.join(partners, on=[*keys, partner_index], how="inner")


def totals_per_key(df: DataFrame, keys: Sequence[str], cond: Column, name: str) -> DataFrame:
    """Number of rows meeting ``cond`` per key (an aggregate reduced before its shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.when(cond, 1)).alias(name))


def attach_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key totals onto every row, broadcasting them when their size allows."""
    return df.join(checked_broadcast(totals), on=list(keys), how="left")
