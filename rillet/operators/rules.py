"""Text rules over metric tables.

A rule is a name and a Spark SQL boolean expression over metric column names,
for example ``{"low_volume": "total < 180"}``.  Rules are compiled once to
column expressions and evaluated in one pass; a rule on a null metric does not
fire.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fired_rules(metrics: DataFrame, rules: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per (metrics row, rule that fires), with the rule name in ``rule``."""
    hits = F.array(*[F.when(F.coalesce(F.expr(text), F.lit(False)), F.lit(name)) for name, text in rules.items()])
    out = metrics.withColumn("rule", F.explode(F.array_compact(hits)))
    return out.select(*keep[:2], "rule", *keep[2:]) if len(keep) >= 2 else out.select(*keep, "rule")
