"""Assign documents to shards by jump consistent hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column | str, shards: int) -> Column:
    """Shard of a key among ``shards``, without a table of nodes.

    A key starts in shard 0 and jumps ahead: from shard ``b`` to the next one at
    which a growing cluster would move it, drawn from a hash of the key and
    ``b``.  The last place below ``shards`` counts.  One more shard therefore
    takes only its own share of the keys and moves nothing else.  Null is a key
    like any other.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.col(key) if isinstance(key, str) else key
    # A key jumps about ln(shards) times; more than this many jumps have a chance below one in 10**15.
    jumps = min(shards, 60 + 4 * math.ceil(math.log(shards + 1)))

    def after(place: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, place), 11) + 1) / F.lit(2.0**53)
        return F.least(F.floor((place + 1) / draw).cast("double"), F.lit(float(shards))).cast("long")

    start = F.struct(F.lit(0).cast("long").alias("at"), after(F.lit(0).cast("long")).alias("next"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, lambda s, _: F.when(
        s["next"] < shards, F.struct(s["next"].alias("at"), after(s["next"]).alias("next"))).otherwise(s))
    return end["at"].cast("int")


def shard_documents(docs: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a number without gaps from 0 within the shard.

    Slots are numbered in two steps, so no shard is ever gathered in one task:
    rows are counted per shard and hash bucket, and numbered within the bucket.
    All columns are kept; existing ``shard`` and ``slot`` columns are replaced.
    """
    docs = docs.drop("shard", "slot")
    buckets = max(1, math.isqrt(docs.count() // shards))
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key_col)), F.lit(buckets))
    placed = docs.withColumn("shard", jump_shard(key_col, shards)).withColumn("_rillet_bucket", bucket)
    before = Window.partitionBy("shard").orderBy("_rillet_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_rillet_bucket").agg(F.count("*").alias("_rillet_n")).select(
        "shard", "_rillet_bucket", F.coalesce(F.sum("_rillet_n").over(before), F.lit(0)).alias("_rillet_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_rillet_bucket").orderBy(key_col))
    numbered = placed.withColumn("_rillet_own", own).join(starts, ["shard", "_rillet_bucket"])
    return numbered.withColumn("slot", F.col("_rillet_start") + F.col("_rillet_own") - 1).select(*docs.columns, "shard", "slot")
