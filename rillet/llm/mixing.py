"""Mix the sources of a corpus to target weights by temperature.

Every source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised.  The exponent is the largest
that reaches a target entropy, or the smallest that repeats no source too
often.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import cut_lineage

MAX_PASSES = 2.0
BLOCK_TOKENS = 1 << 18
#: Halvings of the exponent's interval per Spark job, and jobs.
_HALVINGS, _ROUNDS = 5, 4


def tokens(text: Column) -> Column:
    """Words of a text and one mark for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def exponent(totals: DataFrame, max_passes: float | None = MAX_PASSES, target_entropy: float | None = None) -> float:
    """Bisect the exponent for sources with ``tokens`` tokens each.

    With ``target_entropy`` (nats) the weights come as close to the natural
    shares as that entropy allows; it is capped at that of equal weights.  With
    ``max_passes`` no source is repeated more than that many times as often as
    the least repeated one.  If both are given, the repetition limit prevails.
    """
    low, high = 0.0, 1.0
    share = F.log(F.col("tokens").cast("double"))
    points = (1 << _HALVINGS) - 1
    for _ in range(_ROUNDS):
        step = (high - low) / (points + 1)
        tried = [low + step * (i + 1) for i in range(points)]
        at = totals.select(share.alias("s"), F.explode(F.array(*map(F.lit, tried))).alias("a"))
        weight = F.exp(F.col("a") * F.col("s"))
        found = at.groupBy("a").agg(
            F.log(F.sum(weight)).alias("z"), (F.sum(weight * F.col("a") * F.col("s")) / F.sum(weight)).alias("m"),
            ((F.max("s") - F.min("s")) * (1 - F.col("a"))).alias("r")).orderBy("a").collect()
        if not found:
            return 1.0
        if max_passes is not None:
            right = [row.a for row in found if row.r <= math.log(max(max_passes, 1.0))]
            high = right[0] if right else high
            low = high - step
        elif target_entropy is not None:
            right = [row.a for row in found if row.z - row.m >= target_entropy]
            low = right[-1] if right else low
            high = low + step
        else:
            return 1.0
    if max_passes is not None and target_entropy is not None:
        return max(high, exponent(totals, None, target_entropy))
    return high if max_passes is not None else low


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_passes: float | None = MAX_PASSES, target_entropy: float | None = None, budget: int | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 1) -> DataFrame:
    """Lay the documents out as a sequence of blocks in which every source has its target weight.

    Each source is read in passes, every pass in a new pseudo-random order, and
    spread evenly over the blocks.  ``budget`` is the number of tokens to lay
    out; without it, it is the smallest that leaves no document out, so large
    sources appear once and small ones up to ``max_passes`` times.

    Keeps all columns and adds ``mix_pass`` (from 0), ``mix_block`` and
    ``mix_rank``, by which the rows of a block are to be sorted.  Null sources
    count as the source with the empty name.
    """
    spark = docs.sparkSession
    rows = docs.drop("mix_pass", "mix_block", "mix_rank").withColumn("_rillet_group", F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    rows = rows.withColumn("_rillet_tokens", tokens(F.col(text_col)))
    totals = cut_lineage(spark, rows.groupBy("_rillet_group").agg(F.sum("_rillet_tokens").alias("tokens"), F.count("*").alias("docs")))
    power = exponent(totals, max_passes, target_entropy)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(power))
    sums = totals.agg(F.sum(weight).alias("weights"), F.max(F.col("tokens") / weight).alias("scale")).first()
    if sums.weights is None:
        return rows.select(*docs.columns, *(F.lit(0).cast("long").alias(c) for c in ("mix_pass", "mix_block", "mix_rank")))
    total = float(budget) if budget else sums.scale * sums.weights
    blocks = max(1, round(total / block_tokens))
    plan = totals.select("_rillet_group", (F.lit(total / sums.weights) * weight).alias("_rillet_budget"), F.col("tokens").alias("_rillet_all"),
                         F.ceil(F.sqrt("docs")).alias("_rillet_buckets"))

    last_pass = F.greatest(F.ceil(F.col("_rillet_budget") / F.col("_rillet_all") - 1e-9) - 1, F.lit(0))
    passes = rows.join(F.broadcast(plan) if totals.count() <= 100_000 else plan, "_rillet_group")
    passes = passes.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
    passes = passes.withColumn("mix_rank", F.xxhash64(F.lit(seed), "mix_pass", F.col(id_col)))
    place = F.floor((F.col("mix_rank") / F.lit(2.0**64) + 0.5) * F.col("_rillet_buckets"))
    passes = passes.withColumn("_rillet_bucket", F.least(place, F.col("_rillet_buckets") - 1))

    before = Window.partitionBy("_rillet_group").orderBy("mix_pass", "_rillet_bucket").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_rillet_group", "mix_pass", "_rillet_bucket"]
    starts = passes.groupBy(keys).agg(F.sum("_rillet_tokens").alias("_rillet_n")).select(*keys, F.coalesce(F.sum("_rillet_n").over(before), F.lit(0)).alias("_rillet_start"))
    own = F.sum("_rillet_tokens").over(Window.partitionBy(keys).orderBy("mix_rank", id_col).rowsBetween(Window.unboundedPreceding, 0))
    laid = passes.withColumn("_rillet_own", own).join(starts, keys)
    begin = F.col("_rillet_start") + F.col("_rillet_own") - F.col("_rillet_tokens")
    middle = (begin + F.col("_rillet_tokens") / 2) / F.col("_rillet_budget")
    laid = laid.where((begin < F.col("_rillet_budget") - 1e-6 * F.col("_rillet_all")) | ((F.col("mix_pass") == 0) & (F.col("_rillet_budget") >= F.col("_rillet_all") * (1 - 1e-9))))
    block = F.least(F.floor(middle * blocks), F.lit(blocks - 1)).cast("long")
    return laid.withColumn("mix_block", block).select(*docs.columns, "mix_pass", "mix_block", "mix_rank")
