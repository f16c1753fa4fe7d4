"""The trending-movies job as a continuous query.

Ratings stream in with up to 4 hours of disorder.  Scores are summed per movie
and 5-minute pane; a pane is final once the watermark (newest time minus 4
hours) passes its end, and append mode emits it exactly once.  The state
therefore holds one row per movie and pane, not one for each of the 36 sliding
windows that a pane lies in.

Each micro-batch stores its final panes, sums those of the windows that they
complete, and stores the three best movies of each window under its batch id.
Panes that later windows still need are kept with the job's checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import duration_us, micros
from rillet.operators.ranking import top_n_per_group
from rillet.operators.windows import floor_to, hopping_aggregate
from rillet.plans.movies import TOP_N, TRENDING_TOP_N_SQL, WINDOW_SIZE, WINDOW_SLIDE, trending
from rillet.sinks import folders
from rillet.sinks.tables import append_batch
from rillet.streaming.runner import END_OF_INPUT_SECONDS, BatchWriter, before_end, input_stream, run_job, run_whole

DISORDER = "4 hours"
SLIDE_US = duration_us(WINDOW_SLIDE)
HALF_US = duration_us(WINDOW_SIZE) // 2


def scored_panes(ratings: DataFrame) -> DataFrame:
    """Streaming scores per movie and 5-minute pane, final panes only (append mode)."""
    timed = ratings.withColumn("rated_ts", F.timestamp_seconds("rated_at")).withWatermark("rated_ts", DISORDER)
    real = timed.where(before_end("rated_ts") & (F.col("rating") > 0))
    panes = real.groupBy(F.window("rated_ts", WINDOW_SLIDE).alias("pane"), "item_id").agg(F.sum("rating").alias("score"))
    return panes.select(micros("pane.start").alias("pane_us"), "item_id", "score")


def _last_batch(spark: SparkSession, kept: str, before: float = math.inf) -> int:
    """The last batch before the given one that kept panes, or -1."""
    ids = [int(n.partition("=")[2]) for n in folders.children(spark, kept) if n.startswith("batch_id=")]
    return max((n for n in ids if n < before), default=-1)


def _kept_panes(spark: SparkSession, kept: str, last: int) -> tuple[DataFrame | None, int | None]:
    """The panes that a batch kept, and the end of the newest: windows up to there are published."""
    if last < 0:
        return None, None
    panes = spark.read.schema("pane_us long, item_id long, score long").parquet(f"{kept}/batch_id={last}")
    newest = panes.agg(F.max("pane_us")).first()[0]
    return panes, None if newest is None else newest + SLIDE_US


def likely_scores(scores: DataFrame, panes: DataFrame) -> DataFrame:
    """Window scores without those that cannot be among the best, so that few are left to sort.

    The half window that ended last lies wholly in a window.  A movie's score
    there is at least its score in any pane of that half, so whatever is below
    the third best score of a single pane is beaten by three movies.  ``panes``
    has one row per movie and pane; there is one limit per half window.
    """
    ranked = top_n_per_group(panes, ["pane_us"], [F.col("score").desc(), F.col("item_id").asc()], TOP_N)
    half_end = floor_to(F.col("pane_us"), HALF_US) + F.lit(HALF_US)
    limits = ranked.where(F.col("rnk") == TOP_N).groupBy(half_end.alias("_half_end")).agg(F.max("score").alias("_least"))
    limited = scores.withColumn("_half_end", floor_to(micros("window_end"), HALF_US)).join(F.broadcast(limits), "_half_end", "left")
    return limited.where(F.col("_least").isNull() | (F.col("score") >= F.col("_least"))).select(scores.columns)


def _top_of(panes: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """The best movies of the windows that end later than ``after`` and not later than ``upto``."""
    scores = hopping_aggregate(panes, "pane_us", WINDOW_SIZE, WINDOW_SLIDE, ["item_id"], {"score": ("sum", "score")})
    if after is not None:
        scores = scores.where(F.col("window_end") > F.timestamp_micros(F.lit(after)))
    if upto is not None:
        scores = scores.where(F.col("window_end") <= F.timestamp_micros(F.lit(upto)))
    return trending(likely_scores(scores, panes))


def _kept_folder(out: str) -> str:
    """Where the job that writes to ``out`` keeps panes: in its checkpoint, so that they are copied with it."""
    return f"{out.rpartition('/')[0]}/checkpoint/panes"


def publish_windows(out: str) -> BatchWriter:
    """Store the best movies of every window that ends by the newest final pane."""
    kept = _kept_folder(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Reading the batch updates the job's state, so it is read once and stored.
        append_batch(batch, f"{out}-panes", batch_id)
        panes = spark.read.schema(batch.schema).parquet(f"{out}-panes/batch_id={batch_id}")
        earlier, published = _kept_panes(spark, kept, _last_batch(spark, kept, batch_id))
        panes = panes if earlier is None else panes.union(earlier)
        newest = panes.agg(F.max("pane_us")).first()[0]
        upto = None if newest is None else newest + SLIDE_US
        append_batch(_top_of(panes, published, upto), out, batch_id)
        needed = panes if upto is None else panes.where(F.col("pane_us") > upto - duration_us(WINDOW_SIZE))
        append_batch(needed, kept, batch_id)

    return write


def publish_last_windows(spark: SparkSession, out: str) -> None:
    """At the end of input, store the best movies of the windows that end after the newest pane."""
    kept = _kept_folder(out)
    last = _last_batch(spark, kept)
    panes, published = _kept_panes(spark, kept, last)
    if published is not None:
        append_batch(_top_of(panes, published, None), out, last + 1)


def run_trending(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    """Process the ratings available in ``source``; with ``finish`` also publish the open windows."""
    ends = {"ratings": {"rated_at": END_OF_INPUT_SECONDS, "rating": 1, "item_id": 0}}
    run_job(spark, folder, ends, lambda control: scored_panes(input_stream(spark, source, "ratings", control, glob)),
            publish_windows, finish, at_end=publish_last_windows)


def trending_top_n_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous trending job over the ratings table to its end; return what it stored."""
    return run_whole(spark, "trending-stream", lambda folder: run_trending(spark, base_dir, folder, "ratings.parquet"),
                     ["window_end", "item_id", "score", "rnk"])


# Reference SQL (DuckDB): the continuous job's final result equals the batch flagship.
TRENDING_TOP_N_STREAM_SQL = TRENDING_TOP_N_SQL
