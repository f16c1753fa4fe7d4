"""Repair of published style statistics that were closed before all their rows had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.styles import style_window_stats, wall_clock_cutoff
from rillet.session import use_utc, work_folder
from rillet.sinks.keyed import KeyedTable
from rillet.sinks.outputs import stored
from rillet.sources.tables import read_table

KEYS = ["astyle", "time_start"]
STATS = ["sum_energy", "cnt", "avg_age"]


def most_complete(rows: DataFrame) -> DataFrame:
    """One row per window: the statistics over the most rows, since a window only ever gains some."""
    best = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*STATS), "cnt").alias("best"))
    return best.select(*KEYS, "best.*")


def incomplete_windows(published: DataFrame, activity: DataFrame) -> DataFrame:
    """Complete statistics of every window that was published over fewer rows, or not at all."""
    complete = style_window_stats(activity).select(*KEYS, *STATS)
    old = published.select(F.col("astyle").alias("_style"), F.col("time_start").alias("_start"), F.col("cnt").alias("_cnt"))
    both = complete.join(old, F.col("astyle").eqNullSafe(F.col("_style")) & (F.col("time_start") == F.col("_start")), "left")
    return both.withColumn("published_cnt", F.coalesce("_cnt", F.lit(0))).where("cnt > published_cnt").select(*KEYS, *STATS, "published_cnt")


def repair(table: KeyedTable, activity: DataFrame, run: int) -> DataFrame:
    """Replace the incomplete windows of a published table and return them; other windows stay as they are.

    ``run`` numbers the repairs of a table.  With no new data a further repair
    finds nothing to replace.
    """
    found = stored(incomplete_windows(table.read(), activity), "window-corrections")
    table.apply(found.drop("published_cnt"), most_complete, "repair", run)
    return found


def window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10-second style statistics that the clock-driven job published without late rows, restated."""
    use_utc(spark)
    table = KeyedTable(spark, f"{work_folder(spark, 'style-statistics')}/table", KEYS)
    table.apply(wall_clock_cutoff(spark, base_dir).select(*KEYS, *STATS), most_complete, "clock", 0)
    return repair(table, read_table(spark, base_dir, "activity"), 0)


# Reference SQL (DuckDB) stating what the job above returns.
WINDOW_CORRECTIONS_SQL = """
WITH w AS (SELECT *, log_time // 10000 AS w, epoch_us(ingest_ts) < (log_time // 10000 + 1) * 10000000 AS in_time FROM activity)
SELECT astyle, to_timestamp(w * 10) AS time_start, CAST(sum(energy) AS DECIMAL(25,2)) AS sum_energy, count(*) AS cnt,
       CAST(trunc(sum(age) / count(age)) AS INTEGER) AS avg_age, count(*) FILTER (in_time) AS published_cnt
FROM w GROUP BY astyle, w HAVING count(*) FILTER (NOT in_time) > 0
"""
