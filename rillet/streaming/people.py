"""The grade/salary window join as a stream-stream join.

Both inputs are watermarked; the join condition includes the shared 2-second
window, so once the watermark passes a window Spark drops that window's rows
from the join state.  The window is each side's only event-time column; row
times travel as epoch microseconds and are restored after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.people import WINDOW_JOIN_SQL
from rillet.streaming.runner import END_OF_INPUT, before_end, input_stream, run_job, run_whole


def window_join_stream(grades: DataFrame, salaries: DataFrame, size: str = "2 seconds",
                       delay: str = "10 seconds") -> DataFrame:
    g = grades.withWatermark("ts", delay).where(before_end("ts")).select(
        F.col("name").alias("g_name"), "grade", F.unix_micros("ts").alias("g_us"), F.window("ts", size).alias("g_w")
    )
    s = salaries.withWatermark("ts", delay).where(before_end("ts")).select(
        F.col("name").alias("s_name"), "salary", F.unix_micros("ts").alias("s_us"), F.window("ts", size).alias("s_w")
    )
    pairs = g.join(s, (F.col("g_name") == F.col("s_name")) & (F.col("g_w") == F.col("s_w")), "inner")
    return pairs.select(
        F.col("g_name").alias("name"), F.col("g_w.start").alias("window_start"), "grade",
        F.timestamp_micros("g_us").alias("grade_ts"), "salary", F.timestamp_micros("s_us").alias("salary_ts"),
    )


def run_window_join(spark: SparkSession, source: str, folder: str, globs: bool = False, finish: bool = True) -> None:
    """Join the grades and salaries in ``source``; with ``globs`` they lie there as ``<table>.parquet``."""
    tables = ("grades", "salaries")

    def build(control: str) -> DataFrame:
        places = [(source, f"{t}.parquet") if globs else (f"{source}/{t}", None) for t in tables]
        return window_join_stream(*(input_stream(spark, place, t, control, glob) for t, (place, glob) in zip(tables, places)))

    run_job(spark, folder, {t: {"ts": END_OF_INPUT, "name": ""} for t in tables}, build, finish=finish)


def window_join_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream-stream window join over the grade and salary tables to their end."""
    return run_whole(spark, "window-join-stream", lambda folder: run_window_join(spark, base_dir, folder, globs=True),
                     ["name", "window_start", "grade", "grade_ts", "salary", "salary_ts"])


# Reference SQL (DuckDB): the stream join equals the batch window join.
WINDOW_JOIN_CONTINUOUS_SQL = WINDOW_JOIN_SQL
