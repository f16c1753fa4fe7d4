"""Continuous activity jobs: replay from stored offsets and windowed style statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import truncated_mean
from rillet.plans.changes import STREAM_UNION_SQL, parsed_messages
from rillet.plans.styles import SQL_TUMBLE_MINMAX_SQL, STATS_GROUP_ID, STATS_TOPIC, STYLE_WINDOW_STATS_EXPORT_SQL
from rillet.sources.tables import SCHEMAS
from rillet.streaming.runner import (
    END_OF_INPUT, END_OF_INPUT_SECONDS, ROCKSDB, before_end, file_stream, idempotent_append, input_stream, run_available, run_job, run_whole,
)
from rillet.streaming.sql import STYLE_MINMAX_QUERY, sql_over_stream
from rillet.streaming.topics import from_offsets

ACTIVITY_END = {"log_time": END_OF_INPUT_SECONDS * 1000, "aid": ""}
MESSAGE_END = {
    "kafka_partition": -1, "msg_offset": -1, "ingest_ts": END_OF_INPUT, "payload": '{"aid":"","logTime":%d}' % ACTIVITY_END["log_time"],
}


def run_replay(spark: SparkSession, source: str, folder: str, glob: str | None = None, start_offset: int = 1000) -> None:
    """Deliver the records that have arrived in ``source`` since the last run with this ``folder``."""
    records = file_stream(spark, source, SCHEMAS["activity_messages"], glob)
    run_available(from_offsets(records, {}, start_offset), f"{folder}/checkpoint", idempotent_append(f"{folder}/final"), state_store=ROCKSDB)


def activity_replay_from_offset(spark: SparkSession, base_dir: str, start_offset: int = 1000) -> DataFrame:
    """Consume the activity topic from offset ``start_offset`` of every partition; return what was delivered."""
    return run_whole(spark, "activity-replay", lambda folder: run_replay(spark, base_dir, folder, "activity_messages.parquet", start_offset),
                     ["kafka_partition", "msg_offset", "ingest_ts", "payload"])


def style_window_stats_stream(activity: DataFrame, disorder: str = "3 hours") -> DataFrame:
    """10-second style statistics of a watermarked activity stream, final windows only."""
    timed = activity.withColumn("event_ts", F.timestamp_millis("log_time")).withWatermark("event_ts", disorder)
    timed = timed.where(before_end("event_ts"))
    agg = timed.groupBy(F.window("event_ts", "10 seconds"), "astyle").agg(
        F.sum("energy").alias("sum_energy"), F.count("energy").alias("_n"), F.count(F.lit(1)).alias("cnt"),
        F.sum("age").alias("_age"), F.count("age").alias("_n_age"),
    )
    return agg.select(
        "astyle", F.col("window.start").alias("time_start"), F.col("window.end").alias("time_end"),
        F.when(F.col("_n") > 0, F.col("sum_energy")).cast("decimal(15,2)").alias("sum_energy"),
        F.col("cnt").cast("int").alias("cnt"), truncated_mean("_age", "_n_age").alias("avg_age"),
        F.lit(STATS_TOPIC).alias("topic"), F.lit(STATS_GROUP_ID).alias("group_id"),
    )


def run_style_stats(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    """Append each closed 10-second style window once to the results table."""
    run_job(spark, folder, {"activity": ACTIVITY_END},
            lambda control: style_window_stats_stream(input_stream(spark, source, "activity", control, glob)), finish=finish)


def style_window_stats_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the topic-to-table style statistics stream to its end; return the appended rows."""
    return run_whole(spark, "style-stats-stream", lambda folder: run_style_stats(spark, base_dir, folder, "activity.parquet"),
                     ["astyle", "time_start", "time_end", "sum_energy", "cnt", "avg_age", "topic", "group_id"])


def stream_union_stream(activity: DataFrame, messages: DataFrame, disorder: str = "4 hours") -> DataFrame:
    """Typed and raw activity streams merged, energy summed per style and 10-second window.

    Each input is watermarked once on event time.  Raw records are parsed
    leniently (unreadable ones are left out) and deduplicated by position
    within the watermark; the merged aggregation follows the slower input.
    Both inputs need their own end-of-input row to close the last windows.
    """
    msgs = (
        parsed_messages(messages).where(F.col("log_time").isNotNull())
        .withColumn("event_ts", F.timestamp_millis("log_time")).withWatermark("event_ts", disorder)
        .dropDuplicatesWithinWatermark(["kafka_partition", "msg_offset"])
        .select("astyle", "log_time", "energy", "event_ts")
    )
    act = (
        activity.select("astyle", "log_time", "energy")
        .withColumn("event_ts", F.timestamp_millis("log_time")).withWatermark("event_ts", disorder)
    )
    merged = act.unionByName(msgs).where(before_end("event_ts"))
    agg = merged.groupBy(F.window("event_ts", "10 seconds"), "astyle").agg(
        F.sum("energy").alias("sum_energy"), F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(
        "astyle", F.col("window.start").alias("window_start"), F.col("sum_energy").cast("decimal(25,2)"), "cnt"
    )


def stream_union_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the merged typed-and-raw activity stream to its end; return its 10-second style windows."""
    ends = {"activity": ACTIVITY_END, "activity_messages": MESSAGE_END}

    def build(control: str) -> DataFrame:
        return stream_union_stream(*(input_stream(spark, base_dir, t, control, f"{t}.parquet") for t in ends))

    return run_whole(spark, "stream-union", lambda folder: run_job(spark, folder, ends, build), ["astyle", "window_start", "sum_energy", "cnt"])


def style_minmax_stream(activity: DataFrame) -> DataFrame:
    """The 10-second energy extremes per style, written in Spark SQL over the activity stream."""
    timed = activity.withColumn("event_ts", F.timestamp_millis("log_time")).withWatermark("event_ts", "3 hours")
    return sql_over_stream(timed, "activity_stream", STYLE_MINMAX_QUERY.format(view="activity_stream"))


def sql_tumble_minmax_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the energy extremes stream over the activity to its end; return its windows."""
    def build(control: str) -> DataFrame:
        return style_minmax_stream(input_stream(spark, base_dir, "activity", control, "activity.parquet"))

    return run_whole(spark, "sql-minmax-stream", lambda folder: run_job(spark, folder, {"activity": ACTIVITY_END}, build),
                     ["astyle", "time_start", "time_end", "max_energy", "min_energy"])


# Reference SQL (DuckDB) stating what the replay delivers.
ACTIVITY_REPLAY_FROM_OFFSET_SQL = """
SELECT DISTINCT kafka_partition, msg_offset, ingest_ts, payload FROM activity_messages WHERE msg_offset >= 1000
"""

# Reference SQL (DuckDB): each settled stream equals its batch job.
STREAM_UNION_CONTINUOUS_SQL = STREAM_UNION_SQL
SQL_TUMBLE_MINMAX_CONTINUOUS_SQL = SQL_TUMBLE_MINMAX_SQL
STYLE_WINDOW_STATS_CONTINUOUS_SQL = STYLE_WINDOW_STATS_EXPORT_SQL
