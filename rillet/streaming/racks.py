"""Rack monitoring as a continuous job: warnings and escalation alerts per rack.

Events are folded per rack in ``(event time, arrival id)`` order by
:mod:`rillet.streaming.ordered`.  The fold remembers the previous event and
the previous warning: two adjacent hot temperature readings under 10 s apart
make a warning, and a warning strictly hotter than the rack's previous one
within 20 s makes an alert.  Both are emitted, tagged by ``output``, and
written to separate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rillet.plans.racks import ALERT_WITHIN_US, ESCALATION_ALERTS_SQL, HOT, PAIR_WITHIN_US
from rillet.sinks.tables import append_batch
from rillet.streaming.ordered import event_millis, ordered_fold
from rillet.streaming.runner import END_OF_INPUT, ROCKSDB, before_end, input_stream, run_job, run_whole

EVENT = StructType([
    StructField("t_ms", LongType()), StructField("t_us", LongType()), StructField("event_id", LongType()),
    StructField("kind", StringType()), StructField("temperature", DoubleType()),
])
OUT = StructType([
    StructField("rack_id", IntegerType()), StructField("output", StringType()),
    StructField("first_id", LongType()), StructField("second_id", LongType()),
    StructField("first_us", LongType()), StructField("second_us", LongType()),
    StructField("first_value", DoubleType()), StructField("second_value", DoubleType()),
])


def monitor_fold(key, memory, events, watermark_ms=None):
    """Warnings and alerts of one rack from its next settled events (in order)."""
    prev, prev_warning = (memory or [None, None])
    rows = []
    for _, t_us, event_id, kind, temp in sorted(events, key=lambda e: (e[1], e[2])):
        hot = kind == "temperature" and temp is not None and temp >= HOT
        if hot and prev is not None and prev[2] and t_us - prev[1] < PAIR_WITHIN_US:
            avg = (prev[3] + temp) / 2
            rows.append((key[0], "warning", prev[0], event_id, prev[1], t_us, None, avg))
            warning = [prev[0], t_us, avg]
            if prev_warning is not None and t_us - prev_warning[1] < ALERT_WITHIN_US and avg > prev_warning[2]:
                rows.append((key[0], "alert", prev_warning[0], warning[0], prev_warning[1], t_us,
                             prev_warning[2], avg))
            prev_warning = warning
        prev = [event_id, t_us, hot, temp]
    return [prev, prev_warning], rows


def monitor_stream(events: DataFrame, disorder: str = "2 minutes") -> DataFrame:
    timed = events.withWatermark("event_ts", disorder).where(before_end("event_ts"))
    unique = timed.dropDuplicatesWithinWatermark(["event_id"])
    cols = [event_millis("event_ts").alias("t_ms"), F.unix_micros("event_ts").alias("t_us"), "event_id", "kind",
            "temperature"]
    return ordered_fold(unique, ["rack_id"], "event_ts", cols, EVENT, monitor_fold, OUT)


def _write_outputs(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        warnings = batch.where(F.col("output") == "warning").select(
            "rack_id", F.col("first_id").alias("first_event_id"), F.col("second_id").alias("second_event_id"),
            F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("second_us").alias("second_ts"),
            F.col("second_value").alias("avg_temperature"),
        )
        alerts = batch.where(F.col("output") == "alert").select(
            "rack_id", F.col("first_id").alias("first_warning_event_id"),
            F.col("second_id").alias("second_warning_event_id"), F.col("first_value").alias("first_avg"),
            F.col("second_value").alias("second_avg"), F.timestamp_micros("second_us").alias("alert_ts"),
        )
        append_batch(warnings, f"{out}/warnings", batch_id)
        append_batch(alerts, f"{out}/alerts", batch_id)
        batch.unpersist()

    return write


def run_monitor(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    """Write the warnings and alerts of the events in ``source``, each to an output of its own."""
    ends = {"rack_events": {"event_ts": END_OF_INPUT, "event_id": -1, "rack_id": -1, "kind": "end"}}
    run_job(spark, folder, ends, lambda control: monitor_stream(input_stream(spark, source, "rack_events", control, glob)),
            _write_outputs, finish, ROCKSDB)


def escalation_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous rack monitor over the rack events to their end; return its alerts."""
    cols = ["rack_id", "first_warning_event_id", "second_warning_event_id", "first_avg", "second_avg", "alert_ts"]
    return run_whole(spark, "rack-monitor", lambda folder: run_monitor(spark, base_dir, folder, "rack_events.parquet"), cols, "alerts")


# Reference SQL (DuckDB): the settled alerts equal the batch monitoring job's.
ESCALATION_ALERTS_STREAM_SQL = ESCALATION_ALERTS_SQL
