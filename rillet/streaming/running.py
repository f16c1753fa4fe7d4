"""Running statistics as continuous jobs on the ordered per-key fold.

* room moving average: the mean of each reading and the room's previous one;
* daily style totals: per style and local arrival day, the running count and
  two-decimal energy total of every event, as a keyed store script keeps them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.times import SHANGHAI, local_date
from rillet.plans.rooms import MOVING_AVERAGE_SQL
from rillet.plans.style_metrics import DAILY_STYLE_RUNNING_TOTALS_SQL
from rillet.streaming.ordered import event_millis, ordered_fold
from rillet.streaming.runner import END_OF_INPUT, ROCKSDB, before_end, input_stream, run_job, run_whole

READING = T.StructType([
    T.StructField("t_ms", T.LongType()), T.StructField("t_us", T.LongType()), T.StructField("reading_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])
SMOOTHED = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("room", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("moving_avg", T.DoubleType()),
])


def smooth_fold(key, memory, events, watermark_ms=None):
    previous = memory
    rows = []
    for _, _, reading_id, temp in events:
        avg = temp if previous is None else (temp + previous) / 2
        rows.append((reading_id, key[0], temp, avg))
        previous = temp
    return previous, rows


def moving_average_stream(readings: DataFrame, disorder: str = "90 minutes") -> DataFrame:
    timed = readings.withWatermark("reading_ts", disorder).where(before_end("reading_ts"))
    unique = timed.dropDuplicatesWithinWatermark(["reading_id"]).where(F.col("temperature").isNotNull())
    cols = [event_millis("reading_ts").alias("t_ms"), F.unix_micros("reading_ts").alias("t_us"), "reading_id",
            "temperature"]
    return ordered_fold(unique, ["room"], "reading_ts", cols, READING, smooth_fold, SMOOTHED)


def run_moving_average(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    ends = {"room_readings": {"reading_ts": END_OF_INPUT, "reading_id": -1, "room": "", "temperature": 0.0}}
    run_job(spark, folder, ends, lambda control: moving_average_stream(input_stream(spark, source, "room_readings", control, glob)),
            finish=finish, state_store=ROCKSDB)


def moving_average_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous room smoothing over the readings to their end; return every smoothed reading."""
    return run_whole(spark, "moving-average-stream", lambda folder: run_moving_average(spark, base_dir, folder, "room_readings.parquet"),
                     [x.name for x in SMOOTHED.fields])


TOTAL_EVENT = T.StructType([
    T.StructField("t_ms", T.LongType()), T.StructField("t_us", T.LongType()), T.StructField("aid", T.StringType()),
    T.StructField("log_time", T.LongType()), T.StructField("energy", T.DecimalType(15, 2)),
])
TOTALS = T.StructType([
    T.StructField("astyle", T.StringType()), T.StructField("day", T.DateType()), T.StructField("aid", T.StringType()),
    T.StructField("log_time", T.LongType()), T.StructField("energy", T.DecimalType(15, 2)),
    T.StructField("total_num", T.LongType()), T.StructField("total_energy", T.DecimalType(25, 2)),
])


def totals_fold(key, memory, events, watermark_ms=None):
    count, total = memory or (0, "0.00")
    total = Decimal(total)
    rows = []
    for _, _, aid, log_time, energy in sorted(events, key=lambda e: (e[1], e[2], e[3], e[4])):
        count += 1
        total += Decimal(energy)
        rows.append((key[0], key[1], aid, log_time, Decimal(energy), count, total))
    return (count, str(total)), rows


def daily_totals_stream(activity: DataFrame, zone: str = SHANGHAI, disorder: str = "1 minute") -> DataFrame:
    timed = activity.withWatermark("ingest_ts", disorder).where(before_end("ingest_ts"))
    kept = timed.where(F.col("astyle").isNotNull() & F.col("energy").isNotNull()).withColumn(
        "day", local_date("ingest_ts", zone)
    )
    cols = [event_millis("ingest_ts").alias("t_ms"), F.unix_micros("ingest_ts").alias("t_us"), "aid", "log_time",
            "energy"]
    return ordered_fold(kept, ["astyle", "day"], "ingest_ts", cols, TOTAL_EVENT, totals_fold, TOTALS, distinct=False)


def run_daily_totals(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    ends = {"activity": {"ingest_ts": END_OF_INPUT, "aid": "", "astyle": "", "energy": Decimal("0.00"), "log_time": 0}}
    run_job(spark, folder, ends, lambda control: daily_totals_stream(input_stream(spark, source, "activity", control, glob)),
            finish=finish, state_store=ROCKSDB)


def daily_style_running_totals_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous daily style totals over the activity to its end; return every updated total."""
    return run_whole(spark, "daily-totals-stream", lambda folder: run_daily_totals(spark, base_dir, folder, "activity.parquet"),
                     [x.name for x in TOTALS.fields])


# Reference SQL (DuckDB): each settled stream equals its batch job.
MOVING_AVERAGE_CONTINUOUS_SQL = MOVING_AVERAGE_SQL
DAILY_STYLE_RUNNING_TOTALS_CONTINUOUS_SQL = DAILY_STYLE_RUNNING_TOTALS_SQL
