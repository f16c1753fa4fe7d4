"""Room temperature jobs: smoothing, deviation alerts, windows and lateness.

Readings carry an arrival sequence ``reading_id``; a repeated ``reading_id``
is a redelivered copy and counts once wherever a job says so.  Per-room scans
are chunked by event time (see :mod:`rillet.operators.scan`), so a busy room is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.times import micros
from rillet.operators import layout, scan
from rillet.operators.lateness import window_is_late, with_watermark
from rillet.operators.windows import floor_to, tumbling_aggregate
from rillet.session import use_utc
from rillet.sinks.outputs import stored_apart
from rillet.sources.tables import read_table

MINUTE_US = 60_000_000
WATERMARK_DELAY_US = 10_000_000
TIME_CHUNK_US = 300_000_000


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "room_readings")


def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id`` (redelivered copies are identical)."""
    return readings.dropDuplicates(["reading_id"])


def moving_average_of(readings: DataFrame) -> DataFrame:
    """Mean of each reading and the room's previous one (the first reading is its own mean)."""
    kept = unique_readings(readings).where(F.col("temperature").isNotNull())
    prev = scan.keyed_scan(
        kept, ["room"], ["reading_ts", "reading_id"], scan.time_chunks("reading_ts", TIME_CHUNK_US),
        [scan.prev_row("prv", ["temperature"])],
    )
    avg = F.when(F.col("prv").isNull(), F.col("temperature")).otherwise(
        (F.col("temperature") + F.col("prv.temperature")) / 2
    )
    return prev.select("reading_id", "room", "temperature", avg.alias("moving_avg"))


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each reading and the room's previous one."""
    return moving_average_of(_readings(spark, base_dir))


def deviation_alerts_of(readings: DataFrame, span_us: int = MINUTE_US, low: float = 0.5, high: float = 1.3) -> DataFrame:
    """Readings far below or above the room's mean over the preceding ``span_us``.

    The preceding span of a reading lies within its own time bucket of width
    ``span_us`` and the bucket before.  Each reading is therefore placed in
    its own bucket (to be judged) and in the next one (as context), and the
    range frame runs within ``(room, bucket)``: a bounded amount of time per
    task, however many readings one room has.
    """
    kept = unique_readings(readings).where(F.col("temperature").isNotNull()).withColumn("_t", micros("reading_ts"))
    bucket = floor_to(F.col("_t"), span_us)
    placed = kept.withColumn("_own", bucket).withColumn(
        "_bucket", F.explode(F.array(bucket, bucket + F.lit(span_us)))
    )
    w = Window.partitionBy("room", "_bucket").orderBy("_t").rangeBetween(-span_us, -1)
    judged = placed.withColumn("baseline", F.avg("temperature").over(w)).where(F.col("_bucket") == F.col("_own"))
    kind = F.when(F.col("temperature") < low * F.col("baseline"), "low").when(
        F.col("temperature") > high * F.col("baseline"), "high"
    )
    out = judged.withColumn("kind", kind).where(F.col("baseline").isNotNull() & F.col("kind").isNotNull())
    return out.select("reading_id", "room", "reading_ts", "temperature", "baseline", "kind")


def deviation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings 50% below or 30% above the room's mean over the preceding minute."""
    return deviation_alerts_of(_readings(spark, base_dir))


def sql_tumble_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature and reading count per room and 10-second window."""
    rows = _readings(spark, base_dir).withColumn("_t", micros("reading_ts"))
    out = tumbling_aggregate(
        rows, "_t", "10 seconds", ["room"],
        {"_sum": ("sum", "temperature"), "_n": ("count", "temperature"), "cnt": ("count", "*")},
    )
    return out.select("room", "window_end", (F.col("_sum") / F.col("_n")).alias("avg_temp"), "cnt")


def room_hour_grid(spark: SparkSession, base_dir: str, start: str = "2024-04-01 00:00:00", hours: int = 720) -> DataFrame:
    """Every room crossed with every hour of the period, with reading counts (zero if none).

    The grid is generated per room with ``explode`` (no cross join); counts
    are one aggregate joined on ``(room, hour)``.
    """
    readings = unique_readings(_readings(spark, base_dir))
    first = F.unix_micros(F.to_timestamp(F.lit(start)))
    hour_us = 3_600_000_000
    t = micros("reading_ts")
    in_period = (t >= first) & (t < first + F.lit(hours * hour_us))
    counts = (
        readings.where(in_period).groupBy("room", floor_to(t, hour_us).alias("_h")).agg(F.count(F.lit(1)).alias("cnt"))
    )
    rooms = readings.select("room").distinct()
    grid = rooms.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))).withColumn(
        "_h", first + F.col("_i") * F.lit(hour_us)
    )
    out = grid.join(counts, on=["room", "_h"], how="left")
    return out.select("room", F.timestamp_micros("_h").alias("hour_start"), F.coalesce("cnt", F.lit(0)).alias("cnt"))


def tagged_lateness(readings: DataFrame, size_us: int = MINUTE_US, delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Each distinct reading with its window and the watermark it met on arrival."""
    rows = unique_readings(readings)
    marked = with_watermark(rows, "reading_id", "reading_ts", delay_us)
    start = floor_to(micros("reading_ts"), size_us)
    return marked.withColumn("_ws", start).withColumn("_we", start + F.lit(size_us))


def late_rows_of(readings: DataFrame) -> DataFrame:
    """Readings tagged 'late' (their one-minute window had closed) or 'on_time'."""
    tagged = tagged_lateness(readings)
    status = F.when(window_is_late(F.col("_we"), F.col("watermark")), "late").otherwise("on_time")
    return tagged.select(
        "reading_id", "room", "reading_ts", F.timestamp_micros("_ws").alias("window_start"), status.alias("status")
    )


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings tagged late or on time for their one-minute window; late ones go to an output of their own."""
    return stored_apart(late_rows_of(_readings(spark, base_dir)), "status", "late-readings")


def late_output(tagged: DataFrame) -> DataFrame:
    """The second output: late readings only."""
    return tagged.where(F.col("status") == "late")


def on_time_counts(tagged: DataFrame) -> DataFrame:
    """Per-room window counts fed by on-time readings only."""
    return tagged.where(F.col("status") == "on_time").groupBy("room", "window_start").agg(F.count(F.lit(1)).alias("cnt"))


def accepted_counts(readings: DataFrame, lateness_us: int) -> DataFrame:
    """Final per-room one-minute counts of readings accepted up to ``lateness_us`` after close."""
    tagged = tagged_lateness(readings)
    kept = tagged.where(~window_is_late(F.col("_we"), F.col("watermark"), lateness_us))
    out = kept.groupBy("room", "_ws").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("room", F.timestamp_micros("_ws").alias("window_start"), "cnt")


def allowed_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-room one-minute counts accepting readings up to 2 s after the window closed."""
    return accepted_counts(_readings(spark, base_dir), 2_000_000)


def idle_flush(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-room one-minute counts of non-late readings, every last window included.

    This is the settled result of the continuous job in
    :mod:`rillet.streaming.rooms`, where an idle timer closes a room's last
    window; at the end of a replay every window is closed.
    """
    return accepted_counts(_readings(spark, base_dir), 0)


def custom_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings routed by rule: even ids to partition 0, odd ids to partition 1."""
    rows = _readings(spark, base_dir).select("reading_id", "room")
    return layout.rule_partitioned(rows, 2, F.pmod("reading_id", F.lit(2)))


def replicate_to_shards(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """A full copy of the readings for each of ``n`` shards."""
    rows = _readings(spark, base_dir).select("reading_id", "temperature")
    return layout.replicated(rows, n).select("reading_id", F.col("shard").cast("int"), "temperature")


# Reference SQL (DuckDB) stating what the jobs above return.
_UNIQUE = "u AS (SELECT DISTINCT ON (reading_id) * FROM room_readings)"
MOVING_AVERAGE_SQL = f"""
WITH {_UNIQUE}
SELECT reading_id, room, temperature,
       CASE WHEN p IS NULL THEN temperature ELSE (temperature + p) / 2 END AS moving_avg
FROM (SELECT *, lag(temperature) OVER (PARTITION BY room ORDER BY reading_ts, reading_id) AS p
      FROM u WHERE temperature IS NOT NULL)
"""
DEVIATION_ALERTS_SQL = f"""
WITH {_UNIQUE}, k AS (SELECT * FROM u WHERE temperature IS NOT NULL),
b AS (SELECT a.reading_id, a.room, a.reading_ts, a.temperature, avg(p.temperature) AS baseline
      FROM k a JOIN k p ON p.room = a.room AND p.reading_ts < a.reading_ts
       AND p.reading_ts >= a.reading_ts - INTERVAL 60 SECOND
      GROUP BY 1, 2, 3, 4)
SELECT reading_id, room, reading_ts, temperature, baseline,
       CASE WHEN temperature < 0.5 * baseline THEN 'low' ELSE 'high' END AS kind
FROM b WHERE temperature < 0.5 * baseline OR temperature > 1.3 * baseline
"""
SQL_TUMBLE_AVG_SQL = """
SELECT room, to_timestamp((epoch_us(reading_ts) // 10000000) * 10 + 10) AS window_end,
       avg(temperature) AS avg_temp, count(*) AS cnt
FROM room_readings GROUP BY room, epoch_us(reading_ts) // 10000000
"""
ROOM_HOUR_GRID_SQL = f"""
WITH {_UNIQUE},
h AS (SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' + i * INTERVAL 1 HOUR AS hour_start FROM range(0, 720) t(i)),
r AS (SELECT DISTINCT room FROM u),
c AS (SELECT room, date_trunc('hour', reading_ts) AS hour_start, count(*) AS cnt FROM u
      WHERE reading_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND reading_ts < TIMESTAMPTZ '2024-05-01 00:00:00+00'
      GROUP BY 1, 2)
SELECT r.room, h.hour_start, coalesce(c.cnt, 0) AS cnt FROM r CROSS JOIN h
LEFT JOIN c ON c.room = r.room AND c.hour_start = h.hour_start
"""
_WATERMARKED = f"""
WITH {_UNIQUE},
m AS (SELECT *, max(epoch_us(reading_ts)) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 10000000 AS wm,
             (epoch_us(reading_ts) // 60000000) * 60000000 AS ws
      FROM u)
"""
LATE_ROWS_SQL = _WATERMARKED + """
SELECT reading_id, room, reading_ts, make_timestamp(ws) AS window_start,
       CASE WHEN wm IS NOT NULL AND ws + 60000000 <= wm THEN 'late' ELSE 'on_time' END AS status
FROM m
"""
ALLOWED_LATENESS_SQL = _WATERMARKED + """
SELECT room, make_timestamp(ws) AS window_start, count(*) AS cnt FROM m
WHERE wm IS NULL OR ws + 60000000 + 2000000 > wm GROUP BY room, ws
"""
IDLE_FLUSH_SQL = _WATERMARKED + """
SELECT room, make_timestamp(ws) AS window_start, count(*) AS cnt FROM m
WHERE wm IS NULL OR ws + 60000000 > wm GROUP BY room, ws
"""
CUSTOM_PARTITION_SQL = "SELECT reading_id, room, CAST(reading_id % 2 AS INTEGER) AS part FROM room_readings"
REPLICATE_TO_SHARDS_SQL = """
SELECT reading_id, CAST(s AS INTEGER) AS shard, temperature FROM room_readings CROSS JOIN range(0, 4) t(s)
"""
