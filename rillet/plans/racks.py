"""Rack monitoring: windows, temperature warnings, escalation alerts, event ordering.

Rack events are temperature or power readings with an arrival sequence
``event_id``; a repeated ``event_id`` is a redelivered copy and counts once.
Adjacency is per rack in ``(event_ts, event_id)`` order over *all* kinds, so a
power event between two hot readings breaks the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import micros
from rillet.operators import scan
from rillet.operators.lateness import with_watermark
from rillet.operators.windows import tumbling_aggregate
from rillet.session import use_utc
from rillet.sinks.outputs import stored_apart
from rillet.sources.tables import read_table

HOT = 100.0
PAIR_WITHIN_US = 10_000_000
ALERT_WITHIN_US = 20_000_000
TIME_CHUNK_US = 300_000_000


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "rack_events")


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rack and 3-second window: count, earliest and latest event time."""
    rows = _events(spark, base_dir).withColumn("_t", micros("event_ts"))
    out = tumbling_aggregate(
        rows, "_t", "3 seconds", ["rack_id"],
        {"cnt": ("count", "*"), "first_ts": ("min", "event_ts"), "last_ts": ("max", "event_ts")},
    )
    return out.select("rack_id", "window_start", "window_end", "cnt", "first_ts", "last_ts")


def temperature_warnings(events: DataFrame) -> DataFrame:
    """Adjacent hot temperature readings of a rack less than 10 s apart."""
    rows = events.dropDuplicates(["event_id"])
    scanned = scan.keyed_scan(
        rows, ["rack_id"], ["event_ts", "event_id"], scan.time_chunks("event_ts", TIME_CHUNK_US),
        [scan.prev_row("prv", ["event_id", "event_ts", "kind", "temperature"])],
    )
    hot = (F.col("kind") == "temperature") & (F.col("temperature") >= HOT)
    prev_hot = (F.col("prv.kind") == "temperature") & (F.col("prv.temperature") >= HOT)
    close = micros("event_ts") - micros(F.col("prv.event_ts")) < PAIR_WITHIN_US
    pairs = scanned.where(F.coalesce(hot & prev_hot & close, F.lit(False)))
    return pairs.select(
        "rack_id", F.col("prv.event_id").alias("first_event_id"), F.col("event_id").alias("second_event_id"),
        F.col("prv.event_ts").alias("first_ts"), F.col("event_ts").alias("second_ts"),
        ((F.col("prv.temperature") + F.col("temperature")) / 2).alias("avg_temperature"),
    )


def consecutive_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings: two adjacent rack events, both temperatures of at least 100, within 10 s."""
    return temperature_warnings(_events(spark, base_dir))


def escalations(warnings: DataFrame) -> DataFrame:
    """Adjacent warnings of a rack within 20 s where the second is strictly hotter."""
    scanned = scan.keyed_scan(
        warnings, ["rack_id"], ["second_ts", "first_event_id"], scan.time_chunks("second_ts", TIME_CHUNK_US),
        [scan.prev_row("prv", ["first_event_id", "second_ts", "avg_temperature"])],
    )
    close = micros("second_ts") - micros(F.col("prv.second_ts")) < ALERT_WITHIN_US
    hotter = F.col("avg_temperature") > F.col("prv.avg_temperature")
    alerts = scanned.where(F.coalesce(close & hotter, F.lit(False)))
    return alerts.select(
        "rack_id", F.col("prv.first_event_id").alias("first_warning_event_id"),
        F.col("first_event_id").alias("second_warning_event_id"),
        F.col("prv.avg_temperature").alias("first_avg"), F.col("avg_temperature").alias("second_avg"),
        F.col("second_ts").alias("alert_ts"),
    )


def escalation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole monitoring job's alerts (its warnings are :func:`consecutive_warnings`)."""
    return escalations(temperature_warnings(_events(spark, base_dir)))


def ordered_events(events: DataFrame, delay_us: int = 10_000_000) -> DataFrame:
    """Events tagged 'late' (behind the watermark on arrival) or 'ordered', with their order per rack."""
    rows = events.dropDuplicates(["event_id"])
    marked = with_watermark(rows, "event_id", "event_ts", delay_us)
    late = F.coalesce(micros("event_ts") < F.col("watermark"), F.lit(False))
    tagged = marked.withColumn("status", F.when(late, "late").otherwise("ordered"))
    ordered = tagged.where(F.col("status") == "ordered")
    numbered = scan.keyed_scan(
        ordered, ["rack_id"], ["event_ts", "event_id"], scan.time_chunks("event_ts", TIME_CHUNK_US),
        [scan.running_count("ord")],
    )
    late_rows = tagged.where(F.col("status") == "late").withColumn("ord", F.lit(None).cast("long"))
    cols = ["rack_id", "event_id", "event_ts", "status", "ord"]
    return numbered.select(*cols).unionByName(late_rows.select(*cols))


def seq_event_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rack's events in event-time order up to a 10-second watermark; late ones go to an output of their own."""
    return stored_apart(ordered_events(_events(spark, base_dir)), "status", "ordered-events")


# Reference SQL (DuckDB) stating what the jobs above return.
WINDOW_SUMMARY_SQL = """
SELECT rack_id, to_timestamp((epoch_us(event_ts) // 3000000) * 3) AS window_start,
       to_timestamp((epoch_us(event_ts) // 3000000) * 3 + 3) AS window_end, count(*) AS cnt,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM rack_events GROUP BY rack_id, epoch_us(event_ts) // 3000000
"""
_PAIRS = """
u AS (SELECT DISTINCT ON (event_id) * FROM rack_events),
p AS (SELECT *, lag(event_id) OVER w AS pid, lag(event_ts) OVER w AS pts, lag(kind) OVER w AS pkind,
             lag(temperature) OVER w AS ptemp
      FROM u WINDOW w AS (PARTITION BY rack_id ORDER BY event_ts, event_id)),
warn AS (SELECT rack_id, pid AS first_event_id, event_id AS second_event_id, pts AS first_ts, event_ts AS second_ts,
                (ptemp + temperature) / 2 AS avg_temperature
         FROM p WHERE kind = 'temperature' AND temperature >= 100 AND pkind = 'temperature' AND ptemp >= 100
           AND epoch_us(event_ts) - epoch_us(pts) < 10000000)
"""
CONSECUTIVE_WARNINGS_SQL = f"WITH {_PAIRS} SELECT * FROM warn"
ESCALATION_ALERTS_SQL = f"""
WITH {_PAIRS},
a AS (SELECT *, lag(first_event_id) OVER w AS pfirst, lag(second_ts) OVER w AS pts2, lag(avg_temperature) OVER w AS pavg
      FROM warn WINDOW w AS (PARTITION BY rack_id ORDER BY second_ts, first_event_id))
SELECT rack_id, pfirst AS first_warning_event_id, first_event_id AS second_warning_event_id, pavg AS first_avg,
       avg_temperature AS second_avg, second_ts AS alert_ts
FROM a WHERE epoch_us(second_ts) - epoch_us(pts2) < 20000000 AND avg_temperature > pavg
"""
SEQ_EVENT_ORDER_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) * FROM rack_events),
m AS (SELECT *, CASE WHEN epoch_us(event_ts) < max(epoch_us(event_ts)) OVER (ORDER BY event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 THEN 'late' ELSE 'ordered' END AS status
      FROM u)
SELECT rack_id, event_id, event_ts, status,
       CASE WHEN status = 'ordered' THEN row_number() OVER (PARTITION BY rack_id, status ORDER BY event_ts, event_id) END AS ord
FROM m
"""
