"""Activity-style jobs: windowed statistics per style and style-table enrichment.

Account activity rows carry an activity style (``astyle``), an energy amount
(``decimal(15,2)``), an age, an event time ``log_time`` in epoch milliseconds
and an arrival time ``ingest_ts``.  Arrival time stands in for processing time
in the jobs that window by it.  Rows with a null style form their own group
unless a job says otherwise.  The style table (``style_dim``) may hold several
entries per style; lookups reduce it to the latest entry first so that no
activity row is ever multiplied.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import truncated_mean
from rillet.functions.times import micros
from rillet.operators.ranking import top_n_per_group
from rillet.operators.relational import dim_preserving_join, latest_per_key, lookup
from rillet.operators.windows import hopping_aggregate, tumbling_aggregate
from rillet.session import use_utc
from rillet.sinks.outputs import stored
from rillet.sources.tables import read_table

STATS_TOPIC = "activity"
STATS_GROUP_ID = "style-window-stats"
HOP_DAY_AS_OF = dt.date(2024, 4, 20)


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity")


def _log_us(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", F.col("log_time") * F.lit(1000))


def _ingest_us(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", micros("ingest_ts"))


def _energy_stats(with_age: bool = True) -> dict:
    aggs = {"sum_energy": ("sum", "energy"), "n_energy": ("count", "energy"), "cnt": ("count", "*")}
    if with_age:
        aggs.update({"sum_age": ("sum", "age"), "n_age": ("count", "age")})
    return aggs


def _finish_energy(df: DataFrame) -> DataFrame:
    """Null sums for groups without any energy; truncated mean age."""
    out = df.withColumn("sum_energy", F.when(F.col("n_energy") > 0, F.col("sum_energy")))
    if "sum_age" in df.columns:
        out = out.withColumn("avg_age", truncated_mean("sum_age", "n_age"))
    return out


def style_window_stats(activity: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per style and tumbling event-time window: energy total, row count, mean age."""
    out = tumbling_aggregate(_log_us(activity), "_t", size, ["astyle"], _energy_stats())
    return _finish_energy(out).withColumnRenamed("window_start", "time_start").withColumnRenamed(
        "window_end", "time_end"
    )


def tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per style in 5-second windows of arrival time."""
    act = _ingest_us(_activity(spark, base_dir))
    out = _finish_energy(tumbling_aggregate(act, "_t", "5 seconds", ["astyle"], _energy_stats(False)))
    return out.select("astyle", "window_start", "sum_energy")


def tumbling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per style in 5-second windows of arrival time, with the window bounds."""
    act = _ingest_us(_activity(spark, base_dir))
    out = tumbling_aggregate(act, "_t", "5 seconds", ["astyle"], {"cnt": ("count", "*")})
    return out.select("astyle", "window_start", "window_end", "cnt")


def global_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy across all styles in 2-second windows of arrival time."""
    act = _ingest_us(_activity(spark, base_dir))
    out = _finish_energy(tumbling_aggregate(act, "_t", "2 seconds", [], _energy_stats(False)))
    return out.select("window_start", "sum_energy", "cnt")


def sql_tumble_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest energy per style in 10-second event-time windows (SQL form)."""
    act = _activity(spark, base_dir)
    act.createOrReplaceTempView("activity_rows")
    return act.sparkSession.sql(
        """
        SELECT astyle, window.start AS time_start, window.end AS time_end,
               max(energy) AS max_energy, min(energy) AS min_energy
        FROM activity_rows
        GROUP BY astyle, window(timestamp_millis(log_time), '10 seconds')
        """
    )


def sql_hop_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy and rows per style over 1-minute arrival-time windows sliding by 30 s."""
    act = _ingest_us(_activity(spark, base_dir))
    out = _finish_energy(hopping_aggregate(act, "_t", "60 seconds", "30 seconds", ["astyle"], _energy_stats(False)))
    return out.select("astyle", "window_start", "window_end", "sum_energy", "cnt")


def sql_hop_day(spark: SparkSession, base_dir: str, as_of: dt.date = HOP_DAY_AS_OF) -> DataFrame:
    """Energy, rows and mean age per style over 1-day windows sliding every minute.

    Only rows whose business date ``tt`` is on or after ``as_of`` count.  With
    1,440 windows per row the sliding sums run on per-minute panes and deltas
    (see :mod:`rillet.operators.windows`).
    """
    act = _log_us(_activity(spark, base_dir).where(F.col("tt") >= F.lit(as_of)))
    out = _finish_energy(hopping_aggregate(act, "_t", "1 day", "1 minute", ["astyle"], _energy_stats()))
    return out.select("astyle", "window_start", "window_end", "sum_energy", "cnt", "avg_age")


def window_threshold_alerts(spark: SparkSession, base_dir: str, threshold: int = 2) -> DataFrame:
    """Styles with more than ``threshold`` events in a 1-minute window sliding by 30 s."""
    act = _log_us(_activity(spark, base_dir).where(F.col("astyle").isNotNull()))
    out = hopping_aggregate(act, "_t", "60 seconds", "30 seconds", ["astyle"], {"cnt": ("count", "*")})
    return out.where(F.col("cnt") > threshold).select("astyle", "window_start", "window_end", "cnt")


def style_window_stats_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the topic-to-database job appends: 10-second style statistics with source tags."""
    out = style_window_stats(_activity(spark, base_dir))
    return out.select(
        "astyle", "time_start", "time_end",
        F.col("sum_energy").cast("decimal(15,2)").alias("sum_energy"),
        F.col("cnt").cast("int").alias("cnt"), "avg_age",
        F.lit(STATS_TOPIC).alias("topic"), F.lit(STATS_GROUP_ID).alias("group_id"),
    )


def wall_clock_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-second style statistics over rows that arrived before their window ended.

    A watermark that follows the clock closes each window at its end time, so
    rows arriving later are backlog and never counted.
    """
    act = _activity(spark, base_dir)
    end_us = (F.col("log_time") - F.pmod("log_time", F.lit(10_000)) + F.lit(10_000)) * F.lit(1000)
    kept = act.where(micros("ingest_ts") < end_us)
    out = style_window_stats(kept)
    return out.select("astyle", "time_start", "time_end", "sum_energy", "cnt", "avg_age")


def latest_styles(style_dim: DataFrame) -> DataFrame:
    """One entry per style: latest ``updated_at``, ties by greatest label, then owner."""
    return latest_per_key(
        style_dim, ["astyle"], [F.col("updated_at"), F.col("label"), F.col("owner")], ["label", "owner"]
    )


def style_trend_top_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each UTC hour, the ``n`` styles with the most energy, labelled from the style table."""
    act = _log_us(_activity(spark, base_dir).where(F.col("astyle").isNotNull()))
    hourly = tumbling_aggregate(act, "_t", "1 hour", ["astyle"], {"energy_sum": ("sum", "energy")})
    hourly = hourly.withColumn("energy_sum", F.coalesce("energy_sum", F.lit(0).cast("decimal(25,2)")))
    top = top_n_per_group(hourly, ["window_start"], [F.col("energy_sum").desc(), F.col("astyle").asc()], n)
    labels = latest_styles(read_table(spark, base_dir, "style_dim")).select("astyle", "label")
    out = lookup(top, labels, "astyle")
    return out.select(
        F.col("window_start").alias("hour_start"), F.col("rnk").cast("int"), "astyle", "energy_sum", "label"
    )


def broadcast_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity row with its style's latest label and owner; never multiplies rows."""
    act = _activity(spark, base_dir).select("aid", "log_time", "astyle")
    dim = latest_styles(read_table(spark, base_dir, "style_dim"))
    return lookup(act, dim, "astyle").select("aid", "log_time", "astyle", "label", "owner")


def _dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "style_dim").select("astyle", "label", "updated_at")


def inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity row paired with every style-table entry of its style."""
    act = _activity(spark, base_dir).select("aid", "log_time", "astyle")
    return lookup(act, _dim(spark, base_dir), "astyle", how="inner").select(
        "aid", "log_time", "astyle", "label", "updated_at"
    )


def left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows with their style entries; rows without an entry keep null label fields."""
    act = _activity(spark, base_dir).select("aid", "log_time", "astyle")
    return lookup(act, _dim(spark, base_dir), "astyle", how="left").select(
        "aid", "log_time", "astyle", "label", "updated_at"
    )


def right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Style entries with their activity rows, keeping entries no activity uses."""
    act = _activity(spark, base_dir).select("aid", "log_time", "astyle")
    out = dim_preserving_join(_dim(spark, base_dir), act, "astyle")
    return out.select("astyle", "label", "updated_at", "aid", "log_time")


def full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-style event counts full-outer-joined with the style table."""
    counts = (
        _activity(spark, base_dir).where(F.col("astyle").isNotNull()).groupBy("astyle")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    out = counts.join(_dim(spark, base_dir), on="astyle", how="full")
    return out.select("astyle", "n_events", "label", "updated_at")


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity without exact duplicate rows (all columns equal, nulls equal)."""
    return _activity(spark, base_dir).distinct()


def row_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed activity events (status '01'), counted as they are written; the count is logged."""
    failed, passed = counted_failures(spark, base_dir)
    rows = stored(failed, "failed-events")
    logging.getLogger(__name__).info("failed events: %d", passed.get["rows"])
    return rows


def counted_failures(spark: SparkSession, base_dir: str):
    """Failed events and an ``Observation`` whose ``rows`` metric is read after an action."""
    from pyspark.sql import Observation

    failed = _activity(spark, base_dir).where(F.col("astatus") == "01").select("aid", "log_time", "astatus")
    obs = Observation("failed_events")
    return failed.observe(obs, F.count(F.lit(1)).alias("rows")), obs


STATUS_LABELS = {"02": ["started"], "00": ["succeeded", "finished"], "01": ["failed", "finished"]}


def status_labels(status) -> "F.Column":
    """Output labels of an activity status; anything unknown is 'other'."""
    expr = F.array(F.lit("other"))
    for code, labels in reversed(list(STATUS_LABELS.items())):
        expr = F.when(status == code, F.array(*[F.lit(x) for x in labels])).otherwise(expr)
    return expr


def route_by_label(spark: SparkSession, base_dir: str, outputs=("started", "failed")) -> DataFrame:
    """Activity rows labelled by status, keeping those routed to any of ``outputs``."""
    act = _activity(spark, base_dir).select("aid", "log_time", "astatus")
    labelled = act.withColumn("labels", status_labels(F.col("astatus")))
    return labelled.where(F.arrays_overlap("labels", F.array(*[F.lit(o) for o in outputs])))


# Reference SQL (DuckDB) stating what the jobs above return.
_STATS = """CAST(sum(energy) AS DECIMAL(25,2)) AS sum_energy"""
TUMBLING_SUM_SQL = f"""
SELECT astyle, to_timestamp((epoch_us(ingest_ts) // 5000000) * 5) AS window_start, {_STATS}
FROM activity GROUP BY astyle, epoch_us(ingest_ts) // 5000000
"""
TUMBLING_COUNT_SQL = """
SELECT astyle, to_timestamp((epoch_us(ingest_ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ingest_ts) // 5000000) * 5 + 5) AS window_end, count(*) AS cnt
FROM activity GROUP BY astyle, epoch_us(ingest_ts) // 5000000
"""
GLOBAL_WINDOW_SUM_SQL = f"""
SELECT to_timestamp((epoch_us(ingest_ts) // 2000000) * 2) AS window_start, {_STATS}, count(*) AS cnt
FROM activity GROUP BY epoch_us(ingest_ts) // 2000000
"""
SQL_TUMBLE_MINMAX_SQL = """
SELECT astyle, to_timestamp((log_time // 10000) * 10) AS time_start, to_timestamp((log_time // 10000) * 10 + 10) AS time_end,
       max(energy) AS max_energy, min(energy) AS min_energy
FROM activity GROUP BY astyle, log_time // 10000
"""
SQL_HOP_PROCTIME_SQL = f"""
WITH x AS (SELECT astyle, energy, epoch_us(ingest_ts) // 30000000 - k AS w
           FROM activity CROSS JOIN range(0, 2) t(k))
SELECT astyle, to_timestamp(w * 30) AS window_start, to_timestamp(w * 30 + 60) AS window_end, {_STATS}, count(*) AS cnt
FROM x GROUP BY astyle, w
"""
SQL_HOP_DAY_SQL = f"""
WITH x AS (SELECT astyle, energy, age, log_time // 60000 + 1 + k AS e
           FROM activity CROSS JOIN range(0, 1440) t(k) WHERE tt >= DATE '2024-04-20')
SELECT astyle, to_timestamp((e - 1440) * 60) AS window_start, to_timestamp(e * 60) AS window_end, {_STATS},
       count(*) AS cnt, CAST(trunc(sum(age) / count(age)) AS INTEGER) AS avg_age
FROM x GROUP BY astyle, e
"""
WINDOW_THRESHOLD_ALERTS_SQL = """
WITH x AS (SELECT astyle, log_time // 30000 - k AS w FROM activity CROSS JOIN range(0, 2) t(k)
           WHERE astyle IS NOT NULL)
SELECT astyle, to_timestamp(w * 30) AS window_start, to_timestamp(w * 30 + 60) AS window_end, count(*) AS cnt
FROM x GROUP BY astyle, w HAVING count(*) > 2
"""
STYLE_WINDOW_STATS_EXPORT_SQL = """
SELECT astyle, to_timestamp((log_time // 10000) * 10) AS time_start, to_timestamp((log_time // 10000) * 10 + 10) AS time_end,
       CAST(sum(energy) AS DECIMAL(15,2)) AS sum_energy, CAST(count(*) AS INTEGER) AS cnt,
       CAST(trunc(sum(age) / count(age)) AS INTEGER) AS avg_age, 'activity' AS topic, 'style-window-stats' AS group_id
FROM activity GROUP BY astyle, log_time // 10000
"""
WALL_CLOCK_CUTOFF_SQL = f"""
SELECT astyle, to_timestamp((log_time // 10000) * 10) AS time_start, to_timestamp((log_time // 10000) * 10 + 10) AS time_end,
       {_STATS}, count(*) AS cnt, CAST(trunc(sum(age) / count(age)) AS INTEGER) AS avg_age
FROM activity WHERE epoch_us(ingest_ts) < ((log_time // 10000) * 10000 + 10000) * 1000
GROUP BY astyle, log_time // 10000
"""
_LATEST_STYLE = """
latest AS (SELECT astyle, label, owner FROM (
  SELECT *, row_number() OVER (PARTITION BY astyle ORDER BY updated_at DESC NULLS LAST, label DESC NULLS LAST,
                                                   owner DESC NULLS LAST) AS rn FROM style_dim) WHERE rn = 1)
"""
STYLE_TREND_TOP_N_SQL = f"""
WITH {_LATEST_STYLE},
h AS (SELECT log_time // 3600000 AS hr, astyle, CAST(coalesce(sum(energy), 0) AS DECIMAL(25,2)) AS energy_sum
      FROM activity WHERE astyle IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hr ORDER BY energy_sum DESC, astyle) AS rnk FROM h)
SELECT to_timestamp(hr * 3600) AS hour_start, CAST(rnk AS INTEGER) AS rnk, r.astyle, energy_sum, latest.label
FROM r LEFT JOIN latest ON r.astyle = latest.astyle WHERE rnk <= 3
"""
BROADCAST_LOOKUP_SQL = f"""
WITH {_LATEST_STYLE}
SELECT a.aid, a.log_time, a.astyle, latest.label, latest.owner FROM activity a LEFT JOIN latest ON a.astyle = latest.astyle
"""
INNER_JOIN_SQL = """
SELECT a.aid, a.log_time, a.astyle, d.label, d.updated_at FROM activity a JOIN style_dim d ON a.astyle = d.astyle
"""
LEFT_JOIN_SQL = """
SELECT a.aid, a.log_time, a.astyle, d.label, d.updated_at FROM activity a LEFT JOIN style_dim d ON a.astyle = d.astyle
"""
RIGHT_JOIN_SQL = """
SELECT d.astyle, d.label, d.updated_at, a.aid, a.log_time FROM activity a RIGHT JOIN style_dim d ON a.astyle = d.astyle
"""
FULL_JOIN_SQL = """
WITH c AS (SELECT astyle, count(*) AS n_events FROM activity WHERE astyle IS NOT NULL GROUP BY astyle)
SELECT coalesce(c.astyle, d.astyle) AS astyle, c.n_events, d.label, d.updated_at
FROM c FULL JOIN style_dim d ON c.astyle = d.astyle
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM activity"
ROW_COUNTER_SQL = "SELECT aid, log_time, astatus FROM activity WHERE astatus = '01'"
ROUTE_BY_LABEL_SQL = """
SELECT aid, log_time, astatus, CASE astatus WHEN '02' THEN ['started'] ELSE ['failed', 'finished'] END AS labels
FROM activity WHERE astatus IN ('02', '01')
"""
