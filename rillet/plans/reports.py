"""Daily reports for the people who run the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.times import micros, utc_date_of_millis
from rillet.session import use_utc
from rillet.sources.tables import read_table

WINDOW_MS = 10_000
DISORDER_MS = 3_500
ARRIVAL_CHUNK_US = 300_000_000


def owned_periods(style_dim: DataFrame) -> DataFrame:
    """Who owned each style from when (``since``) until when (``until``, null for now), in epoch microseconds.

    Of entries written at the same time, the one with the greatest label, then owner, counts.
    """
    entries = style_dim.groupBy("astyle", micros("updated_at").alias("since")).agg(F.max(F.struct("label", "owner")).alias("_entry"))
    following = F.lead("since").over(Window.partitionBy("astyle").orderBy("since"))
    return entries.select("astyle", "since", following.alias("until"), F.col("_entry.owner").alias("owner"))


def team_energy(activity: DataFrame, style_dim: DataFrame) -> DataFrame:
    """Events and energy per day and team, each event charged to the style's owner at that time.

    Repeated rows count once.  Events without an owner form a group of their own.
    """
    periods = owned_periods(style_dim).withColumnRenamed("astyle", "_style")
    at = F.col("log_time") * F.lit(1000)
    during = (F.col("astyle") == F.col("_style")) & (F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until")))
    owned = activity.distinct().select("astyle", "log_time", "energy").join(periods, during, "left")
    return owned.groupBy(utc_date_of_millis("log_time").alias("day"), "owner").agg(
        F.count("*").alias("events"), F.coalesce(F.sum("energy"), F.lit(0)).cast("decimal(25,2)").alias("energy_sum"))


def team_energy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per team, by who owned a style when the event happened."""
    use_utc(spark)
    return team_energy(read_table(spark, base_dir, "activity"), read_table(spark, base_dir, "style_dim"))


def latest_seen(activity: DataFrame) -> DataFrame:
    """Add ``seen``: the latest event time among rows that arrived strictly earlier (null for the first).

    The running maximum is taken within five minutes of arrival, then over
    those periods, so that no task orders all rows.
    """
    rows = activity.withColumn("_in", micros("ingest_ts")).withColumn("_chunk", F.col("_in") - F.pmod("_in", F.lit(ARRIVAL_CHUNK_US)))
    earlier = Window.partitionBy("_chunk").orderBy("_in").rangeBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("_chunk").agg(F.max("log_time").alias("_latest"))
    before = chunks.select("_chunk", F.max("_latest").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    found = rows.withColumn("_own", F.max("log_time").over(earlier)).join(before, "_chunk")
    return found.select(*activity.columns, F.greatest("_own", "_before").alias("seen"))


def dropped_by_strategy(activity: DataFrame) -> DataFrame:
    """Rows that each watermark strategy would drop from 10-second windows, per day.

    ``ascending`` follows the latest event time, ``bounded`` stays 3.5 seconds
    behind it, and ``clock`` follows the time of arrival.
    """
    end = F.col("log_time") - F.pmod("log_time", F.lit(WINDOW_MS)) + F.lit(WINDOW_MS)
    late = {"ascending": end <= F.col("seen"), "bounded": end <= F.col("seen") - F.lit(DISORDER_MS), "clock": end * 1000 <= micros("ingest_ts")}
    totals = latest_seen(activity.select("log_time", "ingest_ts", "energy")).groupBy(utc_date_of_millis("log_time").alias("day")).agg(
        F.count("*").alias("cnt"), *(F.count_if(cond).alias(f"rows_{name}") for name, cond in late.items()),
        *(F.sum(F.when(cond, F.col("energy"))).alias(f"energy_{name}") for name, cond in late.items()))
    rows = F.array(*(F.struct(F.lit(name).alias("strategy"), F.col(f"rows_{name}").alias("dropped"), F.col(f"energy_{name}").alias("energy"))
                     for name in late))
    return totals.select("day", "cnt", F.explode(rows).alias("s")).select(
        "s.strategy", "day", "cnt", "s.dropped", F.coalesce("s.energy", F.lit(0)).cast("decimal(25,2)").alias("dropped_energy"))


def watermark_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each watermark strategy would drop per day, to choose one for the 10-second statistics."""
    use_utc(spark)
    return dropped_by_strategy(read_table(spark, base_dir, "activity"))


def status_report(ratings: DataFrame, activity: DataFrame, logins: DataFrame) -> DataFrame:
    """Four lines of text per day on which any input has a row."""
    movies = ratings.groupBy(utc_date_of_millis(F.col("rated_at") * 1000).alias("day"), "item_id").agg(
        F.sum(F.when(F.col("rating") > 0, F.col("rating"))).alias("score"))
    best = F.max(F.when(F.col("score").isNotNull(), F.struct("score", (-F.col("item_id")).alias("rank"), "item_id")))
    status = F.col("astatus")
    daily = movies.groupBy("day").agg(best.alias("top")).unionByName(
        activity.groupBy(utc_date_of_millis("log_time").alias("day")).agg(
            F.count_if(status == "00").alias("succeeded"), F.count_if(status.isin("00", "01")).alias("ended")), allowMissingColumns=True
    ).unionByName(
        logins.groupBy(F.to_date("login_ts").alias("day")).agg(
            F.count_if(F.col("login_type") == "fail").alias("failed"), F.count("*").alias("logins")), allowMissingColumns=True)
    days = daily.groupBy("day").agg(*(F.max(c).alias(c) for c in ("top", "succeeded", "ended", "failed", "logins")))
    # Hundredths of a per cent, rounded half up in whole numbers.
    share = F.expr("(20000 * succeeded + ended) div (2 * nullif(ended, 0))")
    percent = F.concat(F.floor(share / 100).cast("string"), F.lit("."), F.lpad((share % 100).cast("string"), 2, "0"))
    lines = [
        F.concat(F.lit("Day: "), F.col("day").cast("string")),
        F.coalesce(F.format_string("Top movie: %d (%d)", F.col("top.item_id"), F.col("top.score")), F.lit("")),
        F.coalesce(F.concat(F.lit("Activities: "), percent, F.lit("% of "), F.col("ended").cast("string"), F.lit(" succeeded")), F.lit("Activities: none")),
        F.coalesce(F.concat(F.lit("Logins: "), F.col("failed").cast("string"), F.lit(" of "), F.col("logins").cast("string"), F.lit(" failed")),
                   F.lit("Logins: none")),
    ]
    lines[1] = F.when(F.col("top").isNull(), F.lit("Top movie: none")).otherwise(lines[1])
    return days.select("day", F.concat_ws("\n", *lines).alias("report"))


def daily_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One readable report per day: top movie, activity success rate and failed logins."""
    use_utc(spark)
    return status_report(*(read_table(spark, base_dir, name) for name in ("ratings", "activity", "logins")))


# Reference SQL (DuckDB) stating what the jobs above return.
TEAM_ENERGY_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity),
d AS (SELECT astyle, epoch_us(updated_at) AS since, owner FROM style_dim
      QUALIFY row_number() OVER (PARTITION BY astyle, updated_at ORDER BY label DESC NULLS LAST, owner DESC NULLS LAST) = 1)
SELECT CAST(make_timestamp(a.log_time * 1000) AS DATE) AS day, d.owner, count(*) AS events,
       CAST(coalesce(sum(a.energy), 0) AS DECIMAL(25,2)) AS energy_sum
FROM a ASOF LEFT JOIN d ON a.astyle = d.astyle AND a.log_time * 1000 >= d.since GROUP BY 1, 2
"""
WATERMARK_COMPARISON_SQL = """
WITH m AS (SELECT epoch_us(ingest_ts) AS i, max(log_time) AS latest FROM activity GROUP BY 1),
w AS (SELECT i, max(latest) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m),
r AS (SELECT CAST(make_timestamp(log_time * 1000) AS DATE) AS day, (log_time // 10000 + 1) * 10000 AS e, energy, seen, i
      FROM activity JOIN w ON epoch_us(ingest_ts) = i),
s AS (SELECT 'ascending' AS strategy, day, energy, e <= seen AS late FROM r
      UNION ALL SELECT 'bounded', day, energy, e <= seen - 3500 FROM r
      UNION ALL SELECT 'clock', day, energy, e * 1000 <= i FROM r)
SELECT strategy, day, count(*) AS cnt, count(*) FILTER (late) AS dropped,
       CAST(coalesce(sum(energy) FILTER (late), 0) AS DECIMAL(25,2)) AS dropped_energy
FROM s GROUP BY strategy, day
"""
DAILY_STATUS_REPORT_SQL = """
WITH m AS (SELECT CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, item_id, sum(rating) FILTER (rating > 0) AS score
           FROM ratings GROUP BY 1, 2),
t AS (SELECT day, item_id, score FROM m QUALIFY row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, item_id) = 1),
a AS (SELECT CAST(make_timestamp(log_time * 1000) AS DATE) AS day, count(*) FILTER (astatus = '00') AS ok,
             count(*) FILTER (astatus IN ('00', '01')) AS n FROM activity GROUP BY 1),
l AS (SELECT CAST(login_ts AS DATE) AS day, count(*) FILTER (login_type = 'fail') AS bad, count(*) AS n FROM logins GROUP BY 1),
d AS (SELECT day FROM t UNION SELECT day FROM a UNION SELECT day FROM l)
SELECT d.day, 'Day: ' || d.day || chr(10)
  || coalesce('Top movie: ' || t.item_id || ' (' || t.score || ')', 'Top movie: none') || chr(10)
  || CASE WHEN coalesce(a.n, 0) = 0 THEN 'Activities: none'
     ELSE 'Activities: ' || round(CAST(a.ok * 100 AS DECIMAL(18,6)) / a.n, 2)::DECIMAL(5,2) || '% of ' || a.n || ' succeeded' END || chr(10)
  || coalesce('Logins: ' || l.bad || ' of ' || l.n || ' failed', 'Logins: none') AS report
FROM d LEFT JOIN t ON t.day = d.day LEFT JOIN a ON a.day = d.day LEFT JOIN l ON l.day = d.day
"""
