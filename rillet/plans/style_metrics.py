"""Per-style metrics kept as running totals, rule alerts and change streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import SHANGHAI, local_date, utc_date_of_millis
from rillet.operators import scan
from rillet.operators.rules import fired_rules
from rillet.session import use_utc
from rillet.sources.tables import read_table

# Alert rules over daily per-style metrics, as Spark SQL expressions.
DAILY_RULES = {
    "low_success_rate": "success_rate < 0.95",
    "low_volume": "total < 180",
}


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity")


def daily_running_totals(activity: DataFrame, zone: str = SHANGHAI) -> DataFrame:
    """Running count and energy total per (style, local arrival day), in arrival order."""
    rows = activity.where(F.col("astyle").isNotNull() & F.col("energy").isNotNull()).withColumn(
        "day", local_date("ingest_ts", zone)
    )
    out = scan.keyed_scan(
        rows, ["astyle", "day"], ["ingest_ts", "aid", "log_time", "energy"], scan.time_chunks("ingest_ts"),
        [scan.running_count("total_num"), scan.running_sum("total_energy", F.col("energy").cast("decimal(25,2)"))],
    )
    return out.select(
        "astyle", "day", "aid", "log_time", "energy", "total_num",
        F.col("total_energy").cast("decimal(25,2)").alias("total_energy"),
    )


def daily_style_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every activity event, its style's running count and energy total that day."""
    return daily_running_totals(_activity(spark, base_dir))


def daily_outcomes(activity: DataFrame) -> DataFrame:
    """Succeeded, failed, total and success rate per style and UTC day."""
    rows = activity.where(F.col("astyle").isNotNull())
    out = rows.groupBy("astyle", utc_date_of_millis("log_time").alias("day")).agg(
        F.count(F.when(F.col("astatus") == "00", 1)).alias("succeeded"),
        F.count(F.when(F.col("astatus") == "01", 1)).alias("failed"),
    )
    total = F.col("succeeded") + F.col("failed")
    return out.withColumn("total", total).withColumn(
        "success_rate", F.when(total > 0, F.col("succeeded") / total)
    )


def rule_alerts(spark: SparkSession, base_dir: str, rules=None) -> DataFrame:
    """Each daily style metric rule that fires, with the metrics it read."""
    metrics = daily_outcomes(_activity(spark, base_dir))
    return fired_rules(metrics, rules or DAILY_RULES, ["astyle", "day", "total", "success_rate"])


def retractions(activity: DataFrame) -> DataFrame:
    """The change stream of a running count per style: each change withdraws the old
    count (``is_add`` false) and adds the new one.

    The multiset of changes depends only on each style's final count, so it
    is produced from one aggregate by ``explode``: no per-row ordering.
    """
    counts = activity.where(F.col("astyle").isNotNull()).groupBy("astyle").agg(F.count(F.lit(1)).alias("n"))
    adds = counts.select(F.lit(True).alias("is_add"), "astyle", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("cnt"))
    withdraws = counts.where(F.col("n") > 1).select(
        F.lit(False).alias("is_add"), "astyle", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") - 1)).alias("cnt")
    )
    return adds.unionByName(withdraws)


def retract_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running event count per style as withdraw and add rows."""
    return retractions(_activity(spark, base_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
DAILY_STYLE_RUNNING_TOTALS_SQL = """
WITH r AS (SELECT *, CAST(timezone('Asia/Shanghai', ingest_ts) AS DATE) AS day FROM activity
           WHERE astyle IS NOT NULL AND energy IS NOT NULL)
SELECT astyle, day, aid, log_time, energy,
       row_number() OVER w AS total_num, CAST(sum(energy) OVER w AS DECIMAL(25,2)) AS total_energy
FROM r WINDOW w AS (PARTITION BY astyle, day ORDER BY ingest_ts, aid, log_time, energy
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
RULE_ALERTS_SQL = """
WITH m AS (SELECT astyle, CAST(make_timestamp(log_time * 1000) AS DATE) AS day,
                  count(*) FILTER (WHERE astatus = '00') AS s, count(*) FILTER (WHERE astatus = '01') AS f
           FROM activity WHERE astyle IS NOT NULL GROUP BY 1, 2),
x AS (SELECT astyle, day, s + f AS total, CASE WHEN s + f > 0 THEN s / (s + f) END AS success_rate FROM m)
SELECT astyle, day, 'low_success_rate' AS rule, total, success_rate FROM x WHERE success_rate < 0.95
UNION ALL SELECT astyle, day, 'low_volume', total, success_rate FROM x WHERE total < 180
"""
RETRACT_OUTPUT_SQL = """
WITH c AS (SELECT astyle, count(*) AS n FROM activity WHERE astyle IS NOT NULL GROUP BY astyle)
SELECT true AS is_add, astyle, CAST(unnest(generate_series(1, n)) AS BIGINT) AS cnt FROM c
UNION ALL SELECT false, astyle, CAST(unnest(generate_series(1, n - 1)) AS BIGINT) FROM c WHERE n > 1
"""
