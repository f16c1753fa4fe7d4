"""Account lifecycles: every start must end in success or failure within a minute.

Per account (``aid``) rows are ordered by ``log_time`` then ``ingest_ts``
(then status, to make the order total); exact duplicate rows count once.
Status ``02`` starts an attempt, ``00`` succeeds and ``01`` fails; other
statuses are skipped by the relaxed form and break the attempt in the strict
form.  The scans are chunked by event time, so an account with a huge history
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import utc_date_of_millis
from rillet.operators import scan
from rillet.session import use_utc
from rillet.sinks.outputs import stored_apart
from rillet.sources.tables import read_table

START = "02"
ENDS = ("00", "01")
WITHIN_MS = 60_000
CHUNK_MS = 300_000
ORDER = ["log_time", "ingest_ts", "astatus"]


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity")


def _scan(df: DataFrame, steps) -> DataFrame:
    return scan.keyed_scan(df, ["aid"], ORDER, scan.id_chunks("log_time", CHUNK_MS), steps)


def attempts(activity: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Every start with its first later end: 'completed' within the limit, else 'timed_out'.

    The end of input expires every open start.
    """
    rows = activity.distinct()
    scanned = _scan(rows, [scan.next_match("end", F.col("astatus").isin(*ENDS), ["log_time", "astatus"])])
    done = F.col("end").isNotNull() & (F.col("end.log_time") - F.col("log_time") < within_ms)
    return scanned.where(F.col("astatus") == START).select(
        "aid", "astyle", F.col("log_time").alias("start_time"),
        F.when(done, "completed").otherwise("timed_out").alias("status"),
        F.when(done, F.col("end.log_time")).alias("end_time"),
        F.when(done, F.col("end.astatus")).alias("end_status"),
    )


def lifecycle_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completions and timeouts of every start, per account; timed-out starts go to an output of their own."""
    return stored_apart(attempts(_activity(spark, base_dir)).drop("astyle"), "status", "lifecycles")


def timed_out(results: DataFrame) -> DataFrame:
    """The side output: starts that timed out."""
    return results.where(F.col("status") == "timed_out")


def strict_attempts(activity: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Starts judged by the very next row: completed, timed out, or broken by another event."""
    rows = activity.distinct()
    scanned = _scan(rows, [scan.next_row("nxt", ["log_time", "astatus"])])
    inside = F.col("nxt").isNotNull() & (F.col("nxt.log_time") - F.col("log_time") < within_ms)
    status = (
        F.when(inside & F.col("nxt.astatus").isin(*ENDS), "completed")
        .when(~inside, "timed_out")
        .otherwise("broken")
    )
    return scanned.where(F.col("astatus") == START).select(
        "aid", F.col("log_time").alias("start_time"), status.alias("status"),
        F.when(inside, F.col("nxt.log_time")).alias("next_time"),
        F.when(inside, F.col("nxt.astatus")).alias("next_status"),
    )


def lifecycle_timeouts_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict lifecycles: the end must be the very next event of the account."""
    return strict_attempts(_activity(spark, base_dir))


def lifecycle_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per style and UTC day of the start: starts, completions, timeouts and completion rate."""
    att = attempts(_activity(spark, base_dir))
    out = att.groupBy("astyle", utc_date_of_millis("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "timed_out", 1)).alias("timed_out"),
    )
    return out.withColumn("completion_rate", F.col("completed") / F.col("starts"))


# Reference SQL (DuckDB) stating what the jobs above return.
_ATTEMPTS = """
u AS (SELECT DISTINCT * FROM activity),
o AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY log_time, ingest_ts, astatus) AS pos FROM u),
e AS (SELECT s.aid, s.astyle, s.log_time AS start_time, min(x.pos) AS epos
      FROM o s LEFT JOIN o x ON x.aid = s.aid AND x.pos > s.pos AND x.astatus IN ('00', '01')
      WHERE s.astatus = '02' GROUP BY s.aid, s.astyle, s.log_time, s.pos),
att AS (SELECT e.aid, e.astyle, e.start_time,
               CASE WHEN x.pos IS NOT NULL AND x.log_time - e.start_time < 60000 THEN 'completed' ELSE 'timed_out' END AS status,
               CASE WHEN x.pos IS NOT NULL AND x.log_time - e.start_time < 60000 THEN x.log_time END AS end_time,
               CASE WHEN x.pos IS NOT NULL AND x.log_time - e.start_time < 60000 THEN x.astatus END AS end_status
        FROM e LEFT JOIN o x ON x.aid = e.aid AND x.pos = e.epos)
"""
LIFECYCLE_TIMEOUTS_SQL = f"WITH {_ATTEMPTS} SELECT aid, start_time, status, end_time, end_status FROM att"
LIFECYCLE_OUTCOME_RATES_SQL = f"""
WITH {_ATTEMPTS}
SELECT astyle, CAST(make_timestamp(start_time * 1000) AS DATE) AS day, count(*) AS starts,
       count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'timed_out') AS timed_out,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate
FROM att GROUP BY 1, 2
"""
LIFECYCLE_TIMEOUTS_STRICT_SQL = """
WITH u AS (SELECT DISTINCT * FROM activity),
n AS (SELECT *, lead(log_time) OVER w AS nt, lead(astatus) OVER w AS ns, lead(log_time) OVER w IS NOT NULL AS has_next
      FROM u WINDOW w AS (PARTITION BY aid ORDER BY log_time, ingest_ts, astatus))
SELECT aid, log_time AS start_time,
       CASE WHEN has_next AND nt - log_time < 60000 AND ns IN ('00', '01') THEN 'completed'
            WHEN NOT has_next OR nt - log_time >= 60000 THEN 'timed_out' ELSE 'broken' END AS status,
       CASE WHEN has_next AND nt - log_time < 60000 THEN nt END AS next_time,
       CASE WHEN has_next AND nt - log_time < 60000 THEN ns END AS next_status
FROM n WHERE astatus = '02'
"""
