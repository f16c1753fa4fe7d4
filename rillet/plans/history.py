"""Account histories from change events that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import scan
from rillet.session import use_utc, work_folder
from rillet.sources.tables import read_table

STATE = ["astyle", "astatus"]
CHUNK_MS = 1 << 22


def account_versions(activity: DataFrame) -> DataFrame:
    """Which style and status each account held from when until when.

    Style and status are tracked separately: a null never replaces a known
    value, and of several values for one event time the last to arrive counts.
    The current version has no ``valid_to``.  Repeated rows and the order of
    rows change nothing.
    """
    def along(rows: DataFrame, steps: list[scan.Step]) -> DataFrame:
        return scan.keyed_scan(rows, ["aid"], ["log_time"], scan.id_chunks("log_time", CHUNK_MS), steps, one_shuffle=True)

    told = activity.groupBy("aid", "log_time").agg(
        *(F.max(F.when(F.col(c).isNotNull(), F.struct("ingest_ts", c)))[c].alias(c) for c in STATE))
    # One scan finds what was known before; what is known now follows from that and the row itself.
    known = along(told, [scan.prev_row("_prev", ["log_time"]),
                         *(scan.last_match(f"_{c}", F.col(c).isNotNull(), [c]) for c in STATE)])
    same = F.col("_prev").isNotNull()
    for c in STATE:
        same = same & (F.col(c).isNull() | F.col(c).eqNullSafe(F.col(f"_{c}")[c]))
    states = known.where(~same).select("aid", "log_time", *(F.coalesce(c, F.col(f"_{c}")[c]).alias(c) for c in STATE))
    versions = along(states, [scan.next_row("_next", ["log_time"])])
    return versions.select("aid", F.col("log_time").alias("valid_from"), F.col("_next.log_time").alias("valid_to"), *STATE)


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of all accounts as a table and return it as stored."""
    use_utc(spark)
    table = f"{work_folder(spark, 'account-history')}/versions"
    account_versions(read_table(spark, base_dir, "activity")).write.parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB) stating what the job above returns.
ACCOUNT_HISTORY_SQL = """
WITH s AS (SELECT aid, log_time, arg_max(astyle, (ingest_ts, astyle)) FILTER (astyle IS NOT NULL) AS style,
                  arg_max(astatus, (ingest_ts, astatus)) FILTER (astatus IS NOT NULL) AS status FROM activity GROUP BY aid, log_time),
f AS (SELECT aid, log_time, last_value(style IGNORE NULLS) OVER w AS astyle, last_value(status IGNORE NULLS) OVER w AS astatus
      FROM s WINDOW w AS (PARTITION BY aid ORDER BY log_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, lag(astyle) OVER p AS style, lag(astatus) OVER p AS status, lag(log_time) OVER p AS earlier
      FROM f WINDOW p AS (PARTITION BY aid ORDER BY log_time))
SELECT aid, log_time AS valid_from, lead(log_time) OVER (PARTITION BY aid ORDER BY log_time) AS valid_to, astyle, astatus
FROM d WHERE earlier IS NULL OR astyle IS DISTINCT FROM style OR astatus IS DISTINCT FROM status
"""
