"""Sequence patterns run by the general matcher (:mod:`rillet.operators.matching`).

These jobs need what window functions cannot express directly: conditions
that read the events already accepted, loop contiguity options, greedy loops
and quantified groups.  The fixed-shape patterns (strict, relaxed, any,
timeouts, runs) are also available as window-function jobs in
:mod:`rillet.plans.logins`, which the tests compare with the matcher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.matching import Group, Step, match_sequences
from rillet.session import use_utc
from rillet.sources.tables import read_table


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "logins")


def _fail():
    return F.col("login_type") == "fail"


def _success():
    return F.col("login_type") == "success"


def login_matches(logins: DataFrame, pattern, **kw) -> DataFrame:
    return match_sequences(logins, ["user_id"], ["login_id"], "login_id", pattern, time_col="login_ts", **kw)


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def keeps_ratio_above(limit: int):
    """Accept a failure when (its weight + accepted weights) div (accepted count) > ``limit``."""

    def check(captured: list[dict], row: dict) -> bool:
        total = row["weight"] + sum(c["weight"] for c in captured)
        return _trunc_div(total, len(captured)) > limit

    return check


def running_condition_matches(logins: DataFrame, accepted: int = 4, limit: int = 5) -> DataFrame:
    """Attempts of ``accepted`` failures where each later one keeps the running weight ratio above ``limit``."""
    weighted_fail = _fail() & F.col("weight").isNotNull()
    pattern = [
        Step("first", weighted_fail),
        Step("next", weighted_fail, accepted - 1, accepted - 1, where=keeps_ratio_above(limit)),
    ]
    out = login_matches(logins, pattern, payload=["weight"])
    return out.where(F.col("status") == "matched").select(
        "user_id", F.col("first_id").alias("first_login_id"), F.col("last_id").alias("last_login_id"),
        F.col("ids").alias("login_ids"),
    )


def seq_running_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four failed logins, each later one keeping the running weight ratio of accepted failures above 5."""
    return running_condition_matches(_logins(spark, base_dir))


def _summary(df: DataFrame, *lead) -> DataFrame:
    return df.where(F.col("status") == "matched").select(
        *lead, "user_id", F.col("first_id").alias("first_login_id"), F.col("last_id").alias("last_login_id"),
        "n_events", F.col("ids").alias("login_ids"),
    )


def seq_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two or more back-to-back failures taken greedily, then the very next attempt weighing 6 or more.

    A failure that weighs 6 or more could end the loop or extend it; the greedy
    loop extends it, so each run is reported with its longest loop.
    """
    pattern = [
        Step("fails", _fail(), 2, None, loop="strict", greedy=True),
        Step("heavy", F.col("weight") >= 6, contiguity="strict"),
    ]
    return _summary(login_matches(_logins(spark, base_dir), pattern))


LOOP_CONTIGUITY = ["relaxed", "strict", "any"]


def seq_loop_contiguity(spark: SparkSession, base_dir: str, within_us: int = 60_000_000) -> DataFrame:
    """success, one to three failures, success - under each loop contiguity, within one minute."""
    logins = _logins(spark, base_dir)
    runs = []
    for loop in LOOP_CONTIGUITY:
        pattern = [Step("open", _success()), Step("fails", _fail(), 1, 3, loop=loop), Step("close", _success())]
        found = login_matches(logins, pattern, within_us=within_us)
        runs.append(_summary(found, F.lit(loop).alias("contiguity")))
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def seq_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two back-to-back (failure, then success) pairs as one quantified group, then a failure."""
    pair = Group([Step("fail", _fail()), Step("success", _success(), contiguity="strict")], 2, 2, contiguity="strict")
    pattern = [pair, Step("again", _fail(), contiguity="strict")]
    return _summary(login_matches(_logins(spark, base_dir), pattern))


def match_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three keyed patterns through the general matcher, one row per match or timeout.

    * ``lifecycle``: per account, a start (02) followed by success or failure
      within one minute; expired starts are reported as timed out;
    * ``rack_warning``: per rack, two adjacent hot temperature readings within 10 s;
    * ``failure_run``: per user, back-to-back failures directly followed by a
      success, once per run (skip past the last event).
    """
    use_utc(spark)
    life = _lifecycle_with_time(read_table(spark, base_dir, "activity").distinct())
    racks = read_table(spark, base_dir, "rack_events").dropDuplicates(["event_id"])
    hot = (F.col("kind") == "temperature") & (F.col("temperature") >= 100)
    warn = match_sequences(
        racks, ["rack_id"], ["event_ts", "event_id"], "event_id",
        [Step("first", hot), Step("second", hot, contiguity="strict")], time_col="event_ts", within_us=10_000_000,
    )
    runs = login_matches(
        read_table(spark, base_dir, "logins"),
        [Step("fails", _fail(), 1, None, loop="strict"), Step("success", _success(), contiguity="strict")],
        skip="skip_past_last_event",
    )
    cols = ["status", "first_id", "last_id", "n_events", "ids"]
    parts = [
        life.select(F.lit("lifecycle").alias("pattern"), F.col("aid").alias("key"), *cols),
        warn.select(F.lit("rack_warning").alias("pattern"), F.col("rack_id").cast("string").alias("key"), *cols),
        runs.select(F.lit("failure_run").alias("pattern"), F.col("user_id").alias("key"), *cols),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _lifecycle_with_time(act: DataFrame) -> DataFrame:
    timed = act.withColumn("_event_ts", F.timestamp_millis("log_time"))
    return match_sequences(
        timed, ["aid"], ["log_time", "ingest_ts", "astatus"], "log_time",
        [Step("start", F.col("astatus") == "02"), Step("end", F.col("astatus").isin("00", "01"))],
        time_col="_event_ts", within_us=60_000_000, report_timeouts=True,
    )
