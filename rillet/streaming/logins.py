"""Login patterns as continuous jobs, run by the streaming sequence matcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.matching import Step
from rillet.plans.logins import SEQ_WITHIN_SQL
from rillet.streaming.matching import match_sequences_stream
from rillet.streaming.runner import END_OF_INPUT, ROCKSDB, input_stream, run_job, run_whole

WITHIN_US = 60_000_000


def answered_failures(logins: DataFrame) -> DataFrame:
    """Each failed login answered by a success within 60 s, or reported timed out when the minute passes."""
    pattern = [Step("fail", F.col("login_type") == "fail"), Step("success", F.col("login_type") == "success")]
    found = match_sequences_stream(
        logins, ["user_id"], ["login_id"], "login_id", pattern, "login_ts", within_us=WITHIN_US, report_timeouts=True
    )
    return found.select(
        "user_id", F.col("first_id").alias("fail_login_id"), "status",
        F.when(F.col("status") == "matched", F.col("last_id")).alias("success_login_id"),
    )


def run_answered_failures(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    ends = {"logins": {"login_ts": END_OF_INPUT, "login_id": -1, "user_id": ""}}
    run_job(spark, folder, ends, lambda control: answered_failures(input_stream(spark, source, "logins", control, glob)),
            finish=finish, state_store=ROCKSDB)


def seq_within_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous failure-answer job over the logins to their end; return its rows."""
    return run_whole(spark, "login-within-stream", lambda folder: run_answered_failures(spark, base_dir, folder, "logins.parquet"),
                     ["user_id", "fail_login_id", "status", "success_login_id"])


# Reference SQL (DuckDB): the settled stream equals the batch job.
SEQ_WITHIN_STREAM_SQL = SEQ_WITHIN_SQL
