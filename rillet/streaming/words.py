"""The sliding word count as a continuous, restartable query.

Lines stream in arrival order; tokens are split at white space.  Counts per
word and 2-second window sliding every second are kept in the state store and
emitted once per window when the watermark passes it.  Progress and state live
in the checkpoint, so a cancelled job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import whitespace_tokens
from rillet.plans.words import SLIDING_WORD_COUNT_SQL
from rillet.streaming.runner import END_OF_INPUT, before_end, input_stream, run_job, run_whole


def windowed_word_counts(lines: DataFrame, delay: str = "1 second") -> DataFrame:
    timed = lines.withWatermark("arrival_ts", delay).where(before_end("arrival_ts"))
    tokens = timed.select("arrival_ts", F.explode(whitespace_tokens("line")).alias("word"))
    counts = tokens.groupBy(F.window("arrival_ts", "2 seconds", "1 second"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "cnt")


def run_word_counts(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    """Count the lines that have arrived in ``source``; with ``finish`` also publish the open windows."""
    ends = {"text_lines": {"arrival_ts": END_OF_INPUT, "line": "", "line_id": 0}}
    run_job(spark, folder, ends, lambda control: windowed_word_counts(input_stream(spark, source, "text_lines", control, glob)), finish=finish)


def resumable_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous sliding word count over the lines to their end; return its windows."""
    return run_whole(spark, "word-count-stream", lambda folder: run_word_counts(spark, base_dir, folder, "text_lines.parquet"),
                     ["window_start", "window_end", "word", "cnt"])


# Reference SQL (DuckDB): the final windows equal the batch sliding word count.
RESUMABLE_WORD_COUNT_SQL = SLIDING_WORD_COUNT_SQL
