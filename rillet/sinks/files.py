"""File sinks: text lines, delimited files, hourly buckets and CSV scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_lines(df: DataFrame, path: str, column: str = "value", overwrite: bool = False) -> None:
    """One text line per row from a single string column."""
    df.select(F.col(column).alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", overwrite: bool = False) -> None:
    """Headerless delimited text; a null field is written as an empty field."""
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).option("header", False).option("sep", sep).option("nullValue", "").csv(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Word counts as ``word cnt`` lines, replacing the target folder."""
    write_delimited(counts.select("word", "cnt"), path, sep=" ", overwrite=True)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited files read by position with a fixed schema; a malformed line fails the read."""
    return (
        spark.read.schema(schema).option("header", False).option("sep", sep).option("mode", "FAILFAST")
        .option("nullValue", "").csv(path)
    )


def read_bucketed_text(spark: SparkSession, path: str, bucket: str = "bucket", record: str = "record") -> DataFrame:
    """Records and bucket values as :func:`write_bucketed_text` has written them."""
    files = spark.read.schema(f"value string, {bucket} string").option("lineSep", "\n").text(path)
    return files.select(bucket, F.col("value").alias(record))


def write_bucketed_text(df: DataFrame, path: str, bucket: str = "bucket", record: str = "record") -> None:
    """Records as text files under one folder per bucket value (``bucket=<value>``)."""
    df.select(bucket, F.col(record).alias("value")).write.mode("append").partitionBy(bucket).text(path)
