"""Text and delimited-file sources, batch and streaming, and line parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.times import col


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, as a stream (column ``value``)."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def csv_rows(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited files read by position with a fixed schema; malformed lines fail."""
    return (
        spark.read.schema(schema).option("header", False).option("sep", sep).option("mode", "FAILFAST").csv(path)
    )


def parse_delimited(lines: DataFrame, line: str | Column, schema: T.StructType, sep: str = ",",
                    strict: bool = True) -> DataFrame:
    """Typed columns from delimited text lines.

    ``strict`` fails the job on a line that does not parse; otherwise such a
    line gives nulls and a ``_bad`` flag is set.
    """
    parts = F.split(col(line), sep, -1)
    typed = [parts.getItem(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    bad = (F.size(parts) != len(schema.fields))
    for i, f in enumerate(schema.fields):
        text = parts.getItem(i)
        bad = bad | (text.isNotNull() & (text != "") & text.try_cast(f.dataType).isNull())
    out = lines.select("*", *typed, bad.alias("_bad"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("malformed line: "), col(line).cast("string")))
        out = out.withColumn("_bad", F.when(F.col("_bad"), failure.cast("boolean")).otherwise(F.col("_bad")))
    return out
