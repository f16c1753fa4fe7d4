import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import tokens
from rillet.sinks.files import write_bucketed_text
from rillet.sources.files import parse_delimited, text_lines


def test_tokens_options(spark):
    df = spark.createDataFrame([("a,,B,c,,",)], "line string")
    row = df.select(tokens("line", ",", lower=False).alias("x"), tokens("line", ",", keep_empty=True).alias("y")).first()
    assert row.x == ["a", "B", "c"] and row.y == ["a", "", "b", "c"]


def test_parse_delimited_strict_and_lenient(spark):
    schema = T.StructType([T.StructField("room", T.StringType()), T.StructField("temp", T.DoubleType())])
    ok = spark.createDataFrame([("r1,21.5",), ("r2,30",)], "line string")
    assert [r.temp for r in parse_delimited(ok, "line", schema).orderBy("room").collect()] == [21.5, 30.0]
    bad = spark.createDataFrame([("r1,warm",)], "line string")
    assert parse_delimited(bad, "line", schema, strict=False).first()._bad
    with pytest.raises(Exception):
        parse_delimited(bad, "line", schema).collect()


def test_bucketed_text_sink(spark, sf_dir, scratch):
    from rillet.plans import words

    archive = words.hourly_line_archive(spark, sf_dir)
    out = os.path.join(scratch, "archive")
    write_bucketed_text(archive, out)
    buckets = [d for d in os.listdir(out) if d.startswith("bucket=")]
    assert len(buckets) == archive.select("bucket").distinct().count()
    back = text_lines(spark, out)
    assert back.count() == archive.count()
    assert back.where(~F.col("value").contains("\u0001")).count() == 0


def _merge(rows):
    """Last write wins per id; the first creation time is kept."""
    return rows.groupBy("id").agg(F.max_by("v", "seq").alias("v"), F.max("seq").alias("seq"), F.min("ts").alias("ts"))


def _rows(table):
    return {r.id: (r.v, r.ts.day) for r in table.read().collect()}
