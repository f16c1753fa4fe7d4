"""JSON messages at the edges, on small rows made up for the test."""


import pytest
from pyspark.sql import functions as F
from rillet.operators import scan
from rillet.streaming import trending


def values(spark, column, texts):
    return [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string").orderBy("i").select(column).collect()]


def test_running_sum_goes_on_over_nulls_between_chunks(spark):
    rows = spark.createDataFrame([("k", 1, 2), ("k", 2, 4), ("k", 11, None), ("k", 12, 1), ("n", 1, None)], "k string, t long, v long")
    found = scan.keyed_scan(rows, ["k"], ["t"], F.col("t") - F.pmod("t", F.lit(10)), [scan.running_sum("total", F.col("v"))])
    assert [r.total for r in found.orderBy("k", "t").collect()] == [2, 6, 6, 7, None]


def test_a_table_stored_as_a_folder_streams_like_one_file(spark, data_root, scratch):
    whole = f"{data_root}/sf0.001"
    spark.read.parquet(f"{whole}/ratings.parquet").repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    expected = trending.trending_top_n_stream(spark, whole)
    assert expected.count() > 0
    assert sorted(map(tuple, trending.trending_top_n_stream(spark, scratch).collect())) == sorted(map(tuple, expected.collect()))
