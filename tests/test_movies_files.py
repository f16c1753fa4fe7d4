import os

import pytest

from rillet.plans import movies
from rillet.sinks.files import read_delimited
from rillet.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql


def test_csv_round_trip_keeps_rows_and_nulls(spark, odd_dir):
    assert_matches_sql(movies.csv_round_trip(spark, odd_dir), odd_dir, movies.CSV_ROUND_TRIP_SQL)


def test_malformed_csv_line_fails(spark, scratch):
    good = os.path.join(scratch, "bad")
    os.makedirs(good)
    with open(os.path.join(good, "part.csv"), "w") as fh:
        fh.write("1,2,3,4\n1,x,3,4\n")
    with pytest.raises(Exception):
        read_delimited(spark, good, SCHEMAS["ratings"]).collect()


def test_time_violations_against_brute_force(spark):
    times = [10, 20, 15, 30, 29, 40, 5, 41]
    rows = [(i, i, 1, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating long, rated_at long").coalesce(1)
    got = sorted(r.user_id for r in movies.time_violations(df).collect())
    want = [i for i, t in enumerate(times) if i > 0 and t < max(times[:i])]
    assert got == want


def test_files_follow_each_other_by_name(spark, scratch):
    """The second file is larger, so Spark reads it first."""
    schema = "user_id long, item_id long, rating long, rated_at long"
    for name, times in (("a", range(10)), ("b", range(10, 5000))):
        rows = spark.createDataFrame([(t, 1, 3, t) for t in times], schema).coalesce(1)
        rows.write.parquet(f"{scratch}/ratings.parquet/part={name}")
    assert movies.ascending_event_time(spark, scratch).count() == 0
    late = spark.createDataFrame([(7, 1, 3, 20)], schema)
    late.write.parquet(f"{scratch}/ratings.parquet/part=c")
    assert [r.user_id for r in movies.ascending_event_time(spark, scratch).collect()] == [7]
