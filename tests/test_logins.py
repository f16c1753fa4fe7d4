import pytest
from pyspark.sql import functions as F

from rillet.plans import logins
from tests.oracle import assert_matches_sql

CASES = [
    "first_n", "first_n_per_group", "top_n_per_group", "sorted_top_n", "seq_strict", "seq_not_next",
    "seq_relaxed", "seq_not_between", "seq_within", "seq_skip", "seq_optional", "seq_any",
    "failure_repeats", "runs_until_stop", "failure_sequences", "list_push",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    sql = getattr(logins, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(logins, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, name):
    sql = getattr(logins, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(logins, name)(spark, sf_dir), sf_dir, sql)


# The 19 recorded login rows: (user, type, weight) in arrival order.
RECORDED = [
    ("1", "fail", 8), ("1", "fail", 9), ("1", "fail", 10), ("1", "fail", 10), ("2", "success", -1),
    ("3", "fail", 5), ("3", "fail", 6), ("4", "fail", 6), ("4", "fail", 7), ("4", "fail", 8),
    ("5", "success", 8), ("5", "success", 9), ("5", "success", 10), ("6", "fail", 6), ("6", "fail", 8),
    ("6", "fail", 8), ("7", "fail", 5), ("6", "fail", 10), ("6", "fail", 9),
]


def _recorded(spark, n):
    rows = [(i + 1, u, "10.0.0.1", t, w) for i, (u, t, w) in enumerate(RECORDED[:n])]
    df = spark.createDataFrame(rows, "login_id long, user_id string, ip string, login_type string, weight int")
    return df.withColumn("login_ts", F.timestamp_seconds(F.col("login_id")))


def test_failure_sequences_recorded(spark):
    got = logins.failure_sequences_of(_recorded(spark, 19)).collect()
    assert sorted((r.first_login_id, r.second_login_id, r.third_login_id) for r in got) == [
        (1, 2, 3), (14, 15, 16), (14, 15, 18), (15, 16, 18)]


def test_failure_repeats_recorded(spark):
    for n, expected in [(13, [1, 10, 19, 10, 4]), (19, [3, 19, 35, 20, 7])]:
        got = logins.failure_repeats_of(_recorded(spark, n)).groupBy("pattern").count().collect()
        counts = {r.pattern: r["count"] for r in got}
        names = [p[0] for p in logins.FAILURE_PATTERNS]
        assert [counts.get(p, 0) for p in names] == expected


def test_runs_until_stop_recorded(spark):
    assert logins.runs_until_stop_of(_recorded(spark, 13)).count() == 10
    assert logins.runs_until_stop_of(_recorded(spark, 19)).count() == 13


def test_partition_laws(spark, sf_dir):
    h = logins.hash_partition(spark, sf_dir)
    assert h.groupBy("user_id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    r = logins.range_partition(spark, sf_dir)
    bounds = r.groupBy("part").agg(F.min("login_ts").alias("lo"), F.max("login_ts").alias("hi")).orderBy("part").collect()
    assert all(a.hi < b.lo for a, b in zip(bounds, bounds[1:]))
    assert r.count() == h.count() == spark.read.parquet(f"{sf_dir}/logins.parquet").count()
