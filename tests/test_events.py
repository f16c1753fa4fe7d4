import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.plans import lifecycle, people, racks, rooms
from tests.oracle import assert_matches_sql

CASES = [
    (rooms, "moving_average"), (rooms, "deviation_alerts"), (rooms, "sql_tumble_avg"), (rooms, "room_hour_grid"),
    (rooms, "late_rows"), (rooms, "allowed_lateness"), (rooms, "idle_flush"),
    (racks, "window_summary"), (racks, "consecutive_warnings"), (racks, "escalation_alerts"),
    (racks, "seq_event_order"),
    (lifecycle, "lifecycle_timeouts"), (lifecycle, "lifecycle_timeouts_strict"), (lifecycle, "lifecycle_outcome_rates"),
    (people, "window_join"), (people, "co_map"),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("mod,name", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, mod, name):
    assert_matches_sql(getattr(mod, name)(spark, odd_dir), odd_dir, getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("mod,name", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, mod, name):
    assert_matches_sql(getattr(mod, name)(spark, sf_dir), sf_dir, getattr(mod, f"{name.upper()}_SQL"))


def test_moving_average_recorded(spark):
    rows = [(1, "S001", 2.0, dt.datetime(2024, 4, 1, 0, 0, 1)), (2, "S001", 5.0, dt.datetime(2024, 4, 1, 0, 0, 2)),
            (3, "S001", 9.0, dt.datetime(2024, 4, 1, 0, 0, 3))]
    df = spark.createDataFrame(rows, "reading_id long, room string, temperature double, reading_ts timestamp")
    got = [r.moving_avg for r in rooms.moving_average_of(df).orderBy("reading_id").collect()]
    assert got == [2.0, 3.5, 7.0]


def test_warnings_and_escalation_example(spark):
    base = dt.datetime(2024, 4, 1)
    rows = [(1, 7, "temperature", 101.0, None, 0), (2, 7, "temperature", 103.0, None, 1),
            (3, 7, "temperature", 109.0, None, 2), (4, 7, "power", None, 230.0, 3),
            (5, 7, "temperature", 120.0, None, 4), (6, 7, "temperature", 130.0, None, 20)]
    df = spark.createDataFrame(
        [(i, r, k, t, v, base + dt.timedelta(seconds=s)) for i, r, k, t, v, s in rows],
        "event_id long, rack_id int, kind string, temperature double, voltage double, event_ts timestamp",
    )
    warnings = racks.temperature_warnings(df)
    assert sorted(r.avg_temperature for r in warnings.collect()) == [102.0, 106.0]
    assert racks.escalations(warnings).count() == 1


def test_lifecycle_recorded(spark):
    rows = [("ID000-0", "02", 0), ("ID000-0", "00", 21017), ("ID000-1", "02", 0), ("ID000-2", "03", 0),
            ("ID000-2", "00", 11755), ("ID000-3", "02", 0), ("ID000-3", "03", 11846), ("ID000-3", "01", 25891),
            ("ID000-4", "02", 0), ("ID000-4", "03", 14248)]
    df = spark.createDataFrame(
        [(a, "SX", s, 1_700_000_000_000 + t) for a, s, t in rows], "aid string, astyle string, astatus string, log_time long"
    ).withColumn("ingest_ts", F.timestamp_millis("log_time"))
    got = {(r.aid, r.status) for r in lifecycle.attempts(df).collect()}
    assert got == {("ID000-0", "completed"), ("ID000-1", "timed_out"), ("ID000-3", "completed"), ("ID000-4", "timed_out")}
    strict_rows = [("ID000-9", "02", 0), ("ID000-4", "02", 0), ("ID000-4", "03", 37301), ("ID000-4", "00", 46201)]
    sdf = spark.createDataFrame(
        [(a, s, 1_700_000_000_000 + t) for a, s, t in strict_rows], "aid string, astatus string, log_time long"
    ).withColumn("ingest_ts", F.timestamp_millis("log_time"))
    assert {(r.aid, r.status) for r in lifecycle.strict_attempts(sdf).collect()} == {
        ("ID000-9", "timed_out"), ("ID000-4", "broken")}


def test_window_join_boundary(spark):
    base = dt.datetime(2024, 4, 1)
    g = spark.createDataFrame([("a", 1, base + dt.timedelta(seconds=0.1)), ("a", 2, base + dt.timedelta(seconds=1.9))],
                              "name string, grade int, ts timestamp")
    s = spark.createDataFrame([("a", 10, base + dt.timedelta(seconds=1.0)), ("a", 20, base + dt.timedelta(seconds=2.0))],
                              "name string, salary int, ts timestamp")
    got = people.window_join_of(g, s).collect()
    assert len(got) == 2 and {r.salary for r in got} == {10}


def test_layout_laws(spark, sf_dir):
    c = rooms.custom_partition(spark, sf_dir)
    per_part = c.withColumn("pid", F.spark_partition_id()).groupBy("pid").agg(F.collect_set("part").alias("p")).collect()
    assert all(len(r.p) == 1 and r.p[0] == r.pid for r in per_part)
    assert (c.where(F.pmod("reading_id", F.lit(2)) != F.col("part")).count()) == 0
    rep = rooms.replicate_to_shards(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/room_readings.parquet")
    assert rep.count() == 4 * src.count()
    assert abs(rep.agg(F.sum("temperature")).first()[0] - 4 * src.agg(F.sum("temperature")).first()[0]) < 1e-3
