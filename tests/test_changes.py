import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.plans import changes
from tests.oracle import assert_matches_sql

CASES = ["change_normalize", "json_ingest_lenient", "insert_if_absent", "latest_merge", "union_all", "stream_union"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(changes, name)(spark, odd_dir), odd_dir, getattr(changes, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, name):
    assert_matches_sql(getattr(changes, name)(spark, sf_dir), sf_dir, getattr(changes, f"{name.upper()}_SQL"))


def _messages(spark, payloads):
    base = dt.datetime(2024, 4, 1)
    rows = [(0, i, None, base + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset long, msg_key string, ingest_ts timestamp, payload string")


def test_envelope_fields(spark):
    # Payloads made up for the test, including malformed ones.
    msgs = _messages(spark, ['{"aid":"a","energy":1.50,"age":null}', "[1,2]", "oops", None, '{"aid":'])
    rows = changes.envelope(msgs, as_written=True).orderBy("msg_offset").collect()
    assert rows[0].fields == {"aid": "a", "energy": "1.50", "age": None}
    assert [r.fields for r in rows[1:]] == [None, None, None, None]
    assert {r.event_type for r in rows} == {"INSERT"} and {r.table_name for r in rows} == {"pojo"}


def test_upsert_keeps_fields_absent_from_later_messages(spark):
    # Made-up change messages for one key: the second omits aname and sets energy to JSON null.
    msgs = _messages(spark, [
        '{"aid":"a","astyle":"S","astatus":"02","createTime":"2024-04-01 08:00:00.000","aname":"x","energy":"1.5E+1","age":"30.9"}',
        '{"aid":"a","astyle":"S","astatus":"02","createTime":"2024-04-01 08:00:00.000","energy":null,"logTime":"1.7E+12"}',
        '{"aid":"","astyle":"S"}',
        '{"aid":"b","logTime":"soon"}',
    ])
    out = changes.current_values(changes.change_versions(changes.normalize(changes.envelope(msgs)))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.aname, r.energy, r.age, r.log_time) == ("x", None, 30, 1_700_000_000_000)
    assert r.ts_create_time == dt.datetime(2024, 4, 1, 0, 0)


def test_latest_merge_fills_from_older_rows(spark):
    rows = [("a", "S1", None, "2024-04-01 08:00:00.000", dt.datetime(2024, 4, 1, 0, 0, 5)),
            ("a", None, "n2", "2024-04-01 09:00:00.000", dt.datetime(2024, 4, 1, 0, 0, 1)),
            ("a", "S3", "n3", None, dt.datetime(2024, 4, 1, 0, 0, 9))]
    df = spark.createDataFrame(rows, "aid string, astyle string, aname string, update_time string, ingest_ts timestamp")
    for c, t in [("log_time", "long"), ("energy", "decimal(15,2)"), ("age", "int"), ("tt", "date"),
                 ("astatus", "string"), ("create_time", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    r = changes.latest_merge_of(df).first()
    assert (r.astyle, r.aname, r.update_time) == ("S1", "n2", "2024-04-01 09:00:00.000")
