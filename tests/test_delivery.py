from pyspark.sql import functions as F

from rillet.operators.lookup import async_lookup
from rillet.plans import delivery


def test_side_file_enrich_matches_broadcast_lookup(spark, sf_dir):
    from rillet.plans import styles

    a = delivery.side_file_enrich(spark, sf_dir).select("aid", "log_time", "astyle", "label")
    b = styles.broadcast_lookup(spark, sf_dir).select("aid", "log_time", "astyle", "label")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_callback_sink_writes_every_row(spark, sf_dir):
    got = delivery.callback_sink(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/activity.parquet").select("aid", "log_time", "astatus")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_publish_replay_leaves_no_duplicates(spark, sf_dir):
    topic = delivery.exactly_once_publish(spark, sf_dir)
    assert topic.count() == topic.select("msg_key").distinct().count()


def test_external_lookup_against_join(spark, sf_dir):
    got = delivery.external_lookup(spark, sf_dir)
    ordered = delivery.external_lookup_ordered(spark, sf_dir)
    n = spark.read.parquet(f"{sf_dir}/payment_messages.parquet").count()
    assert got.count() == n and ordered.count() == n
    assert got.where("status = 'ok'").count() == got.where("order_no IS NOT NULL").count()
    assert set(r.status for r in got.select("status").distinct().collect()) <= {"ok", "missing"}
    assert got.exceptAll(ordered).count() == 0
    first = got.where("status = 'ok'").select(F.get_json_object("value", "$.payments").cast("int").alias("p"))
    assert first.where("p < 1").count() == 0


def test_delivery_jobs_match_sql(spark, sf_dir, odd_dir):
    from rillet.plans import rooms, words
    from tests.oracle import assert_matches_sql

    cases = [
        (words.map_partition, words.MAP_PARTITION_SQL), (delivery.side_file_enrich, delivery.SIDE_FILE_ENRICH_SQL),
        (delivery.callback_sink, delivery.CALLBACK_SINK_SQL),
        (delivery.exactly_once_publish, delivery.EXACTLY_ONCE_PUBLISH_SQL),
        (rooms.custom_partition, rooms.CUSTOM_PARTITION_SQL), (rooms.replicate_to_shards, rooms.REPLICATE_TO_SHARDS_SQL),
    ]
    for base in (sf_dir, odd_dir):
        for job, sql in cases:
            assert_matches_sql(job(spark, base), base, sql)


def test_external_lookup_against_python_summaries(spark, sf_dir):
    import json
    from decimal import Decimal

    import pyarrow.parquet as pq

    seen, orders = set(), {}
    for m in pq.read_table(f"{sf_dir}/payment_messages.parquet").to_pylist():
        if (m["kafka_partition"], m["msg_offset"]) in seen:
            continue
        seen.add((m["kafka_partition"], m["msg_offset"]))
        p = json.loads(m["payload"], parse_float=str, parse_int=str)
        if p.get("orderNo") is None:
            continue
        n, total = orders.get(p["orderNo"], (0, Decimal(0)))
        orders[p["orderNo"]] = (n + 1, total + Decimal(str(p["totalAmount"])))
    for r in delivery.external_lookup(spark, sf_dir).collect():
        if r.order_no is None:
            assert r.status == "missing" and r.value is None
            continue
        n, total = orders[r.order_no]
        v = json.loads(r.value, parse_float=Decimal)
        assert r.status == "ok" and v["payments"] == n and Decimal(str(v["total"])) == total


class Prices:
    """A live store made up for the test: one key is unknown, one fails."""

    def get(self, key):
        if key == "broken":
            raise OSError(key)
        return {"a": "1", "b": "2"}.get(key)

    def close(self):
        pass


def test_live_lookup_reports_missing_and_failing_keys(spark):
    keys = spark.createDataFrame([(k,) for k in ("a", "unknown", "broken", "b", None)], "k string").coalesce(1)
    got = async_lookup(keys, "k", Prices, ordered=True).collect()
    assert [(r.k, r.status, r.value) for r in got] == [
        ("a", "ok", "1"), ("unknown", "missing", None), ("broken", "error", None), ("b", "ok", "2"), (None, "missing", None)]
    store = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, value string")
    joined = delivery.lookup_values(keys, "k", store)
    assert {(r.k, r.value) for r in joined.collect()} == {(r.k, r.value) for r in got}
