"""Continuous jobs that stop, finish and go on with later data give the results of one batch run."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.windows import hopping_aggregate
from rillet.plans import changes, lifecycle, logins, movies, people, racks, rooms, style_metrics, styles, words
from rillet.sources.tables import SCHEMAS
from rillet.streaming import activity, running, topics, trending, upserts
from rillet.streaming import lifecycle as lifecycle_stream
from rillet.streaming import logins as logins_stream
from rillet.streaming import people as people_stream
from rillet.streaming import racks as racks_stream
from rillet.streaming import words as words_stream
from rillet.streaming.runner import read_output, run_job


def run_stream_union(spark, source, folder, finish):
    ends = {"activity": activity.ACTIVITY_END, "activity_messages": activity.MESSAGE_END}
    run_job(spark, folder, ends, lambda control: activity.stream_union_stream(
        *(activity.input_stream(spark, f"{source}/{t}", t, control) for t in ends)), finish=finish)


def run_minmax(spark, source, folder, finish):
    run_job(spark, folder, {"activity": activity.ACTIVITY_END},
            lambda control: activity.style_minmax_stream(activity.input_stream(spark, source, "activity", control)), finish=finish)


JOBS = {
    "trending": (["ratings"], trending.run_trending, movies.trending_top_n, ""),
    "word counts": (["text_lines"], words_stream.run_word_counts, words.sliding_word_count, ""),
    "style statistics": (["activity"], activity.run_style_stats, styles.style_window_stats_export, ""),
    "style extremes": (["activity"], run_minmax, styles.sql_tumble_minmax, ""),
    "union": (["activity", "activity_messages"], run_stream_union, changes.stream_union, ""),
    "lifecycles": (["activity"], lifecycle_stream.run_lifecycle, lifecycle.lifecycle_timeouts, ""),
    "alerts": (["rack_events"], racks_stream.run_monitor, racks.escalation_alerts, "alerts"),
    "moving average": (["room_readings"], running.run_moving_average, rooms.moving_average, ""),
    "daily totals": (["activity"], running.run_daily_totals, style_metrics.daily_style_running_totals, ""),
    "answered failures": (["logins"], logins_stream.run_answered_failures, logins.seq_within, ""),
    "window join": (["grades", "salaries"], people_stream.run_window_join, people.window_join, ""),
}
ORDER = {"ratings": "rated_at", "text_lines": "line_id", "activity": "ingest_ts", "activity_messages": "ingest_ts", "rack_events": "event_id",
         "room_readings": "reading_id", "logins": "login_id", "grades": "ts", "salaries": "ts"}


def deliver(spark, base, table, folder, part, parts):
    """Let one of several parts of a table arrive as a new file, in arrival order."""
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    part_of = F.floor((F.percent_rank().over(Window.orderBy(ORDER[table]))) * parts * 0.999999)
    rows.withColumn("part", part_of).where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)


#: Jobs of different make that are also finished before the later data arrives.
FINISHED_TWICE = ("trending", "word counts", "lifecycles", "window join")


@pytest.mark.parametrize("name", JOBS)
def test_data_after_a_stop_or_a_finished_run_counts(spark, data_root, scratch, name):
    base = os.path.join(data_root, "sf0.001")
    tables, run, batch, part = JOBS[name]
    source = f"{scratch}/source"
    for step in range(2):
        for table in tables:
            deliver(spark, base, table, f"{source}/{table}" if len(tables) > 1 else source, step, 2)
        run(spark, source, f"{scratch}/job", finish=step == 1 or name in FINISHED_TWICE)
    want = batch(spark, base)
    if name == "word counts":
        # Running once more without new data changes nothing.
        run(spark, source, f"{scratch}/job")
    got = read_output(spark, f"{scratch}/job", want.columns, part)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_replay_keeps_partitions_that_lag_and_drops_late_copies(spark, scratch):
    # Made-up records: partition 1 comes two days behind partition 0, and copies of both come last.
    day = dt.datetime(2024, 4, 1)

    def records(part, offsets, days):
        return [(part, o, None, day + dt.timedelta(days=days, seconds=o), f"{part}/{o}") for o in offsets]

    steps = [records(0, range(0, 70_000, 7), 3), records(1, range(50), 1) + records(0, [7, 8], 3), records(1, range(40, 60), 1) + records(0, [0, 8, 69_993], 3)]
    for rows in steps:
        spark.createDataFrame(rows, SCHEMAS["activity_messages"]).write.mode("append").parquet(f"{scratch}/source")
        activity.run_replay(spark, f"{scratch}/source", f"{scratch}/job", start_offset=7)
    got = read_output(spark, f"{scratch}/job", ["kafka_partition", "msg_offset"]).collect()
    want = {(r[0], r[1]) for rows in steps for r in rows if r[1] >= 7}
    assert sorted(map(tuple, got)) == sorted(want)
    assert topics.BLOCK < 70_000


def test_upserts_equal_one_merge_however_the_messages_are_cut(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    # The later half arrives first.
    for step in (1, 0):
        deliver(spark, base, "activity_messages", f"{scratch}/source", step, 2)
        upserts.run_upserts(spark, f"{scratch}/source", f"{scratch}/job", max_files=1)
    messages = spark.read.parquet(f"{base}/activity_messages.parquet")
    # The same accounts report again in new records.
    again = messages.withColumn("msg_offset", F.col("msg_offset") + 1_000_000)
    again.write.mode("append").parquet(f"{scratch}/source")
    messages = messages.union(again)
    upserts.run_upserts(spark, f"{scratch}/source", f"{scratch}/job")
    upserts.run_upserts(spark, f"{scratch}/source", f"{scratch}/job")
    whole = changes.current_values(changes.change_versions(changes.normalize(changes.envelope(messages))))
    clock = ["sys_create_time", "sys_update_time"]
    got = changes.current_values(upserts.account_table(spark, f"{scratch}/job").read())
    assert sorted(map(str, got.drop(*clock).collect())) == sorted(map(str, whole.drop(*clock).collect()))
    assert got.where("sys_create_time < sys_update_time").count() == got.count() > 0
    quarantined = spark.read.parquet(f"{scratch}/job/quarantine")
    assert quarantined.count() == changes.rejected(changes.envelope(messages)).count() > 0


def test_lifecycle_stream_keeps_starts_that_differ_in_any_column(spark, scratch):
    # Made-up events: three starts at one time, of which two are equal.
    empty = {f.name: None for f in SCHEMAS["activity"].fields}
    rows = [empty | {"aid": "a", "astatus": "02", "log_time": 1_000, "energy": Decimal(e), "ingest_ts": dt.datetime(2024, 4, 1)} for e in (1, 1, 2)]
    spark.createDataFrame(rows, SCHEMAS["activity"]).write.parquet(f"{scratch}/activity.parquet")
    assert [r.status for r in lifecycle_stream.lifecycle_timeouts_stream(spark, scratch).collect()] == ["timed_out", "timed_out"]


def test_trending_state_grows_with_panes_not_with_windows(spark, scratch):
    # Made-up ratings: one movie, one rating every five minutes for six hours.
    rows = [(1, 7, 4, 1_711_929_600 + 300 * i) for i in range(72)]
    spark.createDataFrame(rows, SCHEMAS["ratings"]).write.parquet(f"{scratch}/source")
    trending.run_trending(spark, f"{scratch}/source", f"{scratch}/job", finish=False)
    checkpoint = f"{scratch}/job/checkpoint"
    operators = [r.operatorId for r in spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().collect()]
    held = sum(spark.read.format("statestore").option("operatorId", n).load(checkpoint).count() for n in operators)
    # The panes of the last four hours may still change.
    assert 0 < held <= 4 * 12 + 1


def test_lifecycle_state_is_kept_per_bucket_not_per_account(spark, scratch):
    # Made-up events: more accounts than buckets, each with one start that is still open.
    rows = spark.range(3 * lifecycle_stream.BUCKETS).select(F.format_string("a%d", "id").alias("aid"), F.lit("02").alias("astatus"),
                                                           F.lit(1_711_929_600_000).alias("log_time"), F.lit(dt.datetime(2024, 4, 1)).alias("ingest_ts"))
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["activity"].fields]
    rows.select(*columns).write.parquet(f"{scratch}/source")
    lifecycle_stream.run_lifecycle(spark, f"{scratch}/source", f"{scratch}/job", finish=True)
    held = spark.read.format("statestore").option("stateVarName", "events").load(f"{scratch}/job/checkpoint")
    assert 0 < held.select("key").distinct().count() <= lifecycle_stream.BUCKETS
    assert read_output(spark, f"{scratch}/job", ["aid", "status"]).where("status = 'timed_out'").distinct().count() == rows.count()


def test_few_scores_are_left_to_rank_and_the_best_stay(spark):
    rng = random.Random(5)
    # Popular movies, many with a point or two, a movie without an id, and a gap of a day.
    cells = {(slot, movie): points for slot in [*range(-40, 60), *range(350, 352)] for movie, points in [
        (None, rng.randint(0, 3)), (1, 90), (2, 90), (3, rng.randint(50, 90)), *((rng.randint(4, 60), rng.randint(1, 2)) for _ in range(12))] if points}
    panes = spark.createDataFrame([(slot * trending.SLIDE_US, movie, points) for (slot, movie), points in cells.items()],
                                  "pane_us long, item_id long, score long")
    scores = hopping_aggregate(panes, "pane_us", movies.WINDOW_SIZE, movies.WINDOW_SLIDE, ["item_id"], {"score": ("sum", "score")})
    likely = trending.likely_scores(scores, panes)
    assert likely.count() < scores.count() / 2
    assert sorted(map(str, movies.trending(likely).collect())) == sorted(map(str, movies.trending(scores).collect()))
