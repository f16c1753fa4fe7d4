"""Readings per room and minute as a stream whose silent rooms are closed by an idle timer."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillet.functions.times import micros
from rillet.operators.windows import floor_to
from rillet.plans.rooms import MINUTE_US, WATERMARK_DELAY_US, idle_flush, unique_readings
from rillet.session import use_utc, work_folder
from rillet.sources.tables import SCHEMAS, read_table
from rillet.streaming.runner import ROCKSDB, file_stream, idempotent_append, start

IDLE_MS = 30_000


class IdleCounts(StatefulProcessor):
    """Counts a room's readings by minute and emits a minute when the room moves on or falls silent.

    A minute closes once the room's newest reading is ten seconds past its end;
    readings that come later are dropped.  After ``idle_ms`` without input the
    open minutes are emitted too, but kept: further readings still count and
    emit them again with a higher count.
    """

    def __init__(self, idle_ms: int):
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "start long, reading_id long")
        self.newest = handle.getValueState("newest", "t long")

    def _open(self) -> pd.DataFrame:
        return pd.DataFrame(list(self.open.get()) if self.open.exists() else [], columns=["start", "reading_id"], dtype="int64")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = self.newest.get()[0] if self.newest.exists() else None
        newest, found = before, [self._open()]
        for batch in rows:
            newest = int(max(batch["t"].max(), newest or 0))
            if before is not None:
                batch = batch[batch["start"] + MINUTE_US > before - WATERMARK_DELAY_US]
            found.append(batch[["start", "reading_id"]])
        # The room's state is read and written once, not once for every minute.
        readings = pd.concat(found).drop_duplicates()
        closed = readings["start"] + MINUTE_US <= newest - WATERMARK_DELAY_US
        self.open.clear()
        if not closed.all():
            self.open.put(list(readings[~closed].itertuples(index=False, name=None)))
        self.newest.update((newest,))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.idle_ms)
        yield from self._counts(key, readings[closed])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._counts(key, self._open())

    @staticmethod
    def _counts(key, readings: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(readings):
            counts = readings.groupby("start").size().reset_index(name="cnt")
            counts.insert(0, "room", key[0])
            yield counts

    def close(self) -> None:
        pass


def idle_counts(readings: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Every emission of every room and minute; of several the one with the highest count is the last."""
    timed = readings.select("room", "reading_id", micros("reading_ts").alias("t"))
    placed = timed.withColumn("start", floor_to(F.col("t"), MINUTE_US))
    return placed.groupBy("room").transformWithStateInPandas(IdleCounts(idle_ms), "room string, start long, cnt long", "Append", "ProcessingTime")


def run_idle_counts(spark: SparkSession, source: str, folder: str, glob: str | None = None, idle_ms: int = IDLE_MS) -> None:
    """Count the readings arriving in ``source`` until all rooms have been silent for ``idle_ms``."""
    stream = idle_counts(file_stream(spark, source, SCHEMAS["room_readings"], glob), idle_ms)
    query = start(stream, f"{folder}/checkpoint", idempotent_append(f"{folder}/final"), {"processingTime": "1 second"}, ROCKSDB)
    silent_since = None
    while query.isActive:
        for progress in query.recentProgress:
            begun = dt.datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
            if silent_since is None or progress.numInputRows:
                silent_since = max(begun, silent_since or begun)
            elif begun > silent_since + dt.timedelta(milliseconds=idle_ms + 1000):
                query.stop()
                return
        time.sleep(0.5)
    raise query.exception() or RuntimeError("the stream stopped by itself")


def last_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The last count that the stream emitted for every room and minute."""
    counts = spark.read.parquet(f"{folder}/final").groupBy("room", "start").agg(F.max("cnt").alias("cnt"))
    return counts.select("room", F.timestamp_micros("start").alias("window_start"), "cnt")


def idle_flush_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per room and minute as the stream last emitted them, beside the settled counts of a batch run."""
    use_utc(spark)
    folder = work_folder(spark, "idle-counts")
    run_idle_counts(spark, base_dir, folder, "room_readings.parquet")
    keys = ["room", "window_start"]
    readings = unique_readings(read_table(spark, base_dir, "room_readings"))
    windows = readings.select("room", F.timestamp_micros(floor_to(micros("reading_ts"), MINUTE_US)).alias("window_start")).distinct()
    settled = idle_flush(spark, base_dir).withColumnRenamed("cnt", "settled_cnt")
    both = windows.join(last_counts(spark, folder), keys, "left").join(settled, keys, "left")
    return both.select(*keys, F.coalesce("cnt", F.lit(0)).alias("cnt"), F.coalesce("settled_cnt", F.lit(0)).alias("settled_cnt"))
