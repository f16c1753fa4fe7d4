"""Account lifecycles as a continuous stateful query (``transformWithStateInPandas``).

Accounts are spread over buckets.  Per bucket the processor keeps one list in
the state store: packed frames of the events not yet covered by the watermark
and of the starts still waiting for an end.  Whenever the watermark passes
buffered events, they are put in event-time order per account (``log_time``,
then arrival, then status), exact duplicates once: the first success or failure
(00 / 01) after a start (status 02) completes it when it came less than a minute
later, and otherwise the start timed out.  An event-time timer at ``start + 1
minute`` reports starts that never saw an end.  State is read and written once
per bucket and batch, however many accounts have events.  It lives in the
checkpoint, so a restart resumes with its open attempts.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from rillet.plans.lifecycle import ENDS, LIFECYCLE_TIMEOUTS_SQL, START
from rillet.streaming.runner import END_OF_INPUT_SECONDS, ROCKSDB, before_end, input_stream, run_job, run_whole

WITHIN_MS = 60_000
DISORDER = "4 hours"
#: Fixed for the life of a checkpoint.
BUCKETS = 1024
#: Rows without an ingest time come first.
NO_INGEST = -(1 << 62)
OUTPUT = StructType([
    StructField("aid", StringType()), StructField("start_time", LongType()), StructField("status", StringType()),
    StructField("end_time", LongType()), StructField("end_status", StringType()),
])
EVENT = ["aid", "log_time", "ingest_us", "astatus", "row_hash"]


def _packed(events: pd.DataFrame) -> tuple[bytes]:
    sink = io.BytesIO()
    feather.write_feather(events.reset_index(drop=True), sink, compression="lz4")
    return (sink.getvalue(),)


def settle(events: pd.DataFrame, watermark: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Attempts decided by the events up to ``watermark``, and the events that later ones still need."""
    ready = events[events["log_time"] <= watermark].drop_duplicates()
    account = pd.factorize(ready["aid"])[0]
    order = np.lexsort((pd.factorize(ready["astatus"], sort=True)[0], ready["ingest_us"], ready["log_time"], account))
    ready, account = ready.iloc[order], account[order]
    # The place of the next end at or after each row; one past the last row stands for none.
    n = len(ready)
    place = np.where(ready["astatus"].isin(ENDS), np.arange(n), n)
    following = np.minimum.accumulate(place[::-1])[::-1]
    starts = np.flatnonzero(ready["astatus"] == START)
    end = following[starts]
    ended = end < n
    ended[ended] = account[end[ended]] == account[starts[ended]]
    begun = ready["log_time"].to_numpy()[starts]
    end = np.where(ended, end, starts)
    end_time = ready["log_time"].to_numpy()[end]
    completed = ended & (end_time - begun < WITHIN_MS)
    decided = ended | (begun + WITHIN_MS <= watermark)
    attempts = pd.DataFrame({
        "aid": ready["aid"].to_numpy()[starts], "start_time": begun, "status": np.where(completed, "completed", "timed_out"),
        "end_time": pd.arrays.IntegerArray(end_time, ~completed), "end_status": np.where(completed, ready["astatus"].to_numpy()[end], None),
    })
    return attempts[decided], pd.concat([ready.iloc[starts[~decided]], events[events["log_time"] > watermark]])


class LifecycleProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", StructType([StructField("packed", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Only buffer here: a timer at the earliest new event replays the
        # buffer once the watermark passes it, so state is read once.
        new = [batch[EVENT] for batch in rows if len(batch)]
        if new:
            self.events.appendList([_packed(batch) for batch in new])
            earliest, timers = min(int(batch["log_time"].min()) for batch in new), list(self.handle.listTimers())
            if all(earliest < timer for timer in timers):
                for timer in timers:
                    self.handle.deleteTimer(timer)
                self.handle.registerTimer(earliest)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        events = pd.concat([feather.read_feather(io.BytesIO(packed)) for (packed,) in self.events.get()], ignore_index=True)
        attempts, needed = settle(events, watermark)
        self.events.clear()
        if len(needed):
            self.events.put([_packed(needed)])
            times = needed["log_time"]
            self.handle.registerTimer(int(times.where(times > watermark, times + WITHIN_MS).min()))
        if len(attempts):
            yield attempts

    def close(self) -> None:
        pass


def lifecycle_stream(activity: DataFrame) -> DataFrame:
    """Attempts of a watermarked activity stream, each reported once when settled."""
    timed = activity.withColumn("event_ts", F.timestamp_millis("log_time")).withWatermark("event_ts", DISORDER)
    # Hashing skips nulls, so where they stand is hashed too.
    row_hash = F.xxhash64(*activity.columns, *(F.col(c).isNull() for c in activity.columns))
    rows = timed.where(before_end("event_ts")).select(
        F.pmod(F.xxhash64("aid"), F.lit(BUCKETS)).alias("bucket"), "aid", "event_ts", "log_time",
        F.coalesce(F.unix_micros("ingest_ts"), F.lit(NO_INGEST)).alias("ingest_us"), F.coalesce("astatus", F.lit("")).alias("astatus"), row_hash.alias("row_hash"),
    )
    return rows.groupBy("bucket").transformWithStateInPandas(
        LifecycleProcessor(), OUTPUT, "Append", "EventTime"
    )


def run_lifecycle(spark: SparkSession, source: str, folder: str, glob: str | None = None, finish: bool = True) -> None:
    """Settle the attempts that ``source`` covers; with ``finish`` also report those still open."""
    ends = {"activity": {"log_time": END_OF_INPUT_SECONDS * 1000, "aid": ""}}
    run_job(spark, folder, ends, lambda control: lifecycle_stream(input_stream(spark, source, "activity", control, glob)),
            finish=finish, state_store=ROCKSDB)


def lifecycle_timeouts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stateful lifecycle stream over the activity table to its end; return what it stored."""
    return run_whole(spark, "lifecycle-stream", lambda folder: run_lifecycle(spark, base_dir, folder, "activity.parquet"),
                     [x.name for x in OUTPUT.fields])


# Reference SQL (DuckDB): the settled stream equals the batch lifecycle job.
LIFECYCLE_TIMEOUTS_STREAM_SQL = LIFECYCLE_TIMEOUTS_SQL
