"""Ordered per-key processing of a stream (``transformWithStateInPandas``).

Events of a key arrive out of order within and across micro-batches.  The
processor keeps them in a list state until the watermark passes them, then
replays the settled events in order (duplicates once) through a *fold*: a
plain function ``fold(key, memory, events, watermark_ms) -> (memory, rows)``
where ``memory`` is a small picklable value kept per key in the state store,
``events`` are tuples in order and ``rows`` are output tuples.  An event-time
timer at the earliest waiting event keeps the replay moving; a fold may ask
for a later wake-up by returning a memory with a ``wake_ms`` attribute.
State lives in the checkpoint, so a restart resumes mid-sequence.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructField, StructType

from pyspark import cloudpickle

Fold = Callable[[tuple, object, list[tuple], int], tuple[object, list[tuple]]]


class OrderedFoldProcessor(StatefulProcessor):
    def __init__(self, fold: Fold, event_schema: StructType, out_schema: StructType, time_field: str,
                 distinct: bool = True):
        self.fold = fold
        self.distinct = distinct
        self.event_schema = event_schema
        self.out_schema = out_schema
        self.time_index = [f.name for f in event_schema.fields].index(time_field)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.event_schema)
        self.memory = handle.getValueState("memory", StructType([StructField("pickled", StringType())]))

    def _settle(self, key, watermark: int) -> Iterator[pd.DataFrame]:
        ti = self.time_index
        events = list(self.buffer.get()) if self.buffer.exists() else []
        settled = [tuple(e) for e in events if e[ti] <= watermark]
        ready = sorted(set(settled) if self.distinct else settled)
        waiting = [tuple(e) for e in events if e[ti] > watermark]
        memory = cloudpickle.loads(base64.b64decode(self.memory.get()[0])) if self.memory.exists() else None
        memory, rows = self.fold(key, memory, ready, watermark)
        self.memory.update((base64.b64encode(cloudpickle.dumps(memory)).decode("ascii"),))
        self.buffer.clear()
        if waiting:
            self.buffer.put(waiting)
            self.handle.registerTimer(min(e[ti] for e in waiting))
        wake = getattr(memory, "wake_ms", None)
        if wake is not None and wake > watermark:
            self.handle.registerTimer(wake)
        if rows:
            yield pd.DataFrame.from_records(rows, columns=[f.name for f in self.out_schema.fields])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = [f.name for f in self.event_schema.fields]
        new = []
        for batch in rows:
            missing = [n for n in names if n not in batch.columns]
            if missing:
                raise KeyError(f"columns {list(batch.columns)} lack {missing}")
            new.extend(tuple(_plain(v) for v in r) for r in batch[names].itertuples(index=False, name=None))
        if new:
            # Only buffer here: a timer at the earliest new event replays the
            # buffer once the watermark passes it, so state is read once.
            self.buffer.appendList(new)
            self.handle.registerTimer(min(e[self.time_index] for e in new))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._settle(key, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _plain(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return v.item() if hasattr(v, "item") else v


def ordered_fold(
    stream: DataFrame, keys: Sequence[str], event_ts: str, event_cols: Sequence[str], event_schema: StructType,
    fold: Fold, out_schema: StructType, distinct: bool = True,
) -> DataFrame:
    """Apply ``fold`` to each key's events in order once the watermark has passed them.

    ``stream`` must be watermarked on ``event_ts``; ``event_cols`` (matching
    ``event_schema``, sorted by its fields in order) must start with the
    event time in epoch milliseconds.  Events are replayed in the order of
    their tuples; ``distinct`` folds identical events once.  Run the result
    with ``run_available(..., state_store=ROCKSDB)``.
    """
    rows = stream.select(*keys, event_ts, *event_cols)
    processor = OrderedFoldProcessor(fold, event_schema, out_schema, event_schema.fields[0].name, distinct)
    return rows.groupBy(*keys).transformWithStateInPandas(processor, out_schema, "Append", "EventTime")


def event_millis(ts: str):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(1000)).cast("long")
