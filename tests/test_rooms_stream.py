"""The idle-timer stream and the repair of published windows."""

import datetime as dt
from unittest.mock import MagicMock

import pandas as pd
import pytest

from rillet.plans import corrections
from rillet.sources.tables import SCHEMAS
from rillet.streaming.rooms import IdleCounts, last_counts, run_idle_counts
from tests.oracle import assert_matches_sql


def test_silent_rooms_are_closed_and_may_go_on(spark, scratch):
    # Made-up readings: (id, room, seconds after the start).
    start = dt.datetime(2024, 4, 1)
    steps = [[(1, "a", 5), (1, "a", 5), (2, "a", 50), (3, "b", 10)], [(4, "a", 55), (5, "a", 200), (6, "b", 30), (6, "b", 30)], [(7, "a", 20)]]
    counts = []
    for step in steps:
        rows = [(i, room, 20.0, start + dt.timedelta(seconds=s)) for i, room, s in step]
        order = [f.name for f in SCHEMAS["room_readings"].fields]
        made = spark.createDataFrame(rows, "reading_id long, room string, temperature double, reading_ts timestamp").select(*order)
        made.write.mode("append").parquet(f"{scratch}/source")
        run_idle_counts(spark, f"{scratch}/source", f"{scratch}/job", idle_ms=2_000)
        counts.append({(r.room, (r.window_start - start).seconds): r.cnt for r in last_counts(spark, f"{scratch}/job").collect()})
    assert counts[0] == {("a", 0): 2, ("b", 0): 1}
    assert counts[1] == {("a", 0): 3, ("a", 180): 1, ("b", 0): 2}
    # A reading of a minute that closed long ago is dropped.
    assert counts[2] == counts[1]


def test_state_is_touched_once_per_room_not_per_minute():
    # Made-up readings: one in each of 500 minutes.
    handle = MagicMock()
    for state in (handle.getListState, handle.getMapState, handle.getValueState):
        state.return_value.exists.return_value = state.return_value.containsKey.return_value = False
    clock = MagicMock()
    clock.getCurrentProcessingTimeInMs.return_value = 0
    counts = IdleCounts(1_000)
    counts.init(handle)
    minutes = [m * 60_000_000 for m in range(500)]
    rows = pd.DataFrame({"room": "a", "reading_id": range(500), "t": minutes, "start": minutes})
    emitted = pd.concat(counts.handleInputRows(("a",), iter([rows]), clock))
    # The last two minutes are not ten seconds past their end.
    assert len(emitted) == 498 and set(emitted["cnt"]) == {1}
    assert len(handle.mock_calls) < 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(corrections.window_corrections(spark, base), base, corrections.WINDOW_CORRECTIONS_SQL)
