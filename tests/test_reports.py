"""Reports, account histories and settlements against reference SQL and small cases."""

import datetime as dt
import os

import pytest

from rillet.plans import history
from rillet.sources.tables import SCHEMAS


def _activity(spark, rows):
    """Made-up events: account, style, status, event time in ms, arrival second."""
    full = [{f.name: None for f in SCHEMAS["activity"].fields} | {
        "aid": a, "astyle": s, "astatus": t, "log_time": ms, "ingest_ts": dt.datetime(2024, 4, 1, 0, 0, sec)} for a, s, t, ms, sec in rows]
    return spark.createDataFrame(full, SCHEMAS["activity"])


def test_late_event_splits_a_version_and_nulls_keep_values(spark):
    rows = [("a", "x", None, 10, 1), ("a", None, "02", 20, 2), ("a", "y", None, 1 << 30, 3), ("a", "y", "02", 15, 4), ("a", "y", "02", 15, 4)]
    found = history.account_versions(_activity(spark, rows)).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("a", 10, 15, "x", None), ("a", 15, None, "y", "02")]


def test_history_of_rows_without_account_or_time(spark):
    rows = [(None, "x", "01", 10, 1), (None, "x", "01", 10, 1), (None, None, None, 20, 2), (None, "x", "02", 1 << 30, 3),
            ("a", None, None, None, 1), ("a", None, None, 5, 1), ("a", "y", None, 6, 2), ("a", "z", None, 6, 2)]
    found = history.account_versions(_activity(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", 6, None, "z", None), ("a", None, 6, None, None), (None, 10, 1 << 30, "x", "01"), (None, 1 << 30, None, "x", "02")]


def test_history_needs_two_scans(spark):
    """The second scan reads the joined rows of the first one twice, for its rows and for its summaries."""
    plan = history.account_versions(_activity(spark, [("a", "x", None, 10, 1)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashJoin") + plan.count("SortMergeJoin") <= 3
