"""Physical plans: no Python in relational jobs, filters and column pruning at the scan."""

import pytest

from rillet.plans import lifecycle, logins, movies, racks, rooms, styles, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

RELATIONAL = [
    movies.trending_top_n, movies.sliding_score, styles.sql_hop_day, styles.broadcast_lookup, styles.right_join,
    logins.seq_any, logins.failure_repeats, logins.runs_until_stop, lifecycle.lifecycle_timeouts,
    racks.escalation_alerts, rooms.late_rows, rooms.deviation_alerts, words.running_word_count,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_jobs(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_pushes_filter_and_prunes_columns(spark, sf_dir):
    plan = movies.trending_top_n(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(rating,0)" in plan
    assert "ReadSchema: struct<item_id:bigint,rating:bigint,rated_at:bigint>" in plan
    assert "WindowGroupLimit" in plan


def test_small_dimension_is_broadcast(spark, sf_dir):
    plan = _plan(styles.broadcast_lookup(spark, sf_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _nodes(plan):
    """All physical plan nodes (the adaptive wrapper is looked through)."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.inputPlan()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def _reduced_below(node) -> bool:
    """True when an aggregate or a limit lies between ``node`` and every scan below it."""
    children = node.children()
    kids = [children.apply(i) for i in range(children.size())]
    if not kids:
        return False
    name = node.nodeName()
    if "Aggregate" in name or "Limit" in name or name == "TakeOrderedAndProject":
        return True
    return all(_reduced_below(k) for k in kids)


UNPARTITIONED_CHECK = RELATIONAL + [logins.first_n, logins.sorted_top_n, racks.seq_event_order, rooms.allowed_lateness]


@pytest.mark.parametrize("job", UNPARTITIONED_CHECK, ids=[j.__name__ for j in UNPARTITIONED_CHECK])
def test_no_unpartitioned_window_over_raw_rows(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan()
    for node in _nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert _reduced_below(node.child()), node.toString()
