import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.operators.matching import Group, Step, match_sequences


def _events(spark, names, key="k"):
    base = dt.datetime(2024, 4, 1)
    rows = [(key, i + 1, n, base + dt.timedelta(seconds=i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "key string, id long, name string, ts timestamp")


def kind(letter):
    return F.substring("name", 1, 1) == letter


def run(spark, names, pattern, **kw):
    out = match_sequences(_events(spark, names), ["key"], ["id"], "id", pattern, time_col="ts", **kw).collect()
    lookup = {i + 1: n for i, n in enumerate(names)}
    return sorted(" ".join(lookup[i] for i in r.ids) for r in out if r.status == "matched")


def test_contiguity_of_steps(spark):
    names = ["a", "c", "b1", "b2"]
    assert run(spark, names, [Step("a", kind("a")), Step("b", kind("b"), contiguity="strict")]) == []
    assert run(spark, names, [Step("a", kind("a")), Step("b", kind("b"), contiguity="relaxed")]) == ["a b1"]
    assert run(spark, names, [Step("a", kind("a")), Step("b", kind("b"), contiguity="any")]) == ["a b1", "a b2"]


def test_loop_contiguity(spark):
    names = ["c", "d", "a1", "a2", "a3", "d", "a4", "b"]

    def pat(loop):
        return [Step("c", kind("c")), Step("a", kind("a"), 1, None, loop=loop), Step("b", kind("b"))]

    consecutive = run(spark, names, pat("strict"))
    assert consecutive == ["c a1 a2 a3 b", "c a1 a2 b", "c a1 b"]
    relaxed = run(spark, names, pat("relaxed"))
    assert relaxed == sorted(consecutive + ["c a1 a2 a3 a4 b"])
    assert len(run(spark, names, pat("any"))) == 8


@pytest.mark.parametrize("skip,expected", [
    ("no_skip", ["b1 b2 b3 c", "b2 b3 c", "b3 c"]),
    ("skip_to_next", ["b1 b2 b3 c", "b2 b3 c", "b3 c"]),
    ("skip_to_first:b", ["b1 b2 b3 c", "b2 b3 c", "b3 c"]),
    ("skip_past_last_event", ["b1 b2 b3 c"]),
    ("skip_to_last:b", ["b1 b2 b3 c", "b3 c"]),
])
def test_skip_rules(spark, skip, expected):
    pattern = [Step("b", kind("b"), 1, None, loop="strict"), Step("c", kind("c"), contiguity="strict")]
    assert run(spark, ["b1", "b2", "b3", "c"], pattern, skip=skip) == expected


def test_greedy_loop_with_skip(spark):
    names = ["a", "b", "c1", "c2", "c3", "d"]
    pattern = [
        Step("x", kind("a") | kind("b") | kind("c")),
        Step("y", kind("b") | kind("c"), contiguity="strict"),
        Step("c", kind("c"), 1, None, loop="strict", greedy=True, contiguity="strict"),
        Step("d", kind("d"), contiguity="strict"),
    ]
    assert run(spark, names, pattern) == ["a b c1 c2 c3 d", "b c1 c2 c3 d", "c1 c2 c3 d"]
    assert run(spark, names, pattern, skip="skip_to_first:c") == ["a b c1 c2 c3 d", "c1 c2 c3 d"]


def test_loop_at_the_end(spark):
    pattern = [Step("a", kind("a")), Step("b", kind("b"), 1, None)]
    assert run(spark, ["a", "b1", "b2", "b3"], pattern) == ["a b1", "a b1 b2", "a b1 b2 b3"]
    assert run(spark, ["a", "b1", "b2", "b3"], pattern, skip="skip_to_next") == ["a b1"]


def test_optional_and_groups(spark):
    names = ["a", "b", "a", "b", "c"]
    pattern = [Group([Step("a", kind("a")), Step("b", kind("b"), contiguity="strict")], 2, 2, contiguity="strict"),
               Step("c", kind("c"), contiguity="strict")]
    assert run(spark, names, pattern) == ["a b a b c"]
    optional = [Step("a", kind("a")), Step("b", kind("b"), min_times=0, contiguity="strict"),
                Step("c", kind("c"), contiguity="strict")]
    assert run(spark, ["a", "c", "a", "b", "c"], optional) == ["a b c", "a c"]


def test_within_reports_timeouts(spark):
    pattern = [Step("a", kind("a")), Step("b", kind("b"))]
    out = match_sequences(_events(spark, ["a", "x", "x", "b", "a"]), ["key"], ["id"], "id", pattern,
                          time_col="ts", within_us=2_000_000, report_timeouts=True).collect()
    assert sorted(r.status for r in out) == ["timed_out", "timed_out"]
    out = match_sequences(_events(spark, ["a", "x", "b"]), ["key"], ["id"], "id", pattern,
                          time_col="ts", within_us=3_000_000, report_timeouts=True).collect()
    assert [r.status for r in out] == ["matched"]


def test_unbounded_group_may_be_absent(spark):
    loop = Group([Step("b", kind("b"), contiguity="strict"), Step("c", kind("c"), contiguity="strict")], 0, None, contiguity="strict")
    pattern = [Step("a", kind("a")), loop, Step("d", kind("d"), contiguity="strict")]
    for names in (["a", "d"], ["a", "b", "c", "d"], ["a", "b", "c", "b", "c", "d"]):
        assert run(spark, names, pattern) == [" ".join(names)]
    assert run(spark, ["a", "b", "d"], pattern) == []


def test_skip_to_last_event_of_a_step(spark):
    pattern = [Step("f", kind("f"), 1, None, loop="strict"), Step("s", kind("s"), contiguity="strict")]
    assert run(spark, ["f1", "f2", "f3", "s"], pattern, skip="skip_to_last:f!") == ["f1 f2 f3 s", "f3 s"]


def test_skip_to_an_empty_step_can_fail(spark):
    pattern = [Step("a", kind("a")), Step("b", kind("b"), min_times=0, contiguity="strict"), Step("c", kind("c"), contiguity="strict")]
    assert run(spark, ["a", "c"], pattern, skip="skip_to_last:b") == ["a c"]
    with pytest.raises(Exception, match="which is empty in a match"):
        run(spark, ["a", "c"], pattern, skip="skip_to_last:b!")
