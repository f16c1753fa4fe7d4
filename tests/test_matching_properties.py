import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.matching import Step, match_sequences
from rillet.plans import logins
from tests.test_logins import _recorded


def _fail():
    return F.col("login_type") == "fail"


def _success():
    return F.col("login_type") == "success"


def _match_pairs(df, pattern, **kw):
    out = match_sequences(df, ["user_id"], ["login_id"], "login_id", pattern, time_col="login_ts", **kw)
    return sorted((r.first_id, r.last_id) for r in out.where("status = 'matched'").collect())


def test_until_equals_runs_until_stop(spark, sf_dir):
    stop = F.coalesce(F.col("weight").isin(8, 9), F.lit(False))
    qual = ~stop & (_fail() | (F.coalesce(F.col("weight"), F.lit(-1)) >= 6))
    pattern = [Step("run", qual, 1, None, until=stop)]
    for lg in (_recorded(spark, 19), spark.read.parquet(f"{sf_dir}/logins.parquet")):
        want = sorted((r.first_login_id, r.last_login_id) for r in logins.runs_until_stop_of(lg).collect())
        assert _match_pairs(lg, pattern) == want


def test_not_between_equals_window_form(spark, sf_dir):
    lg = spark.read.parquet(f"{sf_dir}/logins.parquet")
    pattern = [Step("fail", _fail()), Step("no_fail", _fail(), negate="between"), Step("success", _success())]
    want = sorted((r.fail_login_id, r.success_login_id) for r in logins.seq_not_between_of(lg).collect())
    assert _match_pairs(lg, pattern) == want


def test_bounded_repeats_equal_window_forms(spark):
    lg = _recorded(spark, 19)
    got = logins.failure_repeats_of(lg)
    for name, lo, hi in [("fail_x4", 4, 4), ("fail_2_4", 2, 4), ("fail_1_plus", 1, None)]:
        want = sorted((r.first_login_id, r.last_login_id) for r in got.where(F.col("pattern") == name).collect())
        assert _match_pairs(lg, [Step("f", _fail(), lo, hi)]) == want, name


def _brute(types, contiguity):
    """Pairs (i, j) of a fail at i and a success at j under each contiguity."""
    out = []
    for i, t in enumerate(types):
        if t != "fail":
            continue
        later = [j for j in range(i + 1, len(types)) if types[j] == "success"]
        if contiguity == "strict":
            out += [(i, i + 1)] if i + 1 < len(types) and types[i + 1] == "success" else []
        elif contiguity == "relaxed":
            out += later[:1]  and [(i, later[0])]
        else:
            out += [(i, j) for j in later]
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["fail", "success", "other"]), min_size=1, max_size=12),
       st.sampled_from(["strict", "relaxed", "any"]))
def test_pairs_against_brute_force(spark, types, contiguity):
    base = dt.datetime(2024, 4, 1)
    rows = [(i, "u", t, base + dt.timedelta(seconds=i)) for i, t in enumerate(types)]
    df = spark.createDataFrame(rows, "login_id long, user_id string, login_type string, login_ts timestamp")
    pattern = [Step("f", _fail()), Step("s", _success(), contiguity=contiguity)]
    assert _match_pairs(df, pattern) == _brute(types, contiguity)
