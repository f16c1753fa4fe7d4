from pyspark.sql import functions as F

from rillet.operators.matching import Step, adjacent_steps, compile_pattern, match_sequences
from rillet.plans import lifecycle, logins, patterns, racks
from tests.test_logins import _recorded


def _fail():
    return F.col("login_type") == "fail"


def _success():
    return F.col("login_type") == "success"


def _pairs(df, a="first_id", b="last_id"):
    return sorted((r[a], r[b]) for r in df.where("status = 'matched'").collect())


def test_running_condition_recorded(spark):
    assert [r.login_ids for r in patterns.running_condition_matches(_recorded(spark, 13)).collect()] == [[1, 2, 3, 4]]
    got = sorted(tuple(r.login_ids) for r in patterns.running_condition_matches(_recorded(spark, 19)).collect())
    assert got == [(1, 2, 3, 4), (14, 15, 16, 18), (15, 16, 18, 19)]


def test_running_condition_brute_force(spark, sf_dir):
    lg = spark.read.parquet(f"{sf_dir}/logins.parquet")
    got = sorted(tuple(r.login_ids) for r in patterns.running_condition_matches(lg).collect())
    rows = sorted((r.user_id, r.login_id, r.weight) for r in lg.where("login_type = 'fail' AND weight IS NOT NULL").collect())
    want = []
    by_user = {}
    for u, i, w in rows:
        by_user.setdefault(u, []).append((i, w))
    for evs in by_user.values():
        for s in range(len(evs)):
            acc = [evs[s]]
            for i, w in evs[s + 1:]:
                total = w + sum(x[1] for x in acc)
                q = abs(total) // len(acc)
                q = q if total >= 0 else -q
                if q > 5:
                    acc.append((i, w))
                if len(acc) == 4:
                    want.append(tuple(x[0] for x in acc))
                    break
    assert got == sorted(want)


def test_matcher_equals_window_forms(spark, sf_dir):
    lg = spark.read.parquet(f"{sf_dir}/logins.parquet")
    strict = patterns.login_matches(lg, [Step("f", _fail()), Step("s", _success(), contiguity="strict")])
    assert _pairs(strict) == sorted((r.fail_login_id, r.success_login_id) for r in logins.seq_strict_of(lg).collect())
    relaxed = patterns.login_matches(lg, [Step("f", _fail()), Step("s", _success())])
    assert _pairs(relaxed) == sorted((r.fail_login_id, r.success_login_id) for r in logins.seq_relaxed_of(lg).collect())
    anyp = patterns.login_matches(lg, [Step("f", _fail()), Step("s", _success(), contiguity="any")])
    assert _pairs(anyp) == sorted((r.fail_login_id, r.success_login_id) for r in logins.seq_any_of(lg).collect())
    runs = patterns.login_matches(
        lg, [Step("f", _fail(), 1, None, loop="strict"), Step("s", _success(), contiguity="strict")],
        skip="skip_past_last_event")
    assert _pairs(runs) == sorted((r.first_login_id, r.success_login_id) for r in logins.seq_skip_of(lg).collect())


def test_matcher_failure_sequences(spark, sf_dir):
    pattern = [Step("a", _fail()), Step("b", _fail(), contiguity="strict"),
               Step("c", F.col("weight") > 6, contiguity="any"),
               Step("d", F.col("weight") == 11, negate="next")]
    for lg in (_recorded(spark, 19), spark.read.parquet(f"{sf_dir}/logins.parquet")):
        got = sorted(tuple(r.ids) for r in patterns.login_matches(lg, pattern).where("status = 'matched'").collect())
        want = sorted((r.first_login_id, r.second_login_id, r.third_login_id) for r in logins.failure_sequences_of(lg).collect())
        assert got == want


def _attempts(spark, base):
    """Each user's attempts in order: id, whether failed, weight, time in microseconds."""
    users = {}
    for r in spark.read.parquet(f"{base}/logins.parquet").orderBy("login_id").collect():
        users.setdefault(r.user_id, []).append((r.login_id, r.login_type == "fail", r.weight, r.login_ts.timestamp()))
    return users


def _found(df, *cols):
    return sorted((*(r[c] for c in cols), tuple(r.login_ids)) for r in df.collect())


def test_greedy_runs_against_brute_force(spark, sf_dir):
    want = []
    for rows in _attempts(spark, sf_dir).values():
        for s in range(len(rows)):
            e = s
            while e < len(rows) and rows[e][1]:
                e += 1
            if e - s >= 2 and e < len(rows) and (rows[e][2] or 0) >= 6:
                want.append((tuple(r[0] for r in rows[s:e + 1]),))
    assert _found(patterns.seq_greedy(spark, sf_dir)) == sorted(want) != []


def test_groups_against_brute_force(spark, sf_dir):
    want = [(tuple(r[0] for r in rows[s:s + 5]),) for rows in _attempts(spark, sf_dir).values() for s in range(len(rows) - 4)
            if [r[1] for r in rows[s:s + 5]] == [True, False, True, False, True]]
    assert _found(patterns.seq_groups(spark, sf_dir)) == sorted(want) != []


def test_loop_contiguity_against_brute_force(spark, sf_dir):
    want = set()
    for rows in _attempts(spark, sf_dir).values():
        def later(i, fail):
            return [j for j in range(i + 1, len(rows)) if rows[j][1] == fail and rows[j][3] - rows[opened][3] < 60]

        for opened in (i for i, r in enumerate(rows) if not r[1]):
            for loop in patterns.LOOP_CONTIGUITY:
                stack = [[f] for f in later(opened, True)[:1]]
                while stack:
                    fails = stack.pop()
                    want |= {(loop, tuple(rows[i][0] for i in (opened, *fails, c))) for c in later(fails[-1], False)[:1]}
                    follow = later(fails[-1], True)
                    if loop != "any":
                        follow = [f for f in follow[:1] if loop == "relaxed" or f == fails[-1] + 1]
                    stack += [[*fails, f] for f in follow if len(fails) < 3]
    assert _found(patterns.seq_loop_contiguity(spark, sf_dir), "contiguity") == sorted(want) != []


def test_matched_patterns_equal_the_jobs_for_each(spark, sf_dir):
    found = {}
    for r in patterns.match_sequences_job(spark, sf_dir).collect():
        found.setdefault((r.pattern, r.status), []).append((r.first_id, r.last_id))
    lg = spark.read.parquet(f"{sf_dir}/logins.parquet")
    assert sorted(found["failure_run", "matched"]) == sorted((r.first_login_id, r.success_login_id) for r in logins.seq_skip_of(lg).collect())
    assert sorted(found["rack_warning", "matched"]) == sorted((r.first_event_id, r.second_event_id) for r in racks.consecutive_warnings(spark, sf_dir).collect())
    starts = lifecycle.lifecycle_timeouts(spark, sf_dir).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in starts} == {"completed": len(found["lifecycle", "matched"]), "timed_out": len(found["lifecycle", "timed_out"])}


def test_one_large_user_is_scanned_in_pieces(spark):
    # Made-up attempts of one user, with gaps in the order and ties of meaning.
    rows = [("u", i, "fail" if i % 7 in (0, 1, 4) else "success", i % 9) for i in range(4000)]
    lg = spark.createDataFrame(rows, "user_id string, login_id long, login_type string, weight int").withColumn("login_ts", F.timestamp_seconds("login_id"))
    run = [Step("fails", _fail(), 1, None, loop="strict"), Step("maybe", F.col("weight") == 3, 0, 1, contiguity="strict"),
           Step("success", _success(), contiguity="strict")]
    nodes, _, _, skips = compile_pattern(run)
    assert adjacent_steps(nodes, skips) == [(0, 0), (0, 1), (0, 2), (1, 2)]
    relaxed = compile_pattern([*run, Step("later", _fail())])
    assert adjacent_steps(relaxed[0], relaxed[3]) is None
    for skip in ("no_skip", "skip_past_last_event"):
        got = sorted(tuple(r.ids) for r in patterns.login_matches(lg, run, skip=skip).collect())
        # An order of text has no chunks, so the user is scanned whole.
        by_text = match_sequences(lg.withColumn("o", F.format_string("%09d", "login_id")), ["user_id"], ["o"], "login_id", run, time_col="login_ts", skip=skip)
        assert got == sorted(tuple(r.ids) for r in by_text.collect()) != []
