"""Login-risk jobs: first and riskiest attempts, sequence patterns and routing.

A login attempt has a unique, arrival-ordered ``login_id``, a ``user_id``, a
``login_type`` (``fail`` or ``success``) and a risk ``weight``.  Every
sequence job orders a user's attempts by ``login_id`` and uses the chunked
scans of :mod:`rillet.operators.scan`, so a user with a huge share of the
attempts is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import scan
from rillet.operators import ranking
from rillet.operators.sequences import attach_totals, expand_to_partners, totals_per_key
from rillet.session import use_utc
from rillet.sinks.outputs import stored, stored_apart
from rillet.sources.tables import read_table

KEY = ["user_id"]
ORDER = ["login_id"]
CHUNK_IDS = 1 << 20


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "logins")


def user_scan(df: DataFrame, steps, order=ORDER, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Run scan steps over each user's attempts in ``login_id`` order."""
    return scan.keyed_scan(df, KEY, order, scan.id_chunks(order[0], chunk_ids), steps)


def is_fail():
    return F.col("login_type") == "fail"


def is_success():
    return F.col("login_type") == "success"


def first_n_of(logins: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` attempts ever received."""
    top = ranking.sorted_top_n(logins, [F.col("login_id").asc()], n)
    return top.select(F.col("pos").cast("int"), "login_id", "user_id", "login_type", "weight")


def first_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` attempts ever received."""
    return first_n_of(_logins(spark, base_dir), n=n)


def first_n_per_group_of(logins: DataFrame, n: int = 2) -> DataFrame:
    """Each user's first ``n`` attempts in arrival order."""
    top = ranking.top_n_per_group(logins, KEY, [F.col("login_id").asc()], n, "pos")
    return top.select("user_id", F.col("pos").cast("int"), "login_id", "login_type", "weight")


def first_n_per_group(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Each user's first ``n`` attempts in arrival order."""
    return first_n_per_group_of(_logins(spark, base_dir), n=n)


def top_n_per_group_of(logins: DataFrame, n: int = 2) -> DataFrame:
    """Each user's ``n`` riskiest attempts: weight descending (nulls last), then login id."""
    order = [F.col("weight").desc_nulls_last(), F.col("login_id").asc()]
    top = ranking.top_n_per_group(logins, KEY, order, n, "pos")
    return top.select("user_id", F.col("pos").cast("int"), "login_id", "weight")


def top_n_per_group(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Each user's ``n`` riskiest attempts: weight descending (nulls last), then login id."""
    return top_n_per_group_of(_logins(spark, base_dir), n=n)


def sorted_top_n_of(logins: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` attempts of a global sort: user up, weight down (nulls last), login id up."""
    order = [F.col("user_id").asc(), F.col("weight").desc_nulls_last(), F.col("login_id").asc()]
    top = ranking.sorted_top_n(logins, order, n)
    return top.select(F.col("pos").cast("int"), "user_id", "weight", "login_id")


def sorted_top_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """First ``n`` attempts of a global sort: user up, weight down (nulls last), login id up."""
    return sorted_top_n_of(_logins(spark, base_dir), n=n)


def seq_strict_of(logins: DataFrame) -> DataFrame:
    """A failure whose very next attempt of the user is a success."""
    df = user_scan(logins, [scan.next_row("nxt", ["login_id", "login_type"])])
    hit = df.where(is_fail() & (F.col("nxt.login_type") == "success"))
    return hit.select("user_id", F.col("login_id").alias("fail_login_id"), F.col("nxt.login_id").alias("success_login_id"))


def seq_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failure whose very next attempt of the user is a success."""
    return seq_strict_of(_logins(spark, base_dir))


def seq_not_next_of(logins: DataFrame) -> DataFrame:
    """A failure whose next attempt exists and is not a success."""
    df = user_scan(logins, [scan.next_row("nxt", ["login_id", "login_type"])])
    hit = df.where(is_fail() & F.col("nxt").isNotNull() & (F.col("nxt.login_type") != "success"))
    return hit.select("user_id", F.col("login_id").alias("fail_login_id"), F.col("nxt.login_id").alias("next_login_id"))


def seq_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failure whose next attempt exists and is not a success."""
    return seq_not_next_of(_logins(spark, base_dir))


def seq_relaxed_of(logins: DataFrame) -> DataFrame:
    """A failure and the user's first later success, anything in between skipped."""
    df = user_scan(logins, [scan.next_match("s", is_success(), ["login_id"])])
    hit = df.where(is_fail() & F.col("s").isNotNull())
    return hit.select("user_id", F.col("login_id").alias("fail_login_id"), F.col("s.login_id").alias("success_login_id"))


def seq_relaxed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failure and the user's first later success, anything in between skipped."""
    return seq_relaxed_of(_logins(spark, base_dir))


def seq_not_between_of(logins: DataFrame) -> DataFrame:
    """A failure followed later by a success with no other failure in between."""
    df = user_scan(logins, [scan.next_match("s", is_fail() | is_success(), ["login_id", "login_type"])])
    hit = df.where(is_fail() & (F.col("s.login_type") == "success"))
    return hit.select("user_id", F.col("login_id").alias("fail_login_id"), F.col("s.login_id").alias("success_login_id"))


def seq_not_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failure followed later by a success with no other failure in between."""
    return seq_not_between_of(_logins(spark, base_dir))


def login_timeouts(logins: DataFrame, within_us: int = 60_000_000) -> DataFrame:
    """Each failure with its first later success: 'matched' within the limit, else 'timed_out'."""
    df = user_scan(logins, [scan.next_match("s", is_success(), ["login_id", "login_ts"])])
    gap = F.unix_micros(F.col("s.login_ts")) - F.unix_micros(F.col("login_ts"))
    matched = F.col("s").isNotNull() & (gap < within_us)
    return df.where(is_fail()).select(
        "user_id", F.col("login_id").alias("fail_login_id"),
        F.when(matched, "matched").otherwise("timed_out").alias("status"),
        F.when(matched, F.col("s.login_id")).alias("success_login_id"),
    )


def seq_within_of(logins: DataFrame) -> DataFrame:
    """Failures answered by a success within 60 s, others reported as timed out."""
    return login_timeouts(logins)


def seq_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures answered by a success within 60 s; those that timed out go to an output of their own."""
    return stored_apart(seq_within_of(_logins(spark, base_dir)), "status", "answered-failures")


def timed_out_attempts(results: DataFrame) -> DataFrame:
    """The side output of :func:`login_timeouts`: attempts that expired."""
    return results.where(F.col("status") == "timed_out")


def _answered_runs(logins: DataFrame) -> DataFrame:
    """Maximal runs of back-to-back failures directly followed by a success."""
    first = user_scan(
        logins,
        [scan.prev_row("prv", ["login_id", "login_type"]), scan.running_count("pos")],
    )
    run_start = is_fail() & (F.col("prv").isNull() | (F.col("prv.login_type") != "fail"))
    second = user_scan(first, [scan.last_match("start", run_start, ["login_id", "pos"])])
    hit = second.where(is_success() & (F.col("prv.login_type") == "fail"))
    return hit.select(
        "user_id", F.col("start.login_id").alias("first_login_id"), F.col("login_id").alias("success_login_id"),
        (F.col("pos") - F.col("start.pos")).cast("int").alias("n_fails"), F.col("prv.login_id").alias("last_fail_id"),
    )


def seq_skip_of(logins: DataFrame) -> DataFrame:
    """One match per maximal run of back-to-back failures directly followed by a success."""
    return _answered_runs(logins).drop("last_fail_id")


def seq_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """One match per maximal run of back-to-back failures directly followed by a success."""
    return seq_skip_of(_logins(spark, base_dir))


def seq_skip_to_step_of(logins: DataFrame) -> DataFrame:
    """Answered runs of failures, skipping after each match to its last failure.

    A run of two or more failures therefore matches from its first failure and
    again from its last.  :func:`rillet.operators.matching.match_sequences`
    does the same for any pattern with ``skip="skip_to_last:<step>"``.
    """
    whole = F.struct("first_login_id", "n_fails")
    last = F.struct(F.col("last_fail_id").alias("first_login_id"), F.lit(1).alias("n_fails"))
    matches = F.when(F.col("n_fails") >= 2, F.array(whole, last)).otherwise(F.array(whole))
    found = _answered_runs(logins).select("user_id", "success_login_id", F.explode(matches).alias("m"))
    return found.select("user_id", "m.first_login_id", "success_login_id", "m.n_fails")


def seq_skip_to_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered runs of failures, each also reported from its last failure."""
    return seq_skip_to_step_of(_logins(spark, base_dir))


def seq_optional_of(logins: DataFrame) -> DataFrame:
    """fail, optional success, fail - each step the very next attempt."""
    one = user_scan(logins, [scan.next_row("n1", ["login_id", "login_type"])])
    two = user_scan(one, [scan.next_row("n2", ["n1"])])
    direct = one.where(is_fail() & (F.col("n1.login_type") == "fail")).select(
        "user_id", F.col("login_id").alias("first_login_id"), F.lit(None).cast("long").alias("middle_login_id"),
        F.col("n1.login_id").alias("last_login_id"),
    )
    middle = two.where(is_fail() & (F.col("n1.login_type") == "success") & (F.col("n2.n1.login_type") == "fail")).select(
        "user_id", F.col("login_id").alias("first_login_id"), F.col("n1.login_id").alias("middle_login_id"),
        F.col("n2.n1.login_id").alias("last_login_id"),
    )
    return direct.unionByName(middle)


def seq_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """fail, optional success, fail - each step the very next attempt."""
    return seq_optional_of(_logins(spark, base_dir))


def seq_any_of(logins: DataFrame) -> DataFrame:
    """Every failure paired with every later success of the same user."""
    numbered = user_scan(logins, [scan.running_count("n_succ", is_success())])
    successes = numbered.where(is_success()).select("user_id", F.col("n_succ").alias("_k"), F.col("login_id").alias("success_login_id"))
    totals = totals_per_key(logins, KEY, is_success(), "_total")
    fails = attach_totals(numbered.where(is_fail()), totals, KEY)
    pairs = expand_to_partners(fails, KEY, F.col("n_succ") + 1, F.col("_total"), successes, "_k")
    return pairs.select("user_id", F.col("login_id").alias("fail_login_id"), "success_login_id")


def seq_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure paired with every later success of the same user."""
    return seq_any_of(_logins(spark, base_dir))


def _stretches(qual: DataFrame, patterns: list[tuple[str, int, int | None]]) -> DataFrame:
    """Every contiguous stretch of a user's qualifying attempts, once for each pattern whose lengths it fits.

    ``qual`` holds those attempts with ``_q`` (their number) and ``_last_q``
    (the user's last number); ``patterns`` gives names with the shortest and
    longest stretch (None for no limit).  Stretches are formed once for all.
    """
    shortest, longest = min(lo for _, lo, _ in patterns), [hi for _, _, hi in patterns]
    partners = qual.select(*KEY, "_q", F.col("login_id").alias("last_login_id"))
    hi = F.col("_last_q") if None in longest else F.least(F.col("_last_q"), F.col("_start") + (max(longest) - 1))
    starts = qual.select(*KEY, F.col("_q").alias("_start"), F.col("login_id").alias("first_login_id"), "_last_q")
    length = (F.col("_q") - F.col("_start") + 1).cast("int")
    found = expand_to_partners(starts, KEY, F.col("_start") + (shortest - 1), hi, partners, "_q").withColumn("n_events", length)
    fits = [F.when((F.col("n_events") >= lo) & (F.lit(True) if hi is None else F.col("n_events") <= hi), name) for name, lo, hi in patterns]
    return found.select(F.explode(F.array_compact(F.array(*fits))).alias("pattern"), "user_id", "first_login_id", "last_login_id", "n_events")


def _numbered(logins: DataFrame, conds: dict) -> dict[str, DataFrame]:
    """Per condition: its qualifying attempts, numbered per user (``_q``), with the user's last number."""
    flagged = logins
    for name, cond in conds.items():
        flagged = flagged.withColumn(f"_ok_{name}", F.coalesce(cond, F.lit(False)))
    numbered = user_scan(flagged, [scan.running_count(f"_q_{n}", F.col(f"_ok_{n}")) for n in conds])
    totals = flagged.groupBy(*KEY).agg(*[F.count(F.when(F.col(f"_ok_{n}"), 1)).alias(f"_last_{n}") for n in conds])
    withtotals = attach_totals(numbered, totals, KEY)
    return {
        n: withtotals.where(F.col(f"_ok_{n}")).select(
            *KEY, "login_id", F.col(f"_q_{n}").alias("_q"), F.col(f"_last_{n}").alias("_last_q")
        )
        for n in conds
    }


FAILURE_PATTERNS = [
    # (name, condition, shortest, longest or None for unbounded)
    ("fail_x4", "fail", 4, 4),
    ("fail_2_4", "fail", 2, 4),
    ("fail_1_plus", "fail", 1, None),
    ("fail_2_plus", "fail", 2, None),
    ("fail_or_heavy_x3", "fail_or_heavy", 3, 3),
]


def failure_repeats_of(logins: DataFrame) -> DataFrame:
    """Repeated-failure patterns: contiguous stretches of qualifying attempts per user."""
    conds = {"fail": is_fail(), "fail_or_heavy": is_fail() | (F.coalesce(F.col("weight"), F.lit(-1)) >= 6)}
    numbered = _numbered(logins, conds)
    fits = {c: [(name, lo, hi) for name, own, lo, hi in FAILURE_PATTERNS if own == c] for c in conds}
    return _stretches(numbered["fail"], fits["fail"]).unionByName(_stretches(numbered["fail_or_heavy"], fits["fail_or_heavy"]))


def failure_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated-failure patterns: contiguous stretches of qualifying attempts per user."""
    return failure_repeats_of(_logins(spark, base_dir))


def is_stop():
    return F.col("weight").isin(8, 9)


def runs_until_stop_of(logins: DataFrame) -> DataFrame:
    """Every run of suspicious attempts (failed, or weight >= 6) cut by stop events (weight 8 or 9)."""
    stop = F.coalesce(is_stop(), F.lit(False))
    qual = ~stop & (is_fail() | (F.coalesce(F.col("weight"), F.lit(-1)) >= 6))
    marked = logins.withColumn("_stop", stop).withColumn("_ok", qual)
    seg = user_scan(marked, [scan.running_count("_seg", F.col("_stop")), scan.running_count("_q", F.col("_ok"))])
    group = ["user_id", "_seg"]
    ends = seg.where(F.col("_ok")).groupBy(*group).agg(F.max("_q").alias("_last_q"))
    qualified = seg.where(F.col("_ok")).join(ends, on=group, how="inner")
    partners = qualified.select(*group, "_q", F.col("login_id").alias("last_login_id"))
    starts = qualified.select(*group, F.col("_q").alias("_start"), F.col("login_id").alias("first_login_id"), "_last_q")
    out = expand_to_partners(starts, group, F.col("_start"), F.col("_last_q"), partners, "_q")
    return out.select(
        "user_id", "first_login_id", "last_login_id", (F.col("_q") - F.col("_start") + 1).cast("int").alias("n_events")
    )


def runs_until_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of suspicious attempts (failed, or weight >= 6) cut by stop events (weight 8 or 9)."""
    return runs_until_stop_of(_logins(spark, base_dir))


def failure_sequences_of(logins: DataFrame) -> DataFrame:
    """Two back-to-back failures, then any later heavy attempt (weight > 6) whose next attempt
    exists and does not weigh 11."""
    first = user_scan(logins, [scan.next_row("n1", ["login_id", "login_type", "weight"])])
    heavy = (F.col("weight") > 6) & F.col("n1").isNotNull() & (F.coalesce(F.col("n1.weight"), F.lit(0)) != 11)
    marked = first.withColumn("_c", F.coalesce(heavy, F.lit(False)))
    # One pass numbers the heavy candidates and reads the next row; the next
    # row's number is this row's plus one when it is itself a candidate.
    second = user_scan(marked, [scan.running_count("_k", F.col("_c")), scan.next_row("b", ["login_id", "login_type", "_c"])])
    totals = totals_per_key(marked, KEY, F.col("_c"), "_total")
    pairs = attach_totals(second.where(is_fail() & (F.col("b.login_type") == "fail")), totals, KEY)
    partners = second.where(F.col("_c")).select("user_id", "_k", F.col("login_id").alias("third_login_id"))
    b_k = F.col("_k") + F.when(F.col("b._c"), 1).otherwise(0)
    out = expand_to_partners(pairs, KEY, b_k + 1, F.col("_total"), partners, "_k")
    return out.select(
        "user_id", F.col("login_id").alias("first_login_id"), F.col("b.login_id").alias("second_login_id"),
        "third_login_id",
    )


def failure_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two back-to-back failures, then any later heavy attempt (weight > 6) whose next attempt
    exists and does not weigh 11."""
    return failure_sequences_of(_logins(spark, base_dir))


def list_push_of(logins: DataFrame) -> DataFrame:
    """Each user's login addresses as a list, newest first (position 0 is the head)."""
    logins = logins.where(F.col("ip").isNotNull()).withColumn("_rev", -F.col("login_id"))
    out = user_scan(logins, [scan.running_count("_n")], order=["_rev"])
    return out.select("user_id", (F.col("_n") - 1).alias("pos"), "ip")


def list_push(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's login addresses as a list, newest first (position 0 is the head)."""
    return stored(list_push_of(_logins(spark, base_dir)), "address-lists")


def hash_partition_of(logins: DataFrame, n: int = 8) -> DataFrame:
    """Logins spread over ``n`` partitions by user, all attempts of a user together."""
    from rillet.operators.layout import hash_partitioned

    return hash_partitioned(logins.select("login_id", "user_id"), n, "user_id")


def hash_partition(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Logins spread over ``n`` partitions by user, all attempts of a user together."""
    return hash_partition_of(_logins(spark, base_dir), n=n)


def range_partition_of(logins: DataFrame, n: int = 8) -> DataFrame:
    """Logins spread over ``n`` partitions of disjoint, ordered login-time ranges."""
    from rillet.operators.layout import range_partitioned

    return range_partitioned(logins.select("login_id", "login_ts"), n, "login_ts")


def range_partition(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Logins spread over ``n`` partitions of disjoint, ordered login-time ranges."""
    return range_partition_of(_logins(spark, base_dir), n=n)




# Reference SQL (DuckDB) stating what the jobs above return.
_POS = "o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_id) AS pos FROM logins)"
FIRST_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY login_id) AS INTEGER) AS pos, login_id, user_id, login_type, weight
FROM logins ORDER BY login_id LIMIT 3
"""
FIRST_N_PER_GROUP_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, login_id, login_type, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_id) AS pos FROM logins) WHERE pos <= 2
"""
TOP_N_PER_GROUP_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, login_id, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC NULLS LAST, login_id) AS pos FROM logins)
WHERE pos <= 2
"""
SORTED_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id, weight DESC NULLS LAST, login_id) AS INTEGER) AS pos,
       user_id, weight, login_id
FROM logins ORDER BY user_id, weight DESC NULLS LAST, login_id LIMIT 3
"""
SEQ_STRICT_SQL = """
SELECT user_id, login_id AS fail_login_id, nid AS success_login_id FROM (
  SELECT *, lead(login_id) OVER w AS nid, lead(login_type) OVER w AS ntype FROM logins
  WINDOW w AS (PARTITION BY user_id ORDER BY login_id)) WHERE login_type = 'fail' AND ntype = 'success'
"""
SEQ_NOT_NEXT_SQL = """
SELECT user_id, login_id AS fail_login_id, nid AS next_login_id FROM (
  SELECT *, lead(login_id) OVER w AS nid, lead(login_type) OVER w AS ntype FROM logins
  WINDOW w AS (PARTITION BY user_id ORDER BY login_id))
WHERE login_type = 'fail' AND nid IS NOT NULL AND ntype <> 'success'
"""
SEQ_RELAXED_SQL = """
SELECT f.user_id, f.login_id AS fail_login_id, min(s.login_id) AS success_login_id
FROM logins f JOIN logins s ON s.user_id = f.user_id AND s.login_id > f.login_id AND s.login_type = 'success'
WHERE f.login_type = 'fail' GROUP BY f.user_id, f.login_id
"""
SEQ_NOT_BETWEEN_SQL = """
WITH nx AS (
  SELECT f.user_id, f.login_id, min(s.login_id) AS nid
  FROM logins f JOIN logins s ON s.user_id = f.user_id AND s.login_id > f.login_id
   AND s.login_type IN ('fail', 'success')
  WHERE f.login_type = 'fail' GROUP BY f.user_id, f.login_id)
SELECT nx.user_id, nx.login_id AS fail_login_id, nx.nid AS success_login_id
FROM nx JOIN logins s ON s.login_id = nx.nid WHERE s.login_type = 'success'
"""
SEQ_WITHIN_SQL = """
WITH m AS (
  SELECT f.user_id, f.login_id, f.login_ts, min(s.login_id) AS sid
  FROM logins f LEFT JOIN logins s ON s.user_id = f.user_id AND s.login_id > f.login_id AND s.login_type = 'success'
  WHERE f.login_type = 'fail' GROUP BY f.user_id, f.login_id, f.login_ts)
SELECT m.user_id, m.login_id AS fail_login_id,
       CASE WHEN s.login_id IS NOT NULL AND epoch_us(s.login_ts) - epoch_us(m.login_ts) < 60000000
            THEN 'matched' ELSE 'timed_out' END AS status,
       CASE WHEN s.login_id IS NOT NULL AND epoch_us(s.login_ts) - epoch_us(m.login_ts) < 60000000
            THEN s.login_id END AS success_login_id
FROM m LEFT JOIN logins s ON s.login_id = m.sid
"""
SEQ_SKIP_SQL = f"""
WITH {_POS},
p AS (SELECT *, lag(login_type) OVER (PARTITION BY user_id ORDER BY login_id) AS ptype FROM o),
starts AS (SELECT user_id, login_id, pos FROM p WHERE login_type = 'fail' AND (ptype IS NULL OR ptype <> 'fail')),
s AS (SELECT * FROM p WHERE login_type = 'success' AND ptype = 'fail'),
m AS (SELECT s.user_id, s.login_id AS sid, s.pos AS spos, max(st.pos) AS stpos
      FROM s JOIN starts st ON st.user_id = s.user_id AND st.pos < s.pos GROUP BY 1, 2, 3)
SELECT m.user_id, st.login_id AS first_login_id, m.sid AS success_login_id, CAST(m.spos - m.stpos AS INTEGER) AS n_fails
FROM m JOIN starts st ON st.user_id = m.user_id AND st.pos = m.stpos
"""
SEQ_SKIP_TO_STEP_SQL = f"""
WITH r AS ({SEQ_SKIP_SQL}),
b AS (SELECT login_id, lag(login_id) OVER (PARTITION BY user_id ORDER BY login_id) AS before FROM logins)
SELECT user_id, first_login_id, success_login_id, n_fails FROM r
UNION ALL SELECT r.user_id, b.before, r.success_login_id, 1 FROM r JOIN b ON b.login_id = r.success_login_id WHERE r.n_fails >= 2
"""
SEQ_OPTIONAL_SQL = """
WITH n AS (
  SELECT *, lead(login_id) OVER w AS id1, lead(login_type) OVER w AS t1,
         lead(login_id, 2) OVER w AS id2, lead(login_type, 2) OVER w AS t2
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY login_id))
SELECT user_id, login_id AS first_login_id, CAST(NULL AS BIGINT) AS middle_login_id, id1 AS last_login_id
FROM n WHERE login_type = 'fail' AND t1 = 'fail'
UNION ALL
SELECT user_id, login_id, id1, id2 FROM n WHERE login_type = 'fail' AND t1 = 'success' AND t2 = 'fail'
"""
SEQ_ANY_SQL = """
SELECT f.user_id, f.login_id AS fail_login_id, s.login_id AS success_login_id
FROM logins f JOIN logins s ON s.user_id = f.user_id AND s.login_id > f.login_id
WHERE f.login_type = 'fail' AND s.login_type = 'success'
"""
FAILURE_REPEATS_SQL = """
WITH q AS (
  SELECT 'fail' AS c, user_id, login_id, row_number() OVER (PARTITION BY user_id ORDER BY login_id) AS i
  FROM logins WHERE login_type = 'fail'
  UNION ALL
  SELECT 'fail_or_heavy', user_id, login_id, row_number() OVER (PARTITION BY user_id ORDER BY login_id)
  FROM logins WHERE login_type = 'fail' OR coalesce(weight, -1) >= 6),
p AS (SELECT a.c, a.user_id, a.login_id AS first_login_id, b.login_id AS last_login_id, b.i - a.i + 1 AS n
      FROM q a JOIN q b ON a.c = b.c AND a.user_id = b.user_id AND b.i >= a.i),
pat AS (SELECT * FROM (VALUES ('fail_x4', 'fail', 4, 4), ('fail_2_4', 'fail', 2, 4), ('fail_1_plus', 'fail', 1, NULL),
        ('fail_2_plus', 'fail', 2, NULL), ('fail_or_heavy_x3', 'fail_or_heavy', 3, 3)) t(pattern, c, lo, hi))
SELECT pat.pattern, p.user_id, p.first_login_id, p.last_login_id, CAST(p.n AS INTEGER) AS n_events
FROM p JOIN pat ON p.c = pat.c AND p.n >= pat.lo AND (pat.hi IS NULL OR p.n <= pat.hi)
"""
RUNS_UNTIL_STOP_SQL = """
WITH s AS (
  SELECT *, coalesce(weight IN (8, 9), false) AS stop,
         sum(CASE WHEN coalesce(weight IN (8, 9), false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY login_id) AS seg
  FROM logins),
q AS (SELECT user_id, seg, login_id, row_number() OVER (PARTITION BY user_id, seg ORDER BY login_id) AS i
      FROM s WHERE NOT stop AND (login_type = 'fail' OR coalesce(weight, -1) >= 6))
SELECT a.user_id, a.login_id AS first_login_id, b.login_id AS last_login_id, CAST(b.i - a.i + 1 AS INTEGER) AS n_events
FROM q a JOIN q b ON a.user_id = b.user_id AND a.seg = b.seg AND b.i >= a.i
"""
FAILURE_SEQUENCES_SQL = f"""
WITH {_POS},
n AS (SELECT *, lead(login_type) OVER w AS t1, lead(login_id) OVER w AS id1, lead(login_id) OVER w IS NOT NULL AS has_next,
             lead(weight) OVER w AS w1
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY login_id))
SELECT a.user_id, a.login_id AS first_login_id, a.id1 AS second_login_id, c.login_id AS third_login_id
FROM n a JOIN n c ON c.user_id = a.user_id AND c.pos > a.pos + 1
WHERE a.login_type = 'fail' AND a.t1 = 'fail' AND c.weight > 6 AND c.has_next AND coalesce(c.w1, 0) <> 11
"""
LIST_PUSH_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY login_id DESC) - 1 AS pos, ip
FROM logins WHERE ip IS NOT NULL
"""
