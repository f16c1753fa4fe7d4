import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators import scan


def _frame(spark, seed, n=400):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None, "hot", "hot", "hot"]), i, rng.choice([0, 1, 2, None])) for i in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k string, seq long, v int")


@pytest.mark.parametrize("one_shuffle", [False, True])
def test_chunked_scan_equals_whole_key_windows(spark, one_shuffle):
    df = _frame(spark, 7)
    steps = [
        scan.prev_row("p", ["seq", "v"]),
        scan.next_row("n", ["seq"]),
        scan.next_match("nm", F.col("v") == 2, ["seq"]),
        scan.last_match("lm", F.col("v") == 1, ["seq"]),
        scan.last_match("lmi", F.col("v") == 1, ["seq"], inclusive=True),
        scan.running_sum("rs", F.coalesce("v", F.lit(0)).cast("long")),
        scan.running_count("rc", F.col("v").isNull()),
    ]
    got = scan.keyed_scan(df, ["k"], ["seq"], scan.id_chunks("seq", 8), steps, one_shuffle)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select(
        "k", "seq", "v",
        F.lag(F.struct("seq", "v")).over(w).alias("p"),
        F.lead(F.struct("seq")).over(w).alias("n"),
        F.first(F.when(F.col("v") == 2, F.struct("seq")), True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("nm"),
        F.last(F.when(F.col("v") == 1, F.struct("seq")), True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lm"),
        F.last(F.when(F.col("v") == 1, F.struct("seq")), True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lmi"),
        F.sum(F.coalesce("v", F.lit(0)).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rc"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() == df.count()


def test_scan_without_keys(spark):
    df = _frame(spark, 3, 100)
    got = scan.keyed_scan(df, [], ["seq"], scan.id_chunks("seq", 16), [scan.running_sum("rs", F.lit(1).cast("long"))])
    assert sorted(r.rs for r in got.collect()) == list(range(1, 101))
