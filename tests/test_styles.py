import pytest

from rillet.plans import styles
from tests.oracle import assert_matches_sql

CASES = [
    ("tumbling_sum", styles.TUMBLING_SUM_SQL),
    ("tumbling_count", styles.TUMBLING_COUNT_SQL),
    ("global_window_sum", styles.GLOBAL_WINDOW_SUM_SQL),
    ("sql_tumble_minmax", styles.SQL_TUMBLE_MINMAX_SQL),
    ("sql_hop_proctime", styles.SQL_HOP_PROCTIME_SQL),
    ("sql_hop_day", styles.SQL_HOP_DAY_SQL),
    ("window_threshold_alerts", styles.WINDOW_THRESHOLD_ALERTS_SQL),
    ("style_window_stats_export", styles.STYLE_WINDOW_STATS_EXPORT_SQL),
    ("wall_clock_cutoff", styles.WALL_CLOCK_CUTOFF_SQL),
    ("style_trend_top_n", styles.STYLE_TREND_TOP_N_SQL),
    ("broadcast_lookup", styles.BROADCAST_LOOKUP_SQL),
    ("inner_join", styles.INNER_JOIN_SQL),
    ("left_join", styles.LEFT_JOIN_SQL),
    ("right_join", styles.RIGHT_JOIN_SQL),
    ("full_join", styles.FULL_JOIN_SQL),
    ("distinct_rows", styles.DISTINCT_ROWS_SQL),
    ("row_counter", styles.ROW_COUNTER_SQL),
    ("route_by_label", styles.ROUTE_BY_LABEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(styles, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_sql(spark, sf_dir, name, sql):
    assert_matches_sql(getattr(styles, name)(spark, sf_dir), sf_dir, sql)


def test_row_counter_reports_exact_count(spark, odd_dir):
    df, obs = styles.counted_failures(spark, odd_dir)
    n = df.count()
    assert obs.get["rows"] == n


def test_broadcast_lookup_never_multiplies_rows(spark, sf_dir):
    act = spark.read.parquet(f"{sf_dir}/activity.parquet").count()
    assert styles.broadcast_lookup(spark, sf_dir).count() == act
