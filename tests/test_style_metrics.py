import pytest

from rillet.plans import style_metrics
from tests.oracle import assert_matches_sql

CASES = ["daily_style_running_totals", "rule_alerts", "retract_output"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, name):
    assert_matches_sql(getattr(style_metrics, name)(spark, sf_dir), sf_dir, getattr(style_metrics, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(style_metrics, name)(spark, odd_dir), odd_dir, getattr(style_metrics, f"{name.upper()}_SQL"))
