"""Grades and salaries: two streams keyed by person name.

The window join pairs a person's grades and salaries that fall in the same
2-second tumbling window; rows close in time but on opposite sides of a
window boundary do not meet.  The co-map merges both record types into one
stream of tagged values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import micros
from rillet.operators.windows import floor_to
from rillet.session import use_utc
from rillet.sources.tables import read_table

JOIN_WINDOW_US = 2_000_000


def window_join_of(grades: DataFrame, salaries: DataFrame, size_us: int = JOIN_WINDOW_US) -> DataFrame:
    """Every (grade, salary) pair of one name inside one tumbling window."""
    g = grades.select("name", "grade", F.col("ts").alias("grade_ts"), floor_to(micros("ts"), size_us).alias("_w"))
    s = salaries.select("name", "salary", F.col("ts").alias("salary_ts"), floor_to(micros("ts"), size_us).alias("_w"))
    pairs = g.join(s, on=["name", "_w"], how="inner")
    return pairs.select("name", F.timestamp_micros("_w").alias("window_start"), "grade", "grade_ts", "salary", "salary_ts")


def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades and salaries of the same person within the same 2-second window."""
    use_utc(spark)
    return window_join_of(read_table(spark, base_dir, "grades"), read_table(spark, base_dir, "salaries"))


def co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades and salaries merged into one stream of (name, side, amount, ts)."""
    use_utc(spark)
    g = read_table(spark, base_dir, "grades").select("name", F.lit("grade").alias("side"), F.col("grade").alias("amount"), "ts")
    s = read_table(spark, base_dir, "salaries").select(
        "name", F.lit("salary").alias("side"), F.col("salary").alias("amount"), "ts"
    )
    return g.unionByName(s)


# Reference SQL (DuckDB) stating what the jobs above return.
WINDOW_JOIN_SQL = """
SELECT g.name, make_timestamp((epoch_us(g.ts) // 2000000) * 2000000) AS window_start, g.grade, g.ts AS grade_ts,
       s.salary, s.ts AS salary_ts
FROM grades g JOIN salaries s ON g.name = s.name AND epoch_us(g.ts) // 2000000 = epoch_us(s.ts) // 2000000
"""
CO_MAP_SQL = """
SELECT name, 'grade' AS side, grade AS amount, ts FROM grades
UNION ALL SELECT name, 'salary', salary, ts FROM salaries
"""
