import pytest
from pyspark.sql import functions as F

from rillet.plans import words
from tests.oracle import assert_matches_sql

CASES = ["word_count", "distinct_words", "running_word_count", "sliding_word_count", "word_count_index",
         "word_versions", "word_count_json_export", "hourly_line_archive"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf_dir, name):
    assert_matches_sql(getattr(words, name)(spark, sf_dir), sf_dir, getattr(words, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(words, name)(spark, odd_dir), odd_dir, getattr(words, f"{name.upper()}_SQL"))


def test_tokens_and_running_count(spark):
    lines = spark.createDataFrame(
        [(1, "To be, or NOT to be: shü 名字 would"), (2, "  "), (3, "would_1 would")], "line_id long, line string"
    ).withColumn("arrival_ts", F.current_timestamp())
    occ = words.occurrences(lines).orderBy("line_id", "pos").collect()
    assert [r.word for r in occ] == ["to", "be", "or", "not", "to", "be", "sh", "would", "would_1", "would"]
    counts = {r.word: r.cnt for r in words.count_words(lines).collect()}
    assert counts["would"] == 2 and counts["to"] == 2 and "名字" not in counts


def test_map_partition_equals_word_tokens(spark, sf_dir):
    a = words.map_partition(spark, sf_dir)
    b = words.occurrences(spark.read.parquet(f"{sf_dir}/text_lines.parquet")).select("line_id", "pos", "word")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_write_ids_are_stable_and_unique(spark, sf_dir):
    one = words.word_count_table_write(spark, sf_dir)
    two = words.word_count_table_write(spark, sf_dir)
    assert one.select("id", "word_text").exceptAll(two.select("id", "word_text")).count() == 0
    assert one.select("id").distinct().count() == one.count()


def test_word_count_job_on_text_files(spark, sf_dir, scratch):
    import os

    from rillet.sinks.files import write_lines, write_word_counts

    lines_dir, counts_dir = os.path.join(scratch, "lines"), os.path.join(scratch, "counts")
    write_lines(spark.read.parquet(f"{sf_dir}/text_lines.parquet"), lines_dir, column="line")
    counts = words.word_count_from_text(spark, lines_dir)
    write_word_counts(counts, counts_dir)
    write_word_counts(counts, counts_dir)  # the target is replaced, not appended to
    back = words.read_word_counts(spark, counts_dir)
    want = words.word_count(spark, sf_dir)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert all(" " in line for line in [r.value for r in spark.read.text(counts_dir).limit(5).collect()])
