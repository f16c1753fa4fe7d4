"""Word jobs over arriving text lines: counts, running counts, windows and exports.

Lines carry a unique, arrival-ordered ``line_id`` and an arrival time.  All
counting is partial-then-final aggregation; running counts use the chunked
scans of :mod:`rillet.operators.scan`, so a very frequent word is spread over
many tasks instead of one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import whitespace_tokens, word_tokens
from rillet.functions.times import micros
from rillet.operators import scan
from rillet.operators.windows import hopping_aggregate
from rillet.session import use_utc, work_folder
from rillet.sinks.files import read_bucketed_text, read_delimited, write_bucketed_text, write_word_counts
from rillet.sinks.keyed import KeyedTable
from rillet.sinks.outputs import stored
from rillet.sinks.tables import append_batch
from rillet.sources.tables import read_table

INDEX_NAME = "word-counts"
LINE_CHUNK = 1 << 20


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "text_lines")


def occurrences(lines: DataFrame) -> DataFrame:
    """One row per word token: line_id, its position in the line (from 1), word."""
    return lines.select("line_id", "arrival_ts", F.posexplode(word_tokens("line")).alias("_p", "word")).select(
        "line_id", "arrival_ts", (F.col("_p") + 1).cast("int").alias("pos"), "word"
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch word count of the text lines, written as ``word count`` lines and read back."""
    counts, path = count_words(_lines(spark, base_dir)), f"{work_folder(spark, 'word-count')}/counts"
    write_word_counts(counts, path)
    return read_delimited(spark, path, counts.schema, sep=" ")


def distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct lower-case words used in the lines."""
    words = _lines(spark, base_dir).select(F.explode(word_tokens("line")).alias("word"))
    return words.distinct()


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence in arrival order, the word's count so far."""
    occ = occurrences(_lines(spark, base_dir))
    out = scan.keyed_scan(
        occ, ["word"], ["line_id", "pos"], scan.id_chunks("line_id", LINE_CHUNK), [scan.running_count("cnt")]
    )
    return out.select("line_id", "pos", "word", "cnt")


def sliding_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space word counts over 2-second arrival windows sliding every second."""
    tokens = _lines(spark, base_dir).select(micros("arrival_ts").alias("_t"), F.explode(whitespace_tokens("line")).alias("word"))
    out = hopping_aggregate(tokens, "_t", "2 seconds", "1 second", ["word"], {"cnt": ("count", "*")})
    return out.select("window_start", "window_end", "word", "cnt")


def word_documents(counts: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Index documents keyed by word holding its latest (final) count."""
    return counts.select(
        F.lit(index).alias("index"), F.col("word").alias("doc_id"), "cnt",
        F.to_json(F.struct("word", "cnt")).alias("doc"),
    )


def word_count_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the word-count index, each replaced by its id: the one with the word's total stays."""
    index = KeyedTable(spark, f"{work_folder(spark, 'word-index')}/documents", ["doc_id"])
    index.apply(word_documents(count_words(_lines(spark, base_dir))), latest_documents, "word-count", 0)
    return index.read()


def latest_documents(documents: DataFrame) -> DataFrame:
    """The document with the highest count per id, since counts only grow."""
    return documents.groupBy("index", "doc_id").agg(F.max("cnt").alias("cnt"), F.max_by("doc", "cnt").alias("doc"))


def word_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every running word count, appended to a table as a version keyed by (word, line)."""
    occ = occurrences(_lines(spark, base_dir))
    per_line = occ.groupBy("word", "line_id", "arrival_ts").agg(F.count(F.lit(1)).alias("_n"))
    out = scan.keyed_scan(
        per_line, ["word"], ["line_id"], scan.id_chunks("line_id", LINE_CHUNK), [scan.running_sum("cnt", F.col("_n"))]
    )
    return stored(out.select("word", "line_id", F.col("arrival_ts").alias("atime"), "cnt"), "word-versions")


def word_count_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts written to a table under its column names, with a stable id and the run time."""
    counts = count_words(_lines(spark, base_dir))
    rows = counts.select(
        F.md5(F.to_json(F.struct("word"))).alias("id"), F.col("word").alias("word_text"),
        F.col("cnt").alias("word_count"), F.current_timestamp().alias("created_at"),
    )
    return stored(rows, "word-table")


def word_count_messages(counts: DataFrame) -> DataFrame:
    """One JSON message per word, keyed by the word."""
    return counts.select(F.col("word").alias("msg_key"), F.to_json(F.struct("word", "cnt")).alias("msg_value"))


def word_count_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts published to a topic folder as JSON messages keyed by word."""
    topic = work_folder(spark, "word-topic")
    append_batch(word_count_messages(count_words(_lines(spark, base_dir))), topic, 0)
    return spark.read.parquet(topic).select("msg_key", "msg_value")


FIELD_SEPARATOR = "\u0001"


def hourly_line_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line archived as a U+0001-joined record in a text file of its UTC hour (yyyy-MM-dd--HH)."""
    archive = f"{work_folder(spark, 'line-archive')}/hours"
    write_bucketed_text(hourly_records(_lines(spark, base_dir)), archive)
    return read_bucketed_text(spark, archive)


def hourly_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.date_format("arrival_ts", "yyyy-MM-dd--HH").alias("bucket"),
        F.concat(F.col("line_id").cast("string"), F.lit(FIELD_SEPARATOR), F.col("line")).alias("record"),
    )


def _tokenize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # One set-up per partition: the compiled tokenizer is shared by every batch.
    separators = re.compile(r"[^A-Za-z0-9_]+")
    for batch in batches:
        ids, positions, words = [], [], []
        for line_id, line in zip(batch["line_id"], batch["line"]):
            tokens = [t for t in separators.split(line.lower()) if t] if line is not None else []
            ids.extend([line_id] * len(tokens))
            positions.extend(range(1, len(tokens) + 1))
            words.extend(tokens)
        yield pd.DataFrame({"line_id": pd.Series(ids, dtype="int64"), "pos": pd.Series(positions, dtype="int32"),
                            "word": pd.Series(words, dtype="object")})


def map_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize lines with one tokenizer set up per partition (``mapInPandas``)."""
    lines = _lines(spark, base_dir).select("line_id", "line")
    return lines.mapInPandas(_tokenize_partition, "line_id long, pos int, word string")


# Reference SQL (DuckDB) stating what the jobs above return.
_TOKENS = """
t AS (SELECT line_id, arrival_ts, unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
      FROM text_lines)
"""
WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT word, count(*) AS cnt FROM t GROUP BY word"
DISTINCT_WORDS_SQL = f"WITH {_TOKENS} SELECT DISTINCT word FROM t"
RUNNING_WORD_COUNT_SQL = """
WITH t AS (SELECT line_id, unnest(generate_series(1, len(w))) AS pos, unnest(w) AS word
           FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w
                 FROM text_lines) WHERE len(w) > 0)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t
"""
SLIDING_WORD_COUNT_SQL = """
WITH t AS (SELECT epoch_us(arrival_ts) // 1000000 AS s,
                  unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '')) AS word
           FROM text_lines),
x AS (SELECT s - k AS ws, word FROM t CROSS JOIN range(0, 2) r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 2) AS window_end, word, count(*) AS cnt FROM x GROUP BY ws, word
"""
WORD_COUNT_INDEX_SQL = f"""
WITH {_TOKENS}, c AS (SELECT word, count(*) AS cnt FROM t GROUP BY word)
SELECT 'word-counts' AS "index", word AS doc_id, cnt, '{{"word":' || to_json(word) || ',"cnt":' || cnt || '}}' AS doc FROM c
"""
WORD_VERSIONS_SQL = f"""
WITH {_TOKENS}, l AS (SELECT word, line_id, arrival_ts, count(*) AS n FROM t GROUP BY ALL)
SELECT word, line_id, arrival_ts AS atime,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM l
"""
WORD_COUNT_JSON_EXPORT_SQL = f"""
WITH {_TOKENS}, c AS (SELECT word, count(*) AS cnt FROM t GROUP BY word)
SELECT word AS msg_key, '{{"word":' || to_json(word) || ',"cnt":' || cnt || '}}' AS msg_value FROM c
"""
HOURLY_LINE_ARCHIVE_SQL = """
SELECT strftime(arrival_ts, '%Y-%m-%d--%H') AS bucket, CAST(line_id AS VARCHAR) || chr(1) || line AS record FROM text_lines
"""
MAP_PARTITION_SQL = """
WITH w AS (SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS t
           FROM text_lines)
SELECT line_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM w WHERE len(t) > 0
"""


def word_count_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of text files (one record per line), the job's plain-text input form."""
    from rillet.sources.files import text_lines

    return count_words(text_lines(spark, path).withColumnRenamed("value", "line"))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts written by :func:`rillet.sinks.files.write_word_counts`, read back as (word, cnt)."""
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(parts.getItem(0).alias("word"), parts.getItem(1).cast("long").alias("cnt"))
