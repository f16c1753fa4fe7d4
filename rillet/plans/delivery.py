"""Delivery jobs: side-file lookups, callbacks, idempotent publishing, external lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.relational import checked_broadcast
from rillet.plans.payments import parse_strict
from rillet.plans.styles import latest_styles
from rillet.plans.words import count_words, word_count_messages
from rillet.session import use_utc, work_folder
from rillet.sinks.files import write_lines
from rillet.sinks.stores import json_lines_factory, write_in_batches
from rillet.sinks.outputs import stored
from rillet.sinks.tables import append_batch
from rillet.sources.tables import read_table


def side_file_lookup(df: DataFrame, side_path: str, key: str, sep: str = "\t") -> DataFrame:
    """Enrich rows from a small side file of ``key<sep>value`` lines.

    The file is read once by Spark and shipped to every task as a broadcast
    (after a size check), the distributed equivalent of a cached file.
    """
    lines = df.sparkSession.read.text(side_path)
    parts = F.split("value", sep, 2)
    side = lines.select(parts.getItem(0).alias(key), parts.getItem(1).alias("side_value")).dropDuplicates([key])
    return df.join(checked_broadcast(side), on=key, how="left")


def side_file_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows enriched with style labels from a side file written from the style table."""
    use_utc(spark)
    folder = work_folder(spark, "style-labels") + "/labels"
    labels = latest_styles(read_table(spark, base_dir, "style_dim"))
    write_lines(labels.select(F.concat_ws("\t", "astyle", F.coalesce("label", F.lit("")))).toDF("value"), folder)
    act = read_table(spark, base_dir, "activity").select("aid", "log_time", "astyle")
    out = side_file_lookup(act, folder, "astyle")
    return out.select("aid", "log_time", "astyle", F.col("side_value").alias("label"))


def callback_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed-or-started activity rows handed to user code that writes them out; returns what it wrote.

    The callback here is a batched JSON-lines writer (one client per
    partition); any client factory with ``write`` and ``close`` fits.
    """
    use_utc(spark)
    folder = work_folder(spark, "callback")
    rows = read_table(spark, base_dir, "activity").select("aid", "log_time", "astatus")
    write_in_batches(rows, json_lines_factory(folder.replace("file://", "")))
    return spark.read.schema("aid string, log_time long, astatus string").json(folder)


def publish_once(messages: DataFrame, topic_path: str, batch_id: int) -> None:
    """Publish messages with a stable id under their batch; a replayed batch replaces itself."""
    with_id = messages.withColumn("msg_id", F.md5(F.concat_ws("\u0000", "msg_key", "msg_value")))
    append_batch(with_id, topic_path, batch_id)


def exactly_once_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-count messages published, then replayed as after a restart; the topic holds no duplicates."""
    use_utc(spark)
    topic = work_folder(spark, "word-count-topic")
    messages = word_count_messages(count_words(read_table(spark, base_dir, "text_lines")))
    publish_once(messages, topic, 0)
    publish_once(messages, topic, 0)
    return spark.read.parquet(topic).select("msg_id", "msg_key", "msg_value")


def order_summaries(payments: DataFrame) -> DataFrame:
    """Per order number, how many payments it has and their total, as JSON."""
    summary = payments.where(F.col("order_no").isNotNull()).groupBy("order_no").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("total"))
    return summary.select("order_no", F.to_json(F.struct("payments", "total")).alias("value"))


def lookup_values(keys: DataFrame, key: str, store: DataFrame) -> DataFrame:
    """Each row with the ``value`` that the store has for its key, and a ``status``: ok or missing.

    The store is a table with one row per key.  The columns are those of
    :func:`rillet.operators.lookup.async_lookup`, which asks a live store.
    """
    found = keys.join(store.select(key, "value"), on=key, how="left")
    status = F.when(F.col("value").isNotNull(), "ok").otherwise("missing")
    return found.select(*keys.columns, status.alias("status"), "value")


def external_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment record with the summary of its order, looked up by order number."""
    use_utc(spark)
    records = parse_strict(read_table(spark, base_dir, "payment_messages"))
    store = stored(order_summaries(records.dropDuplicates(["kafka_partition", "msg_offset"])), "order-summaries")
    return lookup_values(records.select("kafka_partition", "msg_offset", "order_no"), "order_no", store)


def external_lookup_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same lookup with the results in the order of the records."""
    return external_lookup(spark, base_dir).orderBy("kafka_partition", "msg_offset")


# Reference SQL (DuckDB) stating what the jobs above return.
SIDE_FILE_ENRICH_SQL = """
WITH latest AS (SELECT astyle, label FROM (
  SELECT *, row_number() OVER (PARTITION BY astyle ORDER BY updated_at DESC NULLS LAST, label DESC NULLS LAST,
                                                   owner DESC NULLS LAST) AS rn FROM style_dim) WHERE rn = 1)
SELECT a.aid, a.log_time, a.astyle, latest.label FROM activity a LEFT JOIN latest ON a.astyle = latest.astyle
"""
CALLBACK_SINK_SQL = "SELECT aid, log_time, astatus FROM activity"
EXACTLY_ONCE_PUBLISH_SQL = """
WITH t AS (SELECT unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM text_lines),
c AS (SELECT word, count(*) AS cnt FROM t GROUP BY word),
m AS (SELECT word AS msg_key, '{"word":' || to_json(word) || ',"cnt":' || cnt || '}' AS msg_value FROM c)
SELECT md5(msg_key || chr(0) || msg_value) AS msg_id, msg_key, msg_value FROM m
"""
