"""Change-record ETL for account activity: envelopes, normalisation, merges, upserts.

Raw topic records (``activity_messages``) carry JSON payloads.  Records are
identified by ``(kafka_partition, msg_offset)``; a redelivered copy shares
that pair and counts once where a job says so.  The field mapping of the
``pojo`` table renames JSON keys, reads numbers leniently and derives two
instants from Asia/Shanghai wall-clock text.

All per-key merges are single aggregates (``max_by`` / ``min_by``) that reduce
rows before the shuffle, so a hot key costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import messages as M
from rillet.functions.times import SHANGHAI, local_text_to_instant
from rillet.operators.windows import tumbling_aggregate
from rillet.session import use_utc
from rillet.sinks.outputs import stored_apart
from rillet.sources.tables import read_table

EVENT_TYPE = "INSERT"
TABLE_NAME = "pojo"

# Field mapping of the 'pojo' table: output column -> (JSON key, type).
POJO_MAPPING = {
    "aid": ("aid", "string"),
    "astyle": ("astyle", "string"),
    "aname": ("aname", "string"),
    "log_time": ("logTime", "bigint"),
    "energy": ("energy", "decimal(15,2)"),
    "age": ("age", "int"),
    "astatus": ("astatus", "string"),
    "create_time": ("createTime", "string"),
    "update_time": ("updateTime", "string"),
}
TABLE_MAPPINGS = {TABLE_NAME: POJO_MAPPING}
KEY = ["aid", "astyle", "astatus", "ts_create_time"]
RECORD = ["kafka_partition", "msg_offset"]
ARRIVAL = ["ingest_ts", "kafka_partition", "msg_offset"]


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "activity_messages")


def unique_records(messages: DataFrame) -> DataFrame:
    """One row per ``(kafka_partition, msg_offset)``; redelivered copies are identical."""
    return messages.dropDuplicates(RECORD)


def envelope(
    messages: DataFrame, event_type: str = EVENT_TYPE, table: str = TABLE_NAME, as_written: bool = False
) -> DataFrame:
    """Wrap each record as a change record: type, table, original text and field map.

    With ``as_written`` the map holds text, with numbers exactly as the payload
    writes them; otherwise it holds typed values, as :func:`normalize` reads them.
    """
    with_fields = messages.withColumn("fields", M.fields_as_written("payload")) if as_written else M.with_fields(messages)
    return with_fields.select(
        *RECORD, F.lit(event_type).alias("event_type"), F.lit(table).alias("table_name"),
        F.col("payload").alias("original_json"), "fields", "ingest_ts",
    )


def change_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw activity message wrapped as a change record."""
    return envelope(_messages(spark, base_dir), as_written=True).drop("ingest_ts")


def valid_change(fields: Column, mapping=POJO_MAPPING) -> Column:
    """A JSON object with a non-empty string ``aid`` whose present values read as their types."""
    aid = M.field(fields, "aid")
    return M.all_readable(fields, mapping) & M.is_text(fields, "aid") & (aid != "")


def normalize(changes: DataFrame, mapping=POJO_MAPPING) -> DataFrame:
    """Typed, renamed columns of valid change records, with the two derived instants.

    ``changes`` holds an envelope (``fields``, ``original_json``); records of
    tables other than the mapping's, and invalid records, are left out.
    """
    valid = changes.where(valid_change(F.col("fields"), mapping))
    typed = valid.select("*", *M.typed_fields(F.col("fields"), mapping))
    return typed.withColumn("ts_create_time", local_text_to_instant("create_time", SHANGHAI)).withColumn(
        "ts_update_time", local_text_to_instant("update_time", SHANGHAI)
    )


def rejected(changes: DataFrame, mapping=POJO_MAPPING) -> DataFrame:
    """Quarantine: records that are not valid change records, with their raw payload."""
    return changes.where(~F.coalesce(valid_change(F.col("fields"), mapping), F.lit(False)))


NORMALIZED = [*RECORD, *POJO_MAPPING, "ts_create_time", "ts_update_time"]


def change_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed activity change records from the raw messages (invalid ones left out)."""
    out = normalize(envelope(_messages(spark, base_dir)))
    return out.select(*NORMALIZED)


def lenient_ingest(messages: DataFrame, mapping=POJO_MAPPING) -> DataFrame:
    """Every record with status 'ok' and typed values, or 'rejected' with the raw payload."""
    fields = F.col("fields")
    ok = M.all_readable(fields, mapping)
    typed = [F.when(ok, c).alias(n) for c, n in zip(M.typed_fields(fields, mapping), mapping)]
    return M.with_fields(messages).select(
        *RECORD, F.when(ok, "ok").otherwise("rejected").alias("status"), *typed,
        F.when(~ok, F.col("payload")).alias("raw"),
    )


def json_ingest_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw activity messages parsed leniently; rejected ones go to an output of their own, the quarantine."""
    return stored_apart(lenient_ingest(_messages(spark, base_dir)), "status", "ingested-messages")


def quarantine(ingested: DataFrame) -> DataFrame:
    """The rejected rows of :func:`lenient_ingest`, for the quarantine output."""
    return ingested.where(F.col("status") == "rejected").select(*RECORD, "raw")


def _arrival_rank() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def first_per_key(normalized: DataFrame) -> DataFrame:
    """Insert-if-absent: the first valid message of each key, stored whole."""
    cols = list(POJO_MAPPING) + ["ts_create_time"]
    packed = F.struct(*[F.col(c) for c in cols])
    first = normalized.groupBy(*KEY).agg(F.min_by(packed, _arrival_rank()).alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity messages loaded so that the first message per key wins."""
    normalized = normalize(envelope(unique_records(_messages(spark, base_dir))))
    return first_per_key(normalized)


#: Columns of the keyed table, each with the message key whose presence lets it be overwritten.
UPSERTED = {out: key for out, (key, _) in POJO_MAPPING.items() if out not in KEY} | {"ts_update_time": "updateTime"}


def change_versions(normalized: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The changes as rows of a keyed table that can be merged in any order.

    Each column holds the value that a message gave it and ``at``, the place of
    that message in arrival order.  It is null where the message lacks the
    field; a JSON null is a value.
    """
    run_time = F.current_timestamp() if run_time is None else run_time
    versions = [F.when(M.present(F.col("fields"), key), F.struct(_arrival_rank().alias("at"), F.col(out).alias("value"))).alias(out)
                for out, key in UPSERTED.items()]
    return merge_versions(normalized.select(*KEY, *versions, run_time.alias("sys_create_time"), run_time.alias("sys_update_time")))


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per key with the newest version of every column, the first creation and the last update time."""
    return rows.groupBy(*KEY).agg(*(F.max(c).alias(c) for c in UPSERTED), F.min("sys_create_time").alias("sys_create_time"),
                                  F.max("sys_update_time").alias("sys_update_time"))


def current_values(rows: DataFrame) -> DataFrame:
    """The keyed table as its readers see it, without arrival places."""
    values = {c: F.col(f"{c}.value").alias(c) for c in UPSERTED}
    columns = [*POJO_MAPPING, "ts_create_time", "ts_update_time", "sys_create_time", "sys_update_time"]
    return rows.select(*(values.get(c, F.col(c)) for c in columns))


def latest_merge_of(activity: DataFrame) -> DataFrame:
    """One current record per account: per column, the newest non-null value.

    Newer means a later ``update_time`` (Shanghai wall clock; unreadable or
    null counts as oldest), then a later arrival.
    """
    version = local_text_to_instant("update_time", SHANGHAI)
    cols = ["astyle", "aname", "log_time", "energy", "age", "tt", "astatus", "create_time", "update_time"]
    ranked = activity.select(
        "aid", *cols, F.struct(version.isNotNull().alias("v_ok"), version.alias("v"), F.col("ingest_ts")).alias("_rank")
    )
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("_rank", F.col(c)))).alias(c) for c in cols]
    return ranked.groupBy("aid").agg(*aggs)


def latest_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current record per account from out-of-order activity events."""
    use_utc(spark)
    return latest_merge_of(read_table(spark, base_dir, "activity"))


UNION_MAPPING = {
    "aid": ("aid", "string"), "astyle": ("astyle", "string"), "log_time": ("logTime", "bigint"),
    "energy": ("energy", "decimal(15,2)"), "astatus": ("astatus", "string"),
}


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object with readable log time and energy."""
    fields = F.col("fields")
    ok = M.all_readable(fields, UNION_MAPPING)
    return M.with_fields(messages).where(ok).select(*RECORD, *M.typed_fields(fields, UNION_MAPPING))


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed activity rows and parsed activity messages as one record set, duplicates kept."""
    use_utc(spark)
    cols = ["aid", "astyle", "log_time", "energy", "astatus"]
    act = read_table(spark, base_dir, "activity").select(F.lit("activity").alias("source"), *cols)
    msgs = parsed_messages(_messages(spark, base_dir)).select(F.lit("messages").alias("source"), *cols)
    return act.unionByName(msgs)


def stream_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per style and 10-second window over the typed and raw activity inputs merged.

    The final (batch) result of the continuous job in
    :mod:`rillet.streaming.activity`, where both streams are merged before
    one windowed aggregation and no row is dropped as late.
    """
    use_utc(spark)
    cols = ["astyle", "log_time", "energy"]
    act = read_table(spark, base_dir, "activity").select(*cols)
    msgs = parsed_messages(unique_records(_messages(spark, base_dir))).where(F.col("log_time").isNotNull()).select(*cols)
    merged = act.unionByName(msgs).withColumn("_t", F.col("log_time") * F.lit(1000))
    out = tumbling_aggregate(
        merged, "_t", "10 seconds", ["astyle"],
        {"sum_energy": ("sum", "energy"), "_n": ("count", "energy"), "cnt": ("count", "*")},
    )
    out = out.withColumn("sum_energy", F.when(F.col("_n") > 0, F.col("sum_energy")))
    return out.select("astyle", "window_start", "sum_energy", "cnt")


# Reference SQL (DuckDB) stating what the jobs above return.
_PARSED = """
p AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj FROM activity_messages),
j AS (SELECT kafka_partition, msg_offset, ingest_ts, CAST(payload AS JSON) AS js, payload FROM p WHERE is_obj),
t AS (SELECT kafka_partition, msg_offset, ingest_ts, payload,
             js->>'$.aid' AS aid, js->>'$.astyle' AS astyle, js->>'$.aname' AS aname,
             js->>'$.logTime' AS lt_txt, js->>'$.energy' AS en_txt, js->>'$.age' AS age_txt,
             js->>'$.astatus' AS astatus, js->>'$.createTime' AS create_time, js->>'$.updateTime' AS update_time,
             json_type(js, '$.aid') AS aid_type
      FROM j),
v AS (SELECT *, CAST(TRY_CAST(lt_txt AS DECIMAL(38,10)) AS BIGINT) AS log_time,
             TRY_CAST(TRY_CAST(en_txt AS DECIMAL(38,10)) AS DECIMAL(15,2)) AS energy,
             TRY_CAST(TRY_CAST(age_txt AS DECIMAL(38,10)) AS INTEGER) AS age
      FROM t),
ok AS (SELECT *, (lt_txt IS NULL OR log_time IS NOT NULL) AND (en_txt IS NULL OR energy IS NOT NULL)
                 AND (age_txt IS NULL OR age IS NOT NULL) AS readable FROM v)
"""
_SHANGHAI = """timezone('Asia/Shanghai', TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S.%g'))"""
CHANGE_NORMALIZE_SQL = f"""
WITH {_PARSED}
SELECT kafka_partition, msg_offset, aid, astyle, aname, log_time, energy, age, astatus, create_time, update_time,
       {_SHANGHAI.format(c='create_time')} AS ts_create_time, {_SHANGHAI.format(c='update_time')} AS ts_update_time
FROM ok WHERE readable AND aid_type = 'VARCHAR' AND aid <> ''
"""
JSON_INGEST_LENIENT_SQL = f"""
WITH {_PARSED}
SELECT m.kafka_partition, m.msg_offset, CASE WHEN coalesce(ok.readable, false) THEN 'ok' ELSE 'rejected' END AS status,
       ok.aid, ok.astyle, ok.aname, ok.log_time, ok.energy, ok.age, ok.astatus, ok.create_time, ok.update_time,
       CASE WHEN coalesce(ok.readable, false) THEN NULL ELSE m.payload END AS raw
FROM activity_messages m LEFT JOIN (SELECT DISTINCT ON (kafka_partition, msg_offset) * FROM ok WHERE readable) ok
  ON ok.kafka_partition = m.kafka_partition AND ok.msg_offset = m.msg_offset AND ok.payload IS NOT DISTINCT FROM m.payload
"""
INSERT_IF_ABSENT_SQL = f"""
WITH {_PARSED},
n AS (SELECT DISTINCT ON (kafka_partition, msg_offset) *, {_SHANGHAI.format(c='create_time')} AS ts_create_time
      FROM ok WHERE readable AND aid_type = 'VARCHAR' AND aid <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY aid, astyle, astatus, ts_create_time
                                  ORDER BY ingest_ts, kafka_partition, msg_offset) AS rn FROM n)
SELECT aid, astyle, aname, log_time, energy, age, astatus, create_time, update_time, ts_create_time FROM r WHERE rn = 1
"""
LATEST_MERGE_SQL = """
WITH v AS (SELECT *, timezone('Asia/Shanghai', TRY_STRPTIME(update_time, '%Y-%m-%d %H:%M:%S.%g')) AS ver FROM activity)
SELECT aid,
""" + ",\n".join(
    f"  arg_max({c}, (ver IS NOT NULL, coalesce(ver, TIMESTAMPTZ '1970-01-01 00:00:00+00'), ingest_ts, {c})) "
    f"FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["astyle", "aname", "log_time", "energy", "age", "tt", "astatus", "create_time", "update_time"]
) + "\nFROM v GROUP BY aid"
UNION_ALL_SQL = f"""
WITH {_PARSED}
SELECT 'activity' AS source, aid, astyle, log_time, energy, astatus FROM activity
UNION ALL
SELECT 'messages', aid, astyle, log_time, energy, astatus FROM ok
WHERE (lt_txt IS NULL OR log_time IS NOT NULL) AND (en_txt IS NULL OR energy IS NOT NULL)
"""
STREAM_UNION_SQL = f"""
WITH {_PARSED},
m AS (SELECT DISTINCT ON (kafka_partition, msg_offset) astyle, log_time, energy FROM ok
      WHERE (lt_txt IS NULL OR log_time IS NOT NULL) AND (en_txt IS NULL OR energy IS NOT NULL) AND log_time IS NOT NULL),
a AS (SELECT astyle, log_time, energy FROM activity UNION ALL SELECT * FROM m)
SELECT astyle, to_timestamp((log_time // 10000) * 10) AS window_start, CAST(sum(energy) AS DECIMAL(25,2)) AS sum_energy,
       count(*) AS cnt
FROM a GROUP BY astyle, log_time // 10000
"""
