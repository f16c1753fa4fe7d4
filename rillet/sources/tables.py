"""Fixed schemas of the source tables and a reader that applies them.

Nothing here infers a schema: every table is read with its declared
``StructType`` so that a changed file fails loudly instead of silently
retyping a column.  Parquet scans keep predicate pushdown and column pruning;
callers select the columns they need and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampType(), T.DateType()
ENERGY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Movie ratings file: rated_at is epoch seconds.
    "ratings": _schema(("user_id", _L), ("item_id", _L), ("rating", _L), ("rated_at", _L)),
    # Typed account activity; log_time is epoch milliseconds.
    "activity": _schema(
        ("aid", _S), ("astyle", _S), ("aname", _S), ("log_time", _L), ("energy", ENERGY),
        ("age", _I), ("tt", _DATE), ("astatus", _S), ("create_time", _S), ("update_time", _S),
        ("ingest_ts", _TS),
    ),
    # Raw topic records carrying JSON activity payloads.
    "activity_messages": _schema(
        ("kafka_partition", _I), ("msg_offset", _L), ("msg_key", _S), ("ingest_ts", _TS), ("payload", _S),
    ),
    "rack_events": _schema(
        ("event_id", _L), ("rack_id", _I), ("kind", _S), ("temperature", _D), ("voltage", _D), ("event_ts", _TS),
    ),
    "logins": _schema(
        ("login_id", _L), ("user_id", _S), ("ip", _S), ("login_type", _S), ("weight", _I), ("login_ts", _TS),
    ),
    "grades": _schema(("name", _S), ("grade", _I), ("ts", _TS)),
    "salaries": _schema(("name", _S), ("salary", _I), ("ts", _TS)),
    "payment_messages": _schema(("kafka_partition", _I), ("msg_offset", _L), ("ingest_ts", _TS), ("payload", _S)),
    "text_lines": _schema(("line_id", _L), ("arrival_ts", _TS), ("line", _S)),
    "room_readings": _schema(("reading_id", _L), ("room", _S), ("temperature", _D), ("reading_ts", _TS)),
    "style_dim": _schema(("astyle", _S), ("label", _S), ("owner", _S), ("updated_at", _TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one source table as a file stream with its fixed schema.

    New files landing in the table's folder (or a folder named like the table)
    arrive as micro-batches; ``max_files`` bounds the files per trigger.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(base_dir, name))
