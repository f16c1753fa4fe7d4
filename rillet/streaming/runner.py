"""Shared plumbing for the continuous jobs.

*End of input.*  An event-time window is final once the watermark passes its
end, and the watermark only moves with newer data, so the last windows of an
input stay open.  :func:`run_job` publishes them without giving up on later
data: after the job has stored its final results, a copy of its checkpoint is
run on with an end-of-input row, whose event time lies far in the future.  What
the copy emits is kept apart and holds until the job itself has gone on.  The
job's own checkpoint never sees that row.

The row comes from a control folder that the job reads as a second stream.  It
is removed right after the watermark by :func:`before_end`, a predicate on the
event-time column: Catalyst keeps such a predicate above the watermark, while
other filters may be pushed below it into the scan, so the row's other fields
are chosen to pass the job's ordinary filters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.session import use_utc, work_folder
from rillet.sinks import folders
from rillet.sinks.tables import append_batch
from rillet.sources.tables import SCHEMAS

END_OF_INPUT_SECONDS = 253_370_764_800  # 9999-01-01T00:00:00Z
END_OF_INPUT = dt.datetime.fromtimestamp(END_OF_INPUT_SECONDS, dt.timezone.utc)

BatchWriter = Callable[[DataFrame, int], None]


def before_end(ts_col: str) -> Column:
    """Rows earlier than the end-of-input time (drops the end-of-input row)."""
    return F.col(ts_col) < F.timestamp_seconds(F.lit(END_OF_INPUT_SECONDS))


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files landing in ``path`` as a stream with a fixed schema.

    With ``glob``, only what has this name in ``path`` is read, be it one file
    or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        # Spark takes a plain path for a folder; a pattern may also name a file.
        path = f"{path.rstrip('/')}/{glob[:-1]}[{glob[-1]}]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def start(df: DataFrame, checkpoint: str, on_batch: BatchWriter, trigger: Mapping, state_store: str | None = None) -> StreamingQuery:
    """Start a query with its own state store provider; the session's setting is restored afterwards.

    The custom stateful processors need ``ROCKSDB``.
    """
    spark = df.sparkSession
    previous = spark.conf.get(_PROVIDER, None)
    if state_store:
        spark.conf.set(_PROVIDER, state_store)
    try:
        return df.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        if state_store and previous is None:
            spark.conf.unset(_PROVIDER)
        elif state_store:
            spark.conf.set(_PROVIDER, previous)


def run_available(df: DataFrame, checkpoint: str, on_batch: BatchWriter, state_store: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop (state is kept)."""
    query = start(df, checkpoint, on_batch, {"availableNow": True}, state_store)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def idempotent_append(out_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` writer that stores each batch under its id (a replay replaces it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        append_batch(rows, out_path, batch_id)

    return write


def input_stream(spark: SparkSession, source: str, table: str, control: str, glob: str | None = None) -> DataFrame:
    """A table's files in ``source`` as a stream, with the end-of-input rows of the job's control folder."""
    schema = SCHEMAS[table]
    return file_stream(spark, source, schema, glob).unionByName(file_stream(spark, f"{control}/{table}", schema))


def run_job(
    spark: SparkSession, folder: str, ends: Mapping[str, Mapping], build: Callable[[str], DataFrame],
    writer: Callable[[str], BatchWriter] = idempotent_append, finish: bool = True, state_store: str | None = None,
    at_end: Callable[[SparkSession, str], None] | None = None,
) -> None:
    """Process the input available now; with ``finish`` also publish the windows that are still open.

    ``build`` makes the streaming query from a control folder, ``ends`` gives
    the fields of each input table's end-of-input row, and ``writer`` makes the
    batch writer for an output path; ``at_end`` may add to the output of the
    windows that were open.  Run it again with the same ``folder`` to
    go on with data that arrived since.  :func:`read_output` reads the results.
    """
    control, checkpoint = f"{folder}/control", f"{folder}/checkpoint"
    for table in ends:
        folders.make(spark, f"{control}/{table}")
    run_available(build(control), checkpoint, writer(f"{folder}/final"), state_store=state_store)
    if not finish:
        return
    done = max((int(n) for n in folders.children(spark, f"{checkpoint}/commits") if n.isdigit()), default=-1)
    if _open_results(spark, folder, done):
        return
    trial = f"{folder}/closing-{uuid.uuid4().hex[:12]}"
    folders.copy(spark, checkpoint, f"{trial}/checkpoint")
    for table, values in ends.items():
        row = {f.name: values.get(f.name) for f in SCHEMAS[table].fields}
        spark.createDataFrame([row], SCHEMAS[table]).write.parquet(f"{trial}/control/{table}")
    run_available(build(f"{trial}/control"), f"{trial}/checkpoint", writer(f"{trial}/out"), state_store=state_store)
    if at_end:
        at_end(spark, f"{trial}/out")
    folders.make(spark, f"{folder}/open/{done}/{trial.rpartition('/')[2]}")


def _open_results(spark: SparkSession, folder: str, done: int) -> str | None:
    """What was published of the windows open after batch ``done``; only complete results are listed there."""
    trials = folders.children(spark, f"{folder}/open/{done}")
    return f"{folder}/{min(trials)}/out" if trials else None


def read_output(spark: SparkSession, folder: str, columns: list[str], part: str = "") -> DataFrame:
    """The rows a continuous job stored: final ones, and those of open windows if nothing has come in since.

    ``part`` names one of several outputs.
    """
    final = f"{folder}/final/{part}".rstrip("/")
    done = max(int(n.partition("=")[2]) for n in folders.children(spark, final) if n.startswith("batch_id="))
    still_open = _open_results(spark, folder, done)
    rows = spark.read.parquet(final).select(*columns)
    return rows.union(spark.read.parquet(f"{still_open}/{part}".rstrip("/")).select(*columns)) if still_open else rows


def run_whole(spark: SparkSession, name: str, run: Callable[[str], None], columns: list[str], part: str = "") -> DataFrame:
    """Run a continuous job in a folder of its own to the end of its input, and return its results."""
    use_utc(spark)
    folder = work_folder(spark, name)
    run(folder)
    return read_output(spark, folder, columns, part)
