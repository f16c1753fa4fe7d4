"""Batch appends to Parquet tables that a replay leaves as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.sinks import folders


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch under ``batch_id=<n>``; replaying a committed batch id writes nothing.

    A streaming micro-batch replayed after a restart carries the same rows,
    so a batch folder that already holds a ``_SUCCESS`` marker is kept as is;
    the batch is still read, since a stateful query saves its state that way.
    Only an unfinished folder of this batch id (a failed attempt) is rewritten.
    """
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    if folders.exists(df.sparkSession, f"{target}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.mode("overwrite").parquet(target)
