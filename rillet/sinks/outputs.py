"""Results that are stored before they are returned, as whole tables or one folder per output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.session import work_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in the work folder and return what it holds."""
    path = f"{work_folder(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_apart(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``rows`` in one pass, each value of the column ``output`` to a folder of its own, and return them all.

    Readers of one output, such as late or timed-out rows, open only its folder.
    """
    path = f"{work_folder(rows.sparkSession, name)}/outputs"
    rows.write.partitionBy(output).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
