"""Console output for inspection: a batch preview or a streaming console sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows (only those rows reach the driver)."""
    df.show(n, truncate=False)


def console_stream(df: DataFrame, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Print every micro-batch of a streaming DataFrame; returns the running query."""
    return (
        df.writeStream.format("console").option("truncate", False).option("checkpointLocation", checkpoint)
        .outputMode(output_mode).start()
    )
