"""SQL over streams: a streaming DataFrame named as a view and queried in Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_stream(stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``stream`` as ``view`` and return ``query`` over it (a streaming DataFrame)."""
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query)


STYLE_MINMAX_QUERY = """
SELECT astyle, window.start AS time_start, window.end AS time_end,
       max(energy) AS max_energy, min(energy) AS min_energy
FROM {view}
WHERE event_ts < timestamp_seconds(253370764800)
GROUP BY astyle, window(event_ts, '10 seconds')
"""
