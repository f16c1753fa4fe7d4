"""Event-time lateness replayed in batch.

A stream with bounded disorder ``delay`` has, when a row arrives, the
watermark ``max(event time of all earlier arrivals) - delay``.  Replaying a
table in arrival order gives every row that watermark exactly.  The running
maximum over the global arrival order is computed in two levels (per chunk of
arrival sequence numbers, then across chunk maxima), so no step gathers the
whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.times import col
from rillet.operators import scan

SEQ_CHUNK = 1 << 20


def with_watermark(
    df: DataFrame, seq: str, event_ts: str, delay_us: int, name: str = "watermark", chunk_width: int = SEQ_CHUNK
) -> DataFrame:
    """Add the watermark each row sees on arrival (null for the first row).

    ``seq`` is the arrival order (unique); the watermark is the largest
    ``event_ts`` among rows with a smaller ``seq``, minus ``delay_us``.
    """
    seen = scan.keyed_scan(
        df, [], [seq], scan.id_chunks(seq, chunk_width), [scan.max_before("_max_seen", F.unix_micros(col(event_ts)))]
    )
    return seen.withColumn(name, F.col("_max_seen") - F.lit(delay_us)).drop("_max_seen")


def window_is_late(window_end_us: Column, watermark_us: Column, lateness_us: int = 0) -> Column:
    """A window has closed for a row when ``window_end + lateness <= watermark``."""
    return F.coalesce(window_end_us + F.lit(lateness_us) <= watermark_us, F.lit(False))
