"""Reading a topic's records from given offsets, each once, however late a copy or a whole partition is."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StructField, StructType

#: Offsets of a partition whose delivery is noted together, one bit each.
BLOCK = 1 << 16


class DeliveredOffsets(StatefulProcessor):
    """Passes on the first record of every offset and remembers which offsets of a block were delivered.

    A block that is complete compresses to a few dozen bytes, so what is kept
    stays far below the records delivered and needs no time limit.
    """

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.delivered = handle.getValueState("delivered", StructType([StructField("bits", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BLOCK, dtype=bool)
        if self.delivered.exists():
            seen = np.unpackbits(np.frombuffer(zlib.decompress(self.delivered.get()[0]), np.uint8)).astype(bool)
        for batch in rows:
            place = batch["msg_offset"].to_numpy() % BLOCK
            first = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
            seen[place] = True
            if first.any():
                yield batch.loc[first, self.columns]
        self.delivered.update((zlib.compress(np.packbits(seen).tobytes()),))

    def close(self) -> None:
        pass


def from_offsets(records: DataFrame, start_offsets: Mapping[int, int], default_start: int = 0) -> DataFrame:
    """Records at or after their partition's start offset, one per partition and offset.

    Which offsets were delivered is state, so neither a copy that comes days
    later nor a partition that lags behind the others changes the result.  Run
    the result with ``run_available(..., state_store=ROCKSDB)``.
    """
    start: Column = F.lit(default_start)
    for part, offset in sorted(start_offsets.items()):
        start = F.when(F.col("kafka_partition") == part, F.lit(offset)).otherwise(start)
    columns = ["kafka_partition", "msg_offset", "ingest_ts", "payload"]
    kept = records.where(F.col("msg_offset") >= start).select(*columns, F.floor(F.col("msg_offset") / BLOCK).alias("block"))
    return kept.groupBy("kafka_partition", "block").transformWithStateInPandas(
        DeliveredOffsets(columns), records.select(*columns).schema, "Append", "None")
