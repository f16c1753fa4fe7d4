"""Concurrent lookups in an external store, one client per partition.

Each partition opens one client and keeps at most ``max_in_flight`` requests
running on a thread pool; a request that takes longer than ``timeout_s`` is
reported with status ``timeout`` and a failing one with ``error`` (the row is
kept, never dropped).  Results come back in completion order, or in input
order with ``ordered=True``.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def async_lookup(
    df: DataFrame,
    key: str,
    client_factory: Callable[[], object],
    max_in_flight: int = 100,
    timeout_s: float = 120.0,
    ordered: bool = False,
) -> DataFrame:
    """``df`` plus ``status`` (ok, missing, timeout, error) and ``value`` from ``client.get(key)``."""
    schema = T.StructType(
        df.schema.fields + [T.StructField("status", T.StringType()), T.StructField("value", T.StringType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pool = cf.ThreadPoolExecutor(max_workers=max_in_flight)
        try:
            for batch in batches:
                keys = batch[key].tolist()
                futures = [pool.submit(client.get, k) for k in keys]
                status, value = [None] * len(keys), [None] * len(keys)
                order = list(range(len(keys))) if ordered else _completion_order(futures, timeout_s)
                for i in order:
                    try:
                        v = futures[i].result(timeout=timeout_s)
                        status[i], value[i] = ("ok", v) if v is not None else ("missing", None)
                    except cf.TimeoutError:
                        status[i] = "timeout"
                    except Exception:
                        status[i] = "error"
                out = batch.assign(status=status, value=value)
                yield out.iloc[order]
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            client.close()

    return df.mapInPandas(run, schema)


def _completion_order(futures, timeout_s: float):
    index = {f: i for i, f in enumerate(futures)}
    done = []
    try:
        for f in cf.as_completed(futures, timeout=timeout_s):
            done.append(index[f])
    except cf.TimeoutError:
        pass
    seen = set(done)
    return done + [i for i in range(len(futures)) if i not in seen]
