"""Batched writers for key-value, document and wide-column stores.

A store is reached through a *client factory*: a picklable callable that
returns an object with ``write(rows: list[dict])`` and ``close()``.  One client
is opened per partition and rows are sent in batches of ``batch_size``.
:class:`JsonLinesClient` is a file-backed client writing one JSON-lines file
per partition attempt, used where no external store is available.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame


class JsonLinesClient:
    """Writes rows as JSON lines to a new file in ``folder`` (one file per task attempt)."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        self._tmp = os.path.join(folder, f".part-{part:05d}-{attempt}-{uuid.uuid4().hex}.tmp")
        self._final = os.path.join(folder, f"part-{part:05d}.jsonl")
        self._fh = open(self._tmp, "w", encoding="utf-8")

    def write(self, rows: list[dict]) -> None:
        for r in rows:
            self._fh.write(json.dumps(r, default=str, ensure_ascii=False) + "\n")

    def close(self) -> None:
        self._fh.close()
        # The last successful attempt of a partition replaces earlier ones.
        os.replace(self._tmp, self._final)


def json_lines_factory(folder: str) -> Callable[[], JsonLinesClient]:
    return lambda: JsonLinesClient(folder)


def write_in_batches(df: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Send every row to a store: one client per partition, rows in batches."""

    def run(rows: Iterable) -> None:
        client = client_factory()
        batch: list[dict] = []
        try:
            for row in rows:
                batch.append(row.asDict(recursive=True))
                if len(batch) >= batch_size:
                    client.write(batch)
                    batch = []
            if batch:
                client.write(batch)
        finally:
            client.close()

    df.foreachPartition(run)


def for_each_row(df: DataFrame, callback: Callable[[dict], None]) -> None:
    """Hand every row (as a dict) to user code on the executors."""
    df.foreach(lambda row: callback(row.asDict(recursive=True)))
