"""The change-record job: activity messages merged into a keyed table, unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans import changes
from rillet.session import use_utc, work_folder
from rillet.sinks.keyed import KeyedTable
from rillet.sinks.tables import append_batch
from rillet.sources.tables import SCHEMAS
from rillet.streaming.runner import file_stream, run_available

WRITER = "activity-upserts"


def account_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", changes.KEY)


def run_upserts(spark: SparkSession, source: str, folder: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Merge the messages that have arrived in ``source`` since the last run with this ``folder``.

    The table lies in ``folder/table``; messages that are not valid change
    records go to ``folder/quarantine`` with their raw payload.  Both take each
    batch once, so a stop at any point loses and repeats nothing.  A field that
    a message lacks never overwrites a stored one, whichever message comes
    first, and a record delivered twice changes nothing.
    """
    table = account_table(spark, folder)

    def store(batch: DataFrame, batch_id: int) -> None:
        records = changes.envelope(batch)
        append_batch(changes.rejected(records).select(*changes.ARRIVAL, "original_json"), f"{folder}/quarantine", batch_id)
        table.apply(changes.change_versions(changes.normalize(records)), changes.merge_versions, WRITER, batch_id)

    run_available(file_stream(spark, source, SCHEMAS["activity_messages"], glob, max_files), f"{folder}/checkpoint", store)


def activity_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed table after merging every valid activity message into an empty one."""
    use_utc(spark)
    folder = work_folder(spark, "activity-upsert")
    run_upserts(spark, base_dir, folder, "activity_messages.parquet")
    return changes.current_values(account_table(spark, folder).read())
