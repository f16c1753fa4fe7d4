"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so dates and window bounds are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep stream state or write intermediate tables put
    them here.  Only a local session with no setting gets a private temporary
    folder; a cluster session without the setting is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rillet-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/rillet/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` reliably (survives executor loss) and cut its lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def tune_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 128 << 20,
                   cores: int | None = None) -> int:
    """Size shuffles for an input of ``input_bytes`` and enable adaptive execution.

    Shuffle partitions are set so that each holds about
    ``target_partition_bytes`` (at least twice the cores, so every core has
    work); adaptive execution then coalesces small partitions and splits
    skewed ones in joins.  Returns the partition count chosen.
    """
    cores = cores or spark.sparkContext.defaultParallelism
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions
