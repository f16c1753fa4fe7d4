"""Folders on any file system that Spark can reach: listing, copying and removing."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = hadoop_path(spark, path)
    return bool(fs.exists(place))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, place = hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(place)] if fs.exists(place) else []


def make(spark: SparkSession, path: str) -> None:
    fs, place = hadoop_path(spark, path)
    fs.mkdirs(place)


def _arrow_path(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy all files below ``source``; the executors copy them, the driver only lists their names."""
    fs, place = hadoop_path(spark, source)
    root, found, names = fs.makeQualified(place).toString(), fs.listFiles(place, True), []
    while found.hasNext():
        names.append((found.next().getPath().toString()[len(root):],))
    goal = fs.makeQualified(hadoop_path(spark, target)[1]).toString()

    def copy_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["name"]:
                (a, old), (b, new) = _arrow_path(root + name), _arrow_path(goal + name)
                b.create_dir(new.rpartition("/")[0], recursive=True)
                pafs.copy_files(old, new, source_filesystem=a, destination_filesystem=b)
            yield batch

    files = spark.createDataFrame(names, "name string")
    files.repartition(max(1, min(len(names), 4 * spark.sparkContext.defaultParallelism))).mapInPandas(copy_each, "name string").count()
