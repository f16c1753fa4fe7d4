"""Labelled training samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a classifier is fitted on; larger label tables are sampled by a hash of the id.
SAMPLE_ROWS = 15_000


def held_out(id_col: str, folds: int, fold: int):
    """Whether an id belongs to the fold that training never sees, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, folds: int, fold: int, rows: int = SAMPLE_ROWS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text and label (0 or 1) of at most ``rows`` labelled documents outside the held-out fold.

    The sample is the ``rows`` labels whose ids have the smallest hashes, so it
    is the same on every run.  Labels with a null id or label are left out.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out("id", folds, fold))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "label").limit(rows).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
