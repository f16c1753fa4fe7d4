"""Prepare a training corpus from raw documents in five stages.

Toxic documents go, then all but one of every group of similar documents, then
documents that hold benchmark items.  The rest is mixed so that no source
dominates, and written as token ids.  Each stage reads what the one before it
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, mixing, ngram_join, token_files, toxicity
from rillet.llm.queries import tokenizer_path
from rillet.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below the toxicity threshold by a model of the labelled ones."""
    source = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = toxicity.train(source, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, score_col="_rillet_toxicity").where(F.col("_rillet_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones, and one of equal rows.

    Rows are told apart by id and text, so a text of its own stays even if its
    id is used again for a copy.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    groups = ngram_join.similar_groups(docs.select(key.alias("_rillet_key"), "text"), id_col="_rillet_key")
    others = groups.where("component_id <> _rillet_key").select("_rillet_key").distinct()
    kept = docs.withColumn("_rillet_key", key).join(others, "_rillet_key", "left_anti")
    return kept.dropDuplicates(["_rillet_key"]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark items."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, as their target weight asks; none is left out."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-id shards and list where each lies."""
    return token_files.read_tokens(token_files.write_tokens(docs, token_files.token_folder(docs), tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram similarity", drop_similar),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix),
    ("token ids", write_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the result of each."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
