"""Jobs that apply the corpus operators to whole tables; each takes (spark, base_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import (
    clustering, decontamination, divergence, line_dedup, mixing, ngram_join, perplexity, quality, samples, secrets, sharding, token_files, toxicity, warc,
)
from rillet.session import work_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id shards and list, from the files, where each lies and its checksum."""
    docs = _table(spark, base_dir, "documents")
    return token_files.read_tokens(token_files.write_tokens(docs, token_files.token_folder(docs), tokenizer_path()))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, base rules and perplexity band of every document."""
    return perplexity.quality_rules(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return ngram_join.similar_groups(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list the records read back."""
    warc.register(spark)
    folder = work_folder(spark, "archives")
    warc.archive_records(_table(spark, base_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    stored = F.col("payload").isNotNull()
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", warc.page_of("refers_to").alias("refers_to"))


def _scored(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", samples.held_out("doc_id", folds, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, base_dir, "labels"), folds=3, fold=1)
    return _scored(quality.with_quality(docs, model), 3, 1)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, base_dir, "labels"), folds=5, fold=0)
    return _scored(toxicity.with_toxicity(docs, model), 5, 0)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the documents by key, and the shard each would have among nine."""
    placed = sharding.shard_documents(_table(spark, base_dir, "documents").select("doc_id", "text"), 8)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), sharding.jump_shard("doc_id", 9).alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order in which the documents are to be read so that no source dominates: pass, block and place in the block."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents").select("doc_id", "text", "source")).drop("text")
    place = Window.partitionBy("mix_block").orderBy("mix_rank", "doc_id")
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", (F.row_number().over(place) - 1).alias("mix_slot"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return line_dedup.repeated_runs(_table(spark, base_dir, "documents")).drop("text_hash")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents, word for word or with other values."""
    return decontamination.contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with each vector's distance and the spread of its cluster."""
    vectors = clustering.usable_vectors(_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), 64)
    centroids = clustering.fit_centroids(vectors, clusters=16, rounds=3)
    folder = work_folder(spark, "clusters")
    clustering.with_clusters(vectors, centroids).drop("embedding").write.parquet(f"{folder}/vectors")
    placed = spark.read.parquet(f"{folder}/vectors")
    spread = clustering.inertia(placed)
    total = sum(row.inertia for row in spread)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(row.cluster, row.inertia, total, digests[row.cluster]) for row in spread]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def diverging_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language diverge in their word use, and by which terms."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: how many of each sure kind, a digest of those, and the places of all."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    sure = F.filter("spans", lambda s: s["kind"].isin(*secrets.SURE))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.SURE), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
