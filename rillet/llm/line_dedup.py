"""Find and delete passages that repeat earlier ones, by winnowing over line hashes.

A passage is a run of whole lines with at least ``MIN_WORDS`` words together.
From every line on, and back from every line, the shortest run with that many
words is a window, and the smallest line hash in it is its fingerprint.  Two
documents that share a passage have the same windows and fingerprints inside
it, whatever surrounds it, so comparing places with equal fingerprints misses
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import work_folder

MIN_WORDS = 50
_DOC = ["id", "copy"]


def _windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """The windows that begin and that end at each line, with fingerprint and a hash of all their lines."""
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    lines = split.select(*_DOC, "line", F.xxhash64(F.rtrim("text")).alias("hash"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).where("words > 0")
    lines = lines.repartition(*_DOC).dropDuplicates([*_DOC, "line"])
    so_far = Window.partitionBy(_DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("end", F.sum("words").over(so_far)).withColumn("begin", F.col("end") - F.col("words"))

    def window(frame: Window, kind: int) -> Column:
        return F.struct(
            F.min("hash").over(frame).alias("print"), F.xxhash64(F.lit(kind), F.collect_list("hash").over(frame)).alias("key"),
            F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
            F.min("begin").over(frame).alias("begin"), F.max("end").over(frame).alias("end"))

    ahead = Window.partitionBy(_DOC).orderBy("begin").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(_DOC).orderBy("end").rangeBetween(1 - min_words, 0)
    both = lines.select(*_DOC, window(ahead, 0).alias("ahead"), window(behind, 1).alias("behind"))
    return both.select(*_DOC, F.inline(F.array("ahead", "behind"))).where(F.col("end") - F.col("begin") >= min_words)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur earlier: in a document with a smaller id, or further up in the same one.

    Returns ``id_col``, ``first_line`` and ``last_line`` (from 0), ``words``
    and ``source_id``, the first document that has the passage's beginning.
    Passages that overlap or touch are one run, so a run may continue several
    sources.  Blank lines and spaces at line ends don't count.  Null and empty
    texts have no passages.  Rows with equal id and text count as one document.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "line-dedup")
    _windows(docs, id_col, text_col, min_words).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    shared = windows.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    matched = windows.join(shared, "print")
    place = F.struct("id", "copy", "first")
    earliest = matched.groupBy("key").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = matched.join(earliest, "key").where(place > F.col("source"))

    # Windows that follow each other extend a match in both directions up to where the texts part.
    before = Window.partitionBy(_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(True)).cast("int")
    runs = later.withColumn("opens", opens).withColumn("run", F.sum("opens").over(upto)).groupBy(*_DOC, "run").agg(
        F.min("first").alias("first_line"), F.max("last").alias("last_line"), (F.max("end") - F.min("begin")).alias("words"),
        F.min_by("source.id", "first").alias("source_id"))
    return runs.select(F.col("id").alias(id_col), F.col("copy").alias("text_hash"), "first_line", "last_line", "words", "source_id")


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every passage that occurs earlier from the texts; all rows and other columns stay.

    A document that is all repetition keeps an empty text.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy(F.col(id_col).alias("_rillet_id"), F.col("text_hash").alias("_rillet_copy")).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("_rillet_runs"))
    found = docs.join(runs, F.col(id_col).eqNullSafe(F.col("_rillet_id")) & (F.xxhash64(text_col) == F.col("_rillet_copy")), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.exists("_rillet_runs", lambda r: i.between(r["first_line"], r["last_line"])))
    text = F.when(F.col("_rillet_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return found.withColumn(text_col, text).select(*docs.columns)
