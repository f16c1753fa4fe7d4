"""Audit how far the word use of a corpus's sources diverges within each language.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.
A term's share in a source is smoothed, so that unseen terms count too, and
given in whole billionths; two sources diverge by the sum of
``(p - q)**2 / q`` over all terms of the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.wordhash import slices, text_buffers, word_bounds
from rillet.session import work_folder

MIN_DOCS = 3
TOP_TERMS = 200
BILLION = 10**9

_TERM_BYTES = np.arange(256) >= 0x80
_LOWER = np.arange(256, dtype=np.uint8)
for _first, _last in (b"az", b"AZ"):
    _TERM_BYTES[_first:_last + 1] = True
_LOWER[65:91] += 32

_CELLS = 1 << 22


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Every term of the texts in order, and the row that each stands in."""
    raw, offsets = text_buffers(texts)
    begins, ends = word_bounds(raw, offsets, _TERM_BYTES)
    letters = _LOWER[raw[_TERM_BYTES[raw]]]
    bounds = np.concatenate([[0], np.cumsum(ends - begins)])
    terms = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    return np.searchsorted(offsets, begins, side="right") - 1, terms.dictionary_encode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for a few megabytes of text at a time."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            rows, terms = _terms(part.column("text"))
            width = max(len(terms.dictionary), 1)
            once, times = np.unique(rows * width + terms.indices.to_numpy(), return_counts=True)
            langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            keys, place = np.unique(group[once // width] * width + once % width, return_inverse=True)
            count, docs = np.zeros(len(keys), np.int64), np.bincount(place, minlength=len(keys))
            np.add.at(count, place, times)
            lang, source = np.divmod(keys // width, len(sources.dictionary))
            yield pa.record_batch(
                [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                 terms.dictionary.take(pa.array(keys % width)).cast(pa.string()), pa.array(count), pa.array(docs)],
                ["lang", "source", "term", "count", "docs"])


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms that at least ``min_docs`` documents of a language hold.

    Takes ``lang``, ``source`` and ``text`` without nulls.  Returns ``lang``,
    ``term``, ``count`` and ``sources``, an array of ``source`` and ``count``
    in order of the source.  A frequent term is summed up before it is
    shuffled, and once more per source, so it never fills a task.
    """
    found = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    by_source = found.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("sources"))
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed shares in billionths; Python's integers keep them exact at any size."""
    values, place = np.unique(counts, return_inverse=True)
    return np.array([1 + BILLION * (c + 1) // total for c in values.tolist()], dtype=np.int64)[place]


def _run_sums(counts: np.ndarray, terms: np.ndarray, totals: list[int]) -> np.ndarray:
    """Divergence of every source (row) from every other (column) over terms given by their counts.

    ``counts`` has a row for every stretch of ``terms`` terms that no source
    tells apart, and a column per source.  Each column is cut into runs of
    equal counts.  For a pair the cuts of both are merged, and each piece
    between two cuts is worked out once and multiplied by its length.
    """
    before = np.concatenate([[0], np.cumsum(terms)])
    cuts = np.ones(counts.shape, dtype=bool)
    cuts[1:] = counts[1:] != counts[:-1]
    shares = np.empty(counts.shape, dtype=np.int64)
    for s, total in enumerate(totals):
        starts = np.flatnonzero(cuts[:, s])
        shares[:, s] = np.repeat(_shares(counts[starts, s], total), np.diff(np.append(starts, len(counts))))
    sums = np.zeros((len(totals), len(totals)), dtype=np.int64)
    for a in range(len(totals)):
        for b in range(a):
            starts = np.flatnonzero(cuts[:, a] | cuts[:, b])
            length = np.diff(before[np.append(starts, len(counts))])
            p, q = shares[starts, a], shares[starts, b]
            square = (p - q) ** 2
            sums[a, b], sums[b, a] = (square // q * length).sum(), (square // p * length).sum()
    return sums


def _pair_sums(terms: DataFrame, sources: dict[str, dict[str, int]]) -> DataFrame:
    """``value`` of every ``source`` against every ``item`` in a language, in parts that are to be added up.

    Terms with equal counts everywhere become one row first; the rows are then
    sorted by their counts, so that each source has long runs.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                names, totals = list(sources[lang]), list(sources[lang].values())
                step = max(1, _CELLS // len(names))
                for start in range(0, own.num_rows, step):
                    part = own.slice(start, step)
                    lists = part.column("sources")
                    rows = pc.list_parent_indices(lists).to_numpy()
                    entries = lists.flatten()
                    columns = pc.index_in(entries.field("source"), pa.array(names)).to_numpy()
                    counts = np.zeros((part.num_rows, len(names)), dtype=np.int64)
                    counts[rows, columns] = entries.field("count").to_numpy()
                    sums[lang] = sums.get(lang, 0) + _run_sums(counts, part.column("terms").to_numpy(), totals)
        for lang, values in sums.items():
            names = np.array(list(sources[lang]), dtype=object)
            a, b = np.nonzero(values)
            yield pa.record_batch([pa.array([lang] * len(a), pa.string()), pa.array(names[a], pa.string()), pa.array(names[b], pa.string()),
                                   pa.array(values[a, b])], ["lang", "source", "item", "value"])

    alike = terms.groupBy("lang", "sources").agg(F.count("*").alias("terms")).sortWithinPartitions("lang", "sources")
    return alike.mapInArrow(compare, "lang string, source string, item string, value long")


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (cast({BILLION} as decimal(10, 0)) * ({count} + 1)) div {total}")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rank, for every source of a language, the other sources it diverges from and the terms it overuses.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1; equal values in order of the item).  With part ``pair`` the item
    is another source of the language, all of them listed.  With part ``term``
    it is a term that the source has more often than the language as a whole,
    and the ``top_terms`` most telling ones are listed.

    Null texts, languages and sources count as empty text; repeated rows are
    documents of their own.  A source without terms is compared like any other,
    and a language that keeps no term has pairs of value 0.  An empty table
    gives no rows.  Only the list of sources reaches the driver, whose square
    is the number of pairs returned.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    folder = work_folder(spark, "divergence")
    kept_terms(docs, min_docs).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    uses = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))

    languages = {r.lang: r for r in terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("count")).collect()}
    counts = {(r.lang, r.source): r.count_ for r in uses.groupBy("lang", "source").agg(F.sum("count").alias("count_")).collect()}
    sources, rows = {}, []
    for r in docs.select("lang", "source").distinct().orderBy("lang", "source").collect():
        lang = languages.get(r.lang)
        total = counts.get((r.lang, r.source), 0) + (lang.terms if lang else 0)
        sources.setdefault(r.lang, {})[r.source] = total
        rows.append((r.lang, r.source, total, lang["count"] + lang.terms if lang else 0))
    groups = spark.createDataFrame(rows, "lang string, source string, total long, lang_total long")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = _pair_sums(terms, sources).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "total").alias("p"), _share("lang_count", "lang_total").alias("q"))
    overused = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(overused.withColumn("rank", rank).where(F.col("rank") <= top_terms))
