"""Exact similarity join of documents on their word n-grams, by vertical partitioning.

The global order of n-gram hashes is cut into fragments.  Each fragment counts
its own n-grams over all documents, and the partial overlaps of a pair of
documents are summed over the fragments.  Documents are packed into blocks, so
what travels is long arrays of hashes and not one row per n-gram, and an n-gram
that many documents share is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import wordhash
from rillet.llm.components import connected_components
from rillet.session import work_folder

NGRAM = 5
SIMILARITY_PCT = 75
#: Share of a document's n-grams, smallest hashes first, that the first pass compares.
PROBE = 0.4
#: Segments into which an n-gram set is cut when the overlap of a pair is counted.
SEGMENTS = 32
BLOCK_DOCS = 30_000

_BLOCK = "block long, ids array<long>, classes array<long>, sizes array<int>, kept array<int>, grams binary"


def _allowed_misses(sizes: np.ndarray, pct: int) -> np.ndarray:
    """How many n-grams of a set may be absent from any set it is linked with."""
    return sizes - -(-pct * sizes // 100)


def _compared(sizes: np.ndarray, pct: int, probe: float) -> np.ndarray:
    """How many n-grams of a set, smallest hashes first, the first pass compares."""
    return np.minimum(sizes, np.maximum(_allowed_misses(sizes, pct) + 1, np.ceil(probe * sizes).astype(np.int64)))


@lru_cache(maxsize=100_000)
def _least_shared(size: int, pct: int, probe: float) -> int:
    """How many compared n-grams a set of this size has in common with any set it is linked with.

    What only one of the two sets has may come first in both and fill part of
    what is compared, so the sizes of both decide.
    """
    if not size:
        return 0
    others = np.arange(-(-pct * size // 100), 100 * size // pct + 1)
    overlap = -(-pct * (size + others) // (100 + pct))
    linked = overlap <= np.minimum(size, others)
    others, overlap = others[linked], overlap[linked]
    own = _compared(np.array([size]), pct, probe)[0] - (size - overlap)
    return int(np.minimum(own, _compared(others, pct, probe) - (others - overlap)).min())


def _document_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A hash of each text's word sequence, and each text's sorted distinct n-gram hashes."""
    words, offsets = wordhash.hash_words(texts)
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(wordhash.mix(words + place * np.uint64(0x9E3779B97F4A7C15)))])
    classes = wordhash.mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)
    grams, bounds = wordhash.shingle_hashes(words, offsets, n)
    return classes, [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _blocks(n: int, pct: int, probe: float | None):
    """Pack documents into blocks; ``probe`` keeps only that share of each set, as 32-bit keys."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, end in wordhash.slices(texts):
                for a in range(start, end, BLOCK_DOCS):
                    b = min(end, a + BLOCK_DOCS)
                    classes, sets = _document_sets(texts.slice(a, b - a), n)
                    sizes = np.array([len(s) for s in sets], dtype=np.int64)
                    kept = sizes
                    if probe is not None:
                        kept = _compared(sizes, pct, probe)
                        first = np.zeros(len(sets), dtype=bool)
                        first[np.unique(classes, return_index=True)[1]] = True
                        kept = np.where(first, kept, 0)
                        sets = [_short_keys(s[:k]) for s, k in zip(sets, kept)]
                    grams = np.concatenate(sets).tobytes() if sets else b""
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([number], pa.int64()),
                        "ids": pa.array([ids.slice(a, b - a)], pa.list_(pa.int64())),
                        "classes": pa.array([classes], pa.list_(pa.int64())),
                        "sizes": pa.array([sizes], pa.list_(pa.int32())),
                        "kept": pa.array([kept], pa.list_(pa.int32())),
                        "grams": pa.array([grams], pa.binary()),
                    })
                    number += 1

    return pack


def _short_keys(grams: np.ndarray) -> np.ndarray:
    return (wordhash.mix(grams) >> np.uint64(32)).astype(np.uint32)


def _fragment_counts(blocks: DataFrame, width: int, fragments: int) -> DataFrame:
    """In how many documents each n-gram of each block occurs, counted fragment by fragment.

    Returns one row per block and fragment whose ``totals`` follow the sorted
    distinct n-grams that the block has in this range of the order.
    """
    kind = np.dtype(f"<u{width}")
    cuts = np.array([(i << (8 * width)) // fragments for i in range(1, fragments)], dtype=kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, grams in zip(batch.column("block").to_pylist(), batch.column("grams")):
                keys, counts = np.unique(np.frombuffer(grams.as_buffer(), dtype=kind), return_counts=True)
                ends = [0, *np.searchsorted(keys, cuts), len(keys)]
                spans = [(f, a, b) for f, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(spans), pa.int64()),
                    "fragment": pa.array([f for f, _, _ in spans], pa.int32()),
                    "keys": pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                    "counts": pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in spans], pa.binary()),
                })

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), dtype=kind) for x in table["keys"]]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype="<u4") for x in table["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.minimum(np.bincount(place, counts)[place], 2**32 - 1).astype("<u4")
        ends = np.cumsum([0, *map(len, keys)])
        return pa.table({"block": table["block"], "fragment": table["fragment"],
                         "totals": pa.array([totals[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    pieces = blocks.select("block", "grams").mapInArrow(cut, "block long, fragment int, keys binary, counts binary")
    return pieces.groupBy("fragment").applyInArrow(add_up, "block long, fragment int, totals binary")


def _with_totals(blocks: pa.Table, totals: pa.Table, width: int) -> Iterator[tuple]:
    """Each block's documents with their n-grams and the number of documents holding each n-gram."""
    kind = np.dtype(f"<u{width}")
    order = np.argsort(totals["fragment"].to_numpy())
    found = [totals["totals"][int(i)].as_buffer() for i in order]
    counts = np.concatenate([np.frombuffer(x, dtype="<u4") for x in found]) if found else np.zeros(0, "<u4")
    for row in range(blocks.num_rows):
        grams = np.frombuffer(blocks["grams"][row].as_buffer(), dtype=kind)
        _, place = np.unique(grams, return_inverse=True)
        arrays = [blocks[c][row].values.to_numpy(zero_copy_only=False) for c in ("classes", "sizes", "kept")]
        yield (blocks["ids"][row].values, *arrays, grams, counts[place] if len(grams) else counts)


def _members(pct: int):
    """Mark the documents whose compared n-grams occur elsewhere often enough for a link to be possible."""

    def mark(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        out = []
        for ids, classes, sizes, kept, _, counts in _with_totals(blocks, totals, 4):
            owner = np.repeat(np.arange(len(sizes)), kept)
            shared = np.bincount(owner, counts > 1, minlength=len(sizes))
            distinct, place = np.unique(sizes, return_inverse=True)
            least = np.array([_least_shared(int(size), pct, PROBE) for size in distinct], dtype=np.int64)
            possible = (kept > 0) & (shared >= least[place])
            out.append(pa.table({"id": ids, "class": classes, "n": sizes.astype(np.int32), "possible": possible}))
        return pa.concat_tables(out) if out else pa.schema(
            [("id", pa.int64()), ("class", pa.int64()), ("n", pa.int32()), ("possible", pa.bool_())]).empty_table()

    return mark


def _rare_grams(pct: int):
    """The rarest shared n-grams of each document: two linked documents have at least one of them in common."""

    def pick(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        out = []
        for _, classes, sizes, kept, grams, counts in _with_totals(blocks, totals, 8):
            owner = np.repeat(np.arange(len(sizes)), kept)
            order = np.lexsort((grams, counts, owner))
            starts = np.cumsum(kept) - kept
            rank = np.arange(len(grams)) - starts[owner]
            shared = np.bincount(owner, counts > 1, minlength=len(sizes)).astype(np.int64)
            misses = _allowed_misses(sizes.astype(np.int64), pct)
            common = np.bincount(owner, np.log2(np.maximum(counts, 1)), minlength=len(sizes)) / np.maximum(sizes, 1)
            counts, grams = counts[order], grams[order]
            keep = (counts > 1) & (rank <= misses[owner]) & (shared >= sizes - misses)[owner]
            who = owner[keep]
            out.append(pa.table({"gram": grams[keep].view(np.int64), "class": classes[who],
                                 "n": sizes[who].astype(np.int32), "shared": shared[who].astype(np.int32), "common": common[who]}))
        return pa.concat_tables(out) if out else pa.schema(
            [("gram", pa.int64()), ("class", pa.int64()), ("n", pa.int32()), ("shared", pa.int32()), ("common", pa.float64())]).empty_table()

    return pick


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and segment of the n-gram order."""
    cuts = np.array([(i << 64) // SEGMENTS for i in range(1, SEGMENTS)], dtype=np.uint64)
    for batch in batches:
        for row in range(batch.num_rows):
            grams = np.frombuffer(batch.column("grams")[row].as_buffer(), dtype="<u8")
            kept = batch.column("kept")[row].values.to_numpy(zero_copy_only=False)
            classes = batch.column("classes")[row].values.to_numpy(zero_copy_only=False)
            segment = np.searchsorted(cuts, grams, side="right")
            owner = np.repeat(np.arange(len(kept)), kept)
            sizes = np.bincount(owner * SEGMENTS + segment, minlength=len(kept) * SEGMENTS)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "class": pa.array(np.repeat(classes, SEGMENTS)),
                "segment": pa.array(np.tile(np.arange(SEGMENTS, dtype=np.int32), len(kept))),
                "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams.view(np.int64))),
            })


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Number of n-grams that the classes ``a`` and ``b`` of each pair share, summed over the segments."""
    left = sets.select(F.col("class").alias("a"), "segment", F.col("grams").alias("left"))
    right = sets.select(F.col("class").alias("b"), "segment", F.col("grams").alias("right"))
    partial = (pairs.select("a", "b").join(left, "a").join(right, ["b", "segment"])
               .select("a", "b", "segment", F.size(F.array_intersect("left", "right")).alias("part")))
    once = partial.groupBy("a", "b", "segment").agg(F.max("part").alias("part"))
    return once.groupBy("a", "b").agg(
        F.sum("part").cast("int").alias("overlap"), F.sort_array(F.collect_list(F.struct("segment", "part"))).alias("parts"))


def _similar(overlap, size_a, size_b, pct: int):
    return 100 * overlap >= pct * (size_a + size_b - overlap)


def _links(rare: DataFrame, sets: DataFrame, pct: int, folder: str) -> DataFrame:
    """Links that connect every two similar classes, directly or through others.

    All classes holding an n-gram are first compared with one of them, the
    pivot.  That is the class whose n-grams are the most widespread, which among
    edited copies of a text is the one nearest to the original.  Two classes both linked with the pivot
    need no comparison of their own.  Of the rest, a pair is compared unless
    what each shares with the pivot, in all and segment by segment, proves it
    dissimilar.
    """
    spark = rare.sparkSession
    pivots = rare.groupBy("gram").agg(F.max(F.struct("common", "class", "n")).alias("p"))
    to_pivot = rare.join(pivots, "gram").where(F.col("class") != F.col("p.class")).select(
        F.col("class").alias("a"), F.col("p.class").alias("b"), "n", F.col("p.n").alias("pivot_n"), "shared").distinct()
    to_pivot.write.parquet(f"{folder}/to_pivot")
    to_pivot = spark.read.parquet(f"{folder}/to_pivot")
    found = _overlaps(to_pivot, sets).join(to_pivot, ["a", "b"]).select(
        "a", "b", "n", _similar(F.col("overlap"), F.col("n"), F.col("pivot_n"), pct).alias("linked"), "overlap",
        F.greatest(F.lit(0), F.col("shared") - F.col("overlap")).alias("other"), F.col("parts.part").alias("parts"))
    found.write.parquet(f"{folder}/compared")
    found = spark.read.parquet(f"{folder}/compared")

    x, y = found.where("not linked").alias("x"), found.alias("y")
    other = F.least("x.other", "y.other")
    most = F.least(F.least("x.overlap", "y.overlap") + other, "x.n", "y.n")
    inside = F.aggregate(F.zip_with("x.parts", "y.parts", lambda a, b: F.least(a, b)), F.lit(0), lambda total, part: total + part)
    rest = x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.a") != F.col("y.a")) & (F.col("y.linked") | (F.col("x.a") < F.col("y.a")))
                  & _similar(most, F.col("x.n"), F.col("y.n"), pct) & _similar(inside + other, F.col("x.n"), F.col("y.n"), pct))
    rest = rest.select(F.col("x.a").alias("a"), F.col("y.a").alias("b"), F.col("x.n").alias("n"), F.col("y.n").alias("m")).distinct()
    rest.write.parquet(f"{folder}/rest")
    rest = spark.read.parquet(f"{folder}/rest")
    more = _overlaps(rest, sets).join(rest, ["a", "b"]).where(_similar(F.col("overlap"), F.col("n"), F.col("m"), pct))
    return found.where("linked").select("a", "b").union(more.select("a", "b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM,
                   similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """Group documents linked by an n-gram Jaccard similarity of at least ``similarity_pct`` per cent.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer than ``n`` words counts as one n-gram; a null text or one
    without words has none and is linked with nothing.  Every link counts, so
    a group may hold documents that are only similar through others.  An empty
    table gives an empty result.

    Returns one row per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id of the group).  A text that
    only rows with a null id have is not compared with others.  Rows with the
    same id and different texts are grouped each by its own text.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "ngram-join")
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    source.mapInArrow(_blocks(n, similarity_pct, PROBE), _BLOCK).write.parquet(f"{folder}/probes")
    probes = spark.read.parquet(f"{folder}/probes")
    counts = _fragment_counts(probes, 4, fragments)
    (probes.groupBy("block").cogroup(counts.groupBy("block"))
     .applyInArrow(_members(similarity_pct), "id long, class long, n int, possible boolean").write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")

    chosen = members.groupBy("class").agg(F.max("possible").alias("possible"), F.min("id").alias("id")).where("possible and id is not null")
    texts = source.join(chosen.select("id").distinct(), "id")
    texts.mapInArrow(_blocks(n, similarity_pct, None), _BLOCK).write.parquet(f"{folder}/sets")
    blocks = spark.read.parquet(f"{folder}/sets")
    rare = (blocks.groupBy("block").cogroup(_fragment_counts(blocks, 8, fragments).groupBy("block"))
            .applyInArrow(_rare_grams(similarity_pct), "gram long, class long, n int, shared int, common double"))
    sets = blocks.select("classes", "kept", "grams").mapInArrow(_segments, "class long, segment int, grams array<long>")
    links = _links(rare, sets, similarity_pct, folder)
    roots = connected_components(links)

    placed = members.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("root", "class")).alias("root"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))
