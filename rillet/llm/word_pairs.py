"""Perplexity of documents under a modified Kneser-Ney model of word pairs.

One model per language is estimated from the word pairs of all its documents.
It grows with them and is never held in one place: pairs and words are spread
over ranges, and counted range by range.  Documents are packed into blocks,
which send each range their distinct pairs and get back the counts they need.
Frequent words have small numbers, so that sorted pairs lie close together and
take little space on their way.

Most word pairs occur in one document only, so a text would find its own
senseless pairs in the model.  Every document is therefore scored by the counts
that all others leave when its own are taken away.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import storage, wordhash

#: Words that are numbered by frequency; all others go by their hash.
FREQUENT_WORDS = 1 << 16
#: Words that a task meets less often are not worth a number.
_FREQUENT_FROM = 8
_BLOCK_BYTES = 16 << 20
_SCORED_WORDS = 1 << 18
_LOW = np.uint64(2**32 - 1)
#: Pairs whose second words differ only in so many low bits share a range.
_NEAR_BITS = np.uint64(12)

#: Values per text, by name, for a language and some of its texts.
Measure = Callable[[str, pa.Array], dict[str, np.ndarray]]


def by_language(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    names = languages.fill_null("").to_numpy(zero_copy_only=False)
    for name in dict.fromkeys(names):
        yield name, np.flatnonzero(names == name)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all their lowest bytes first, so that unused upper bytes take no space."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd", compression_level=3).compress(planes.tobytes(), asbytes=True)


def _unpack(data: pa.Scalar, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Upper halves as steps; lower halves as steps too while the upper half stays the same."""
    upper, lower = np.diff(keys >> np.uint64(32), prepend=np.uint64(0)), keys & _LOW
    steps = np.where(upper > 0, lower, np.diff(lower, prepend=np.uint64(0)))
    return _pack((upper << np.uint64(32)) | steps)


def _unpack_sorted(data: pa.Scalar, count: int) -> np.ndarray:
    steps = _unpack(data, count)
    upper, sums = steps >> np.uint64(32), np.cumsum(steps & _LOW, dtype=np.uint64)
    before = np.where(upper > 0, sums - (steps & _LOW), np.uint64(0))
    return (np.cumsum(upper, dtype=np.uint64) << np.uint64(32)) | (sums - np.maximum.accumulate(before))


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the words that are most frequent in the tasks' shares of all texts, most frequent first.

    They only shorten what is sent; no count depends on them.
    """

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for a, b in wordhash.slices(batch.column(0)):
                parts.append(np.unique(_hashes(batch.column(0).slice(a, b - a))[0], return_counts=True))
                if sum(len(w) for w, _ in parts) > 4 << 20:
                    parts = [merged(parts)]
        if parts:
            words, counts = merged(parts)
            top = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
            top = top[counts[top] >= _FREQUENT_FROM]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words[top].astype(np.int64)), "n": pa.array(counts[top])})

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS - 1).select("word").toArrow()
    return top["word"].to_numpy().astype(np.uint64)


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found, offsets = wordhash.hash_words(texts, fold_case=False)
    return found >> np.uint64(32), offsets


def _numbered(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Numbers from 1 for frequent words, and hashes above them for all others."""
    order = np.argsort(frequent)
    at = np.searchsorted(frequent, words, sorter=order)
    found = order[np.minimum(at, len(order) - 1)] if len(order) else np.zeros(len(words), np.int64)
    known = frequent[found] == words if len(order) else np.zeros(len(words), bool)
    return np.where(known, found + 1, np.maximum(words, np.uint64(FREQUENT_WORDS)).astype(np.int64)).astype(np.uint64)


def _word_pairs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word with the one before it in the upper half; zero stands before a text."""
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return (before << np.uint64(32)) | words


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range that counts each pair or word; a frequent first word is spread over many."""
    return (wordhash.mix(keys >> _NEAR_BITS) % np.uint64(parts)).astype(np.int64)


_BLOCK = "block long, lang string, path string"


def _blocks(kind: pa.DataType, measure: Measure, frequent: np.ndarray, folder: str):
    """Write the documents of one language as files with numbers for their words and what ``measure`` finds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        files, root = storage.file_system(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            for name, rows in by_language(batch.column(1)):
                ids, texts = batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows))
                for a, b in wordhash.slices(texts, _BLOCK_BYTES):
                    part, words, sizes, measured = texts.slice(a, b - a), [], [], []
                    for x, y in wordhash.slices(part):
                        found, offsets = _hashes(part.slice(x, y - x))
                        words.append(_numbered(found, frequent))
                        sizes.append(np.diff(offsets))
                        measured.append(measure(name, part.slice(x, y - x)))
                    path = f"{folder}/{number}-{uuid.uuid4().hex[:8]}"
                    columns = {key: pa.array([np.concatenate([m[key] for m in measured]).astype(float)], pa.list_(pa.float64())) for key in measured[0]}
                    with files.open_output_stream(f"{root}/{path.rpartition('/')[2]}") as out:
                        pq.write_table(pa.table({
                            "ids": pa.array([ids.slice(a, b - a).to_pylist()], pa.list_(kind)), **columns,
                            "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                            "words": pa.array([_pack(np.concatenate(words))], pa.binary())}), out, compression="zstd", write_statistics=False, use_dictionary=False)
                    yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), "lang": pa.array([name], pa.string()), "path": pa.array([path])})
                    number += 1

    return pack


def _read_block(path: str, columns: list[str] | None = None) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    files, place = storage.file_system(path)
    with files.open_input_file(place) as f:
        block = pq.read_table(f, columns=columns)
    sizes = block["sizes"][0].values.to_numpy(zero_copy_only=False)
    return block, _unpack(block["words"][0], int(sizes.sum())), sizes


#: ``keys`` are ``size`` sorted pairs or words, ``counts`` what is known of each.
_PART = "block long, lang string, part int, size int, keys binary, counts binary"
_ANSWER = f"{_PART}, sums array<long>"


def _cut(keys: np.ndarray, counts: np.ndarray, parts: int, block: int, lang: str) -> pa.RecordBatch:
    """Sorted keys, and their rows of counts, spread over the ranges."""
    ranges = _ranges(keys, parts)
    order = np.argsort(ranges, kind="stable")
    ends = np.searchsorted(ranges[order], np.arange(parts + 1))
    rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block] * len(rows), pa.int64()), "lang": pa.array([lang] * len(rows), pa.string()),
        "part": pa.array([p for p, _ in rows], pa.int32()), "size": pa.array([len(r) for _, r in rows], pa.int32()),
        "keys": pa.array([_pack_sorted(keys[r]) for _, r in rows], pa.binary()),
        "counts": pa.array([_pack(counts[r].T.ravel()) for _, r in rows], pa.binary())})


def _answers(table: pa.Table, rows: list[tuple]) -> pa.Table:
    """One row per asking block, and one without a block for what the whole range adds up to."""
    block, size, keys, counts, sums = zip(*rows)
    return pa.table({
        "block": pa.array(block, pa.int64()), "lang": pa.array([table["lang"][0].as_py()] * len(rows), pa.string()),
        "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()), "size": pa.array(size, pa.int32()),
        "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()), "sums": pa.array(sums, pa.list_(pa.int64()))})


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are one, two, three and four, their number and their sum."""
    return np.array([*((counts == k).sum() for k in (1, 2, 3, 4)), len(counts), counts.sum()])


def _count_pairs(table: pa.Table) -> pa.Table:
    """Tell blocks how often others have their pairs, and add up what follows and precedes each word of a range."""
    sizes = table["size"].to_numpy()
    own = [_unpack(c, n).astype(np.int64) for c, n in zip(table["counts"], sizes)]
    pairs, place = np.unique(np.concatenate([_unpack_sorted(k, n) for k, n in zip(table["keys"], sizes)]), return_inverse=True)
    counts = np.bincount(place, np.concatenate(own)).astype(np.int64)
    ends = np.cumsum([0, *sizes])
    rows = [(block, len(n), None, _pack(counts[place[a:b]] - n), None) for block, n, a, b in zip(table["block"].to_pylist(), own, ends[:-1], ends[1:])]
    first, second = pairs >> np.uint64(32), pairs & _LOW
    words, at = np.unique(np.concatenate([first, second]), return_inverse=True)
    first, second = at[:len(pairs)], at[len(pairs):]
    known = [np.bincount(first, weight, len(words)) for weight in (counts, counts == 1, counts == 2, counts > 2)]
    known.append(np.bincount(second, minlength=len(words)))
    rows.append((-1, len(words), _pack_sorted(words), _pack(np.concatenate(known).astype(np.int64)), _counts_of_counts(counts)))
    return _answers(table, rows)


def _count_words(table: pa.Table) -> pa.Table:
    """Add up what the ranges of pairs know of each word, and tell the blocks that have it."""
    sizes, blocks = table["size"].to_numpy(), table["block"].to_numpy()
    words, place = np.unique(np.concatenate([_unpack_sorted(k, n) for k, n in zip(table["keys"], sizes)]), return_inverse=True)
    known, ends = np.zeros((5, len(words)), np.int64), np.cumsum([0, *sizes])
    for row in np.flatnonzero(blocks < 0):
        known[:, place[ends[row]:ends[row + 1]]] += _unpack(table["counts"][row], 5 * sizes[row]).astype(np.int64).reshape(5, -1)
    rows = [(blocks[row], sizes[row], None, _pack(known[:, place[ends[row]:ends[row + 1]]].ravel()), None) for row in np.flatnonzero(blocks >= 0)]
    rows.append((-1, 0, None, None, _counts_of_counts(known[4][known[4] > 0])))
    return _answers(table, rows)


def _discounts(sums: np.ndarray) -> np.ndarray:
    """Absolute discounts for counts of none, one, two, and three or more."""
    n1, n2, n3, n4 = map(float, sums[:4])
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.concatenate([[0.0], np.clip(found, 0.05, [0.95, 1.95, 2.95])])


def score_block(words: np.ndarray, sizes: np.ndarray, seen: np.ndarray, after: np.ndarray, follows: np.ndarray,
                pair_sums: np.ndarray, word_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of every document given all others, and how many of its words they have.

    ``seen`` counts each distinct pair of the block, ``after`` has for each
    distinct first word how often it occurs and how many pairs with it were seen
    once, twice and more often, and ``follows`` has for each distinct word after
    how many different ones it stands; all in ascending order.
    """
    docs, owner = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    pairs, place = np.unique(_word_pairs(words, sizes), return_inverse=True)
    entries, own = np.unique(owner * len(pairs) + place, return_counts=True)
    doc, pair = np.divmod(entries, max(len(pairs), 1))
    discount, lower = _discounts(pair_sums), _discounts(word_sums)

    rest = seen[pair] - own
    first = np.unique(pairs >> np.uint64(32), return_inverse=True)[1][pair]
    _, context = np.unique(doc * len(after) + first, return_inverse=True)
    total = after[first, 0] - np.bincount(context, own)[context]
    freed = after[first, 1:] @ discount[1:] - np.bincount(context, discount[np.minimum(seen[pair], 3)] - discount[np.minimum(rest, 3)])[context]

    word = np.searchsorted(np.unique(words), pairs & _LOW)[pair]
    distinct, at = np.unique(doc * len(follows) + word, return_inverse=True)
    of, word = np.divmod(distinct, max(len(follows), 1))
    others = follows[word] - np.bincount(at, rest == 0).astype(np.int64)
    all_pairs = word_sums[5] - np.bincount(of, follows[word] - others, minlength=docs)
    counts = np.array([word_sums[0], word_sums[1], word_sums[4] - word_sums[0] - word_sums[1]])
    spare = counts @ lower[1:] - np.bincount(of, lower[np.minimum(follows[word], 3)] - lower[np.minimum(others, 3)], minlength=docs)
    even = 1 / (word_sums[4] + 1)
    chance = np.where(all_pairs[of] > 0, (others - lower[np.minimum(others, 3)] + spare[of] * even) / np.maximum(all_pairs[of], 1), even)[at]
    chance = np.where(total > 0, (rest - discount[np.minimum(rest, 3)] + freed * chance) / np.maximum(total, 1), chance)
    return np.bincount(doc, own * np.log(chance), minlength=docs), np.bincount(doc, own * (others > 0)[at], minlength=docs)


def perplexities(docs: DataFrame, folder: str, measure: Measure, names: list[str]) -> DataFrame:
    """Log-perplexity of all documents (columns ``id``, ``lang``, ``text``), with the values ``names`` that ``measure`` finds.

    ``n_known`` counts the words that other documents of the language also have.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["id"].dataType.simpleString()
    arrow = docs.select("id").limit(0).toArrow().schema.field("id").type
    pack = _blocks(arrow, measure, frequent_words(docs), f"{folder}/texts")
    docs.select("id", "lang", "text").mapInArrow(pack, _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks").repartition(parts, "block")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["block"], row["lang"], *_read_block(row["path"], ["sizes", "words"])[1:]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, words, sizes in listed(batches):
            yield _cut(*np.unique(_word_pairs(words, sizes), return_counts=True), parts, block, lang)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, words, _ in listed(batches):
            words = _with_start(words)
            yield _cut(words, np.zeros((len(words), 0)), parts, block, lang)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, size, keys, counts in zip(batch["lang"].to_pylist(), batch["size"].to_pylist(), batch["keys"], batch["counts"]):
                yield _cut(_unpack_sorted(keys, size), _unpack(counts, 5 * size).reshape(5, -1).T, parts, -1, lang)

    blocks.mapInArrow(pairs, _PART).groupBy("lang", "part").applyInArrow(_count_pairs, _ANSWER).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    words = counted.where("block < 0").select("lang", "size", "keys", "counts").mapInArrow(known, _PART).union(blocks.mapInArrow(asked, _PART))
    words.groupBy("lang", "part").applyInArrow(_count_words, _ANSWER).write.parquet(f"{folder}/words")
    looked_up = counted.withColumn("level", F.lit(2)).union(spark.read.parquet(f"{folder}/words").withColumn("level", F.lit(1)))
    sums = {(r.lang, r.level): np.array(r.sums) for r in looked_up.where("block < 0").groupBy("lang", "level").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(6))).alias("sums")).collect()}

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts, words, sizes = _read_block(block["path"][0].as_py())
        (pairs, seen), distinct = np.unique(_word_pairs(words, sizes), return_counts=True), _with_start(words)
        about = np.zeros((5, len(distinct)), np.int64)
        ranges = {2: _ranges(pairs, parts).astype(np.int32), 1: _ranges(distinct, parts)}
        for level, part, size, counts in zip(answers["level"].to_pylist(), answers["part"].to_pylist(), answers["size"].to_pylist(), answers["counts"]):
            if level == 2:
                seen[ranges[2] == part] += _unpack(counts, size).astype(np.int64)
            else:
                about[:, ranges[1] == part] = _unpack(counts, 5 * size).astype(np.int64).reshape(5, -1)
        lang, none, logs, known = block["lang"][0].as_py(), np.zeros(6, np.int64), [], []
        ends = np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(_SCORED_WORDS, ends[-1], _SCORED_WORDS)), [len(sizes)]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, own_sizes = words[ends[a]:ends[b]], sizes[a:b]
            own_pairs = np.unique(_word_pairs(own, own_sizes))
            after = about[:4, np.searchsorted(distinct, np.unique(own_pairs >> np.uint64(32)))].T
            follows = about[4, np.searchsorted(distinct, np.unique(own))]
            found = score_block(own, own_sizes, seen[np.searchsorted(pairs, own_pairs)], after, follows, sums.get((lang, 2), none), sums.get((lang, 1), none))
            logs.append(found[0])
            known.append(found[1])
        return pa.table({
            "id": texts["ids"][0].values, "lang": pa.array([lang] * len(sizes), pa.string()), **{name: texts[name][0].values for name in names},
            "n_known": pa.array(np.concatenate(known).astype(np.int64)),
            "log_perplexity": pa.array(np.where(sizes > 0, -np.concatenate(logs) / np.maximum(sizes, 1), np.nan), from_pandas=True)})

    fields = "".join(f"{name} double, " for name in names)
    answers = looked_up.where("block >= 0").select("block", "level", "part", "size", "counts")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"id {kind}, lang string, {fields}n_known long, log_perplexity double")


def _with_start(words: np.ndarray) -> np.ndarray:
    """The distinct words, and the zero that stands before every text."""
    return np.unique(np.append(words, np.uint64(0)))
