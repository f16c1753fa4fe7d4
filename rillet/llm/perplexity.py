"""Quality rules: word and line counts, perplexity, and spelling.

Perplexity comes from the word pairs of all documents (``word_pairs``) and
tells prose from words in a senseless order.  Spelling is judged by a second
modified Kneser-Ney model per language, whose tokens are the bytes of the text.
It learns only from documents that are not strewn with symbols, so that junk
does not teach it junk, and its size follows the writing system.  It is a few
sorted arrays of n-gram keys with log-probabilities beside them; scoring looks
up all n-grams of a batch of texts by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import storage, word_pairs, wordhash
from rillet.session import work_folder

ORDER = 4
MIN_WORDS = 50
MAX_REPEAT_PCT = 50
#: Width of the accepted band above a language's median, in robust standard deviations of log-perplexity.
PAIR_WIDTH = 4.0
#: Share of words that other documents also have, in a language's median document, below which word pairs tell nothing.
MIN_KNOWN_PCT = 50
#: The same for spelling, on either side of the median.
LOWER_WIDTH, UPPER_WIDTH = 10.0, 22.0
#: Smallest robust deviation assumed, so that a language of nearly equal texts keeps a band.
MIN_SPREAD = 0.01
#: Texts with a larger share of the characters ``#*$%&|<>`` are scored but not learned from.
MAX_SYMBOL_PCT = 1
_PIECE = 1 << 20
_MERGE_AT = 4 << 20
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LEADING = ~np.isin(np.arange(256), np.arange(128, 192))


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the n-gram ending at each byte, and the text it belongs to, piece by piece.

    Three zero bytes stand before every text.
    """
    raw, offsets = wordhash.text_buffers(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for start in range(0, len(raw), _PIECE):
        end = min(len(raw), start + _PIECE)
        own = owner[start:end]
        before = np.arange(start, end) - offsets[own]
        keys = raw[start:end].astype(np.uint32)
        for back in range(1, ORDER):
            there = raw[np.maximum(np.arange(start, end) - back, 0)].astype(np.uint32)
            keys |= np.where(before >= back, there, 0).astype(np.uint32) << np.uint32(8 * back)
        yield keys, own


def _few_symbols(texts: pa.Array) -> np.ndarray:
    raw, offsets = wordhash.text_buffers(texts)
    symbols = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[raw], dtype=np.int64)])[offsets])
    return 100 * symbols <= MAX_SYMBOL_PCT * np.diff(offsets)


def count_grams(docs: DataFrame) -> DataFrame:
    """Number of times each n-gram occurs in each language, over all documents to learn from (columns ``lang``, ``text``)."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list] = {}
        for batch in batches:
            for name, rows in word_pairs.by_language(batch.column(0)):
                texts, own = batch.column(1).take(pa.array(rows)), parts.setdefault(name, [])
                texts = texts.filter(pa.array(_few_symbols(texts)))
                for a, b in wordhash.slices(texts):
                    own += [np.unique(keys, return_counts=True) for keys, _ in _grams(texts.slice(a, b - a))]
                    if sum(len(k) for k, _ in own) > _MERGE_AT:
                        own[:] = [merged(own)]
        for name, own in parts.items():
            if own:
                keys, counts = merged(own)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(keys), pa.string()),
                                                  "gram": pa.array(keys.astype(np.int64)), "n": pa.array(counts)})

    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Absolute discounts for counts of one, two, and three or more."""
    n1, n2, n3, n4 = (float((counts == k).sum()) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.concatenate([[0.0], np.clip(found, 0.05, [0.95, 1.95, 2.95])])


def estimate(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Interpolated modified Kneser-Ney estimates from sorted n-gram keys and their counts.

    Returns, from single bytes up to full n-grams: the keys, their
    log-probabilities, the contexts, and the log of what each context leaves to
    the next shorter one.
    """
    levels = [(keys.astype(np.int64), counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & ((1 << 8 * order) - 1), return_counts=True))
    out, shorter = [], None
    for order, (grams, seen) in enumerate(reversed(levels), start=1):
        contexts, place = np.unique(grams >> 8, return_inverse=True)
        discount = _discounts(seen)[np.minimum(seen, 3)]
        total = np.bincount(place, seen)
        left = np.bincount(place, discount) / total
        lower = 1 / 256 if shorter is None else shorter[1][np.searchsorted(shorter[0], grams & ((1 << 8 * (order - 1)) - 1))]
        chance = (seen - discount) / total[place] + left[place] * lower
        shorter = (grams, chance)
        out.append((grams, np.log(chance), contexts, np.log(left)))
    return out


def log_chances(model: list[tuple[np.ndarray, ...]], keys: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log-probability of the last byte of every n-gram given the bytes before it."""
    if order == 0 or not model:
        return np.full(len(keys), -np.log(256))
    grams, chances, contexts, left = model[order - 1]
    at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
    out = chances[at]
    absent = np.flatnonzero(grams[at] != keys)
    if len(absent):
        context = keys[absent] >> 8
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        out[absent] = np.where(contexts[at] == context, left[at], 0.0) + log_chances(
            model, keys[absent] & ((1 << 8 * (order - 1)) - 1), order - 1)
    return out


_MODEL = "lang string, level int, grams binary, chances binary, contexts binary, remainders binary"


def _estimate_language(table: pa.Table) -> pa.Table:
    keys, counts = table["gram"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(keys)
    levels = estimate(keys[order], counts[order])
    columns = zip(*([x.tobytes() for x in (g.astype("<u4"), c.astype("<f4"), k.astype("<u4"), r.astype("<f4"))] for g, c, k, r in levels))
    names = ("grams", "chances", "contexts", "remainders")
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * ORDER, pa.string()), "level": pa.array(range(1, ORDER + 1), pa.int32()),
                     **{n: pa.array(c, pa.binary()) for n, c in zip(names, columns)}})


def train(docs: DataFrame, folder: str) -> str:
    """Estimate one model per language from all documents and store it as a table; returns its folder.

    One task handles the distinct n-grams of one language, whose number depends
    on the writing system and not on how many documents there are.
    """
    path = f"{folder}/model"
    count_grams(docs).groupBy("lang").applyInArrow(_estimate_language, _MODEL).write.parquet(path)
    return path


@lru_cache(maxsize=4)
def _load(path: str) -> dict[str, list[tuple[np.ndarray, ...]]]:
    files, root = storage.file_system(path)
    table = pq.read_table(root, filesystem=files).sort_by([("lang", "ascending"), ("level", "ascending")])
    models: dict[str, list] = {}
    for row in table.to_pylist():
        models.setdefault(row["lang"], []).append((
            np.frombuffer(row["grams"], "<u4"), np.frombuffer(row["chances"], "<f4"),
            np.frombuffer(row["contexts"], "<u4"), np.frombuffer(row["remainders"], "<f4")))
    return models


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts behind the base rules, one value per text (zeros for null and empty texts).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words that lie in a three-word window occurring at
    least twice.
    """
    raw, offsets = wordhash.text_buffers(texts)
    begins, ends = wordhash.word_bounds(raw, offsets)
    of = np.searchsorted(begins, offsets)
    counts = np.diff(of)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])

    def owners(at: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))

    words, _ = wordhash.hash_words(texts, fold_case=False)
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= 3:
        owner = owners(of)
        windows, at = wordhash.shingle_hashes(words, of, 3)
        whole = np.repeat(counts >= 3, np.diff(at))
        start = np.flatnonzero(owner[:-2] == owner[2:])
        keys = wordhash.mix(windows[whole] + owner[start] * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = start[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else start
        np.add.at(repeated, again, 1)
        np.subtract.at(repeated, again + 3, 1)
    covered = np.cumsum(repeated[:-1]) > 0

    line_bytes = np.arange(256) != 10
    lines, line_of = wordhash.hash_words(texts, fold_case=False, word_bytes=line_bytes)
    line_begins, line_ends = wordhash.word_bounds(raw, offsets, line_bytes)
    filled = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_begins)
    owner = owners(line_of)[filled]
    keys = wordhash.mix(lines[filled] + owner * np.uint64(0x9E3779B97F4A7C15))
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return {
        "n_words": counts, "word_chars": total(_LEADING[raw] & wordhash.IS_WORD_BYTE[raw], offsets), "n_symbols": total(_SYMBOL[raw], offsets),
        "n_dup_lines": np.bincount(owner[~first].astype(np.int64), minlength=len(texts)), "n_repeat_words": total(covered, of),
    }


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(path: str) -> word_pairs.Measure:
    """Text counts and ``spelling``, the mean log-improbability of a byte (no number without a text or a model)."""

    def measure(lang: str, texts: pa.Array) -> dict[str, np.ndarray]:
        model, sums = _load(path).get(lang), np.zeros(len(texts))
        for keys, owner in _grams(texts) if model else ():
            sums += np.bincount(owner, log_chances(model, keys), minlength=len(texts))
        length = np.diff(wordhash.text_buffers(texts)[1])
        return {**text_counts(texts), "spelling": np.where((length > 0) & bool(model), -sums / np.maximum(length, 1), np.nan)}

    return measure


def _band(judged: DataFrame, col: str, lower_width: float, upper_width: float) -> DataFrame:
    """Where the accepted values of each language begin and end (``<col>_low``, ``<col>_high``)."""
    middle = judged.groupBy("lang").agg(F.percentile_approx(col, 0.5, 10_000).alias("middle"))
    away = judged.join(middle, "lang").withColumn("away", F.abs(F.col(col) - F.col("middle")))
    spread = F.greatest(1.4826 * F.percentile_approx("away", 0.5, 10_000), F.lit(MIN_SPREAD))
    return away.groupBy("lang", "middle").agg(spread.alias("spread")).select(
        "lang", (F.col("middle") - lower_width * F.col("spread")).alias(f"{col}_low"), (F.col("middle") + upper_width * F.col("spread")).alias(f"{col}_high"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  lower_width: float = LOWER_WIDTH, upper_width: float = UPPER_WIDTH) -> DataFrame:
    """Judge every document by base rules, by its language's perplexity band, and by its spelling.

    A document fails the base rules with fewer than 50 words, or if over half
    of its words lie in repeated three-word windows.  Of the others, those are
    kept whose log-perplexity is at most ``PAIR_WIDTH`` robust deviations above
    the median of their language, and whose spelling is within ``lower_width``
    and ``upper_width`` of its median.  Low perplexity has no limit, as copies
    of other documents have it.  Where the documents of a language have too few
    words in common there is no perplexity band, and spelling decides.  A
    language whose texts are all strewn with symbols has no spelling to learn,
    and they fail.  Rows without a language form a language of their own.  A
    null or empty text has no perplexity and fails.  Returns one row per input
    row.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "perplexity")
    source = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    measure = _measure(train(source, folder))
    word_pairs.perplexities(source, folder, measure, [*_COUNTS, "spelling"]).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores").withColumn("spelling", F.nanvl("spelling", F.lit(None))).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))
    judged = scores.where("not base_failed")
    known = judged.groupBy("lang").agg(F.percentile_approx(100 * F.col("n_known") / F.col("n_words"), 0.5, 10_000).alias("known"))
    pairs = _band(judged, "log_perplexity", 0.0, PAIR_WIDTH).join(known.where(F.col("known") >= MIN_KNOWN_PCT), "lang").drop("known", "log_perplexity_low")
    spelled = F.coalesce(F.col("spelling").between(F.col("spelling_low"), F.col("spelling_high")), F.lit(False))
    ordered = F.coalesce(F.col("log_perplexity") <= F.col("log_perplexity_high"), F.lit(True))
    return scores.join(pairs, "lang", "left").join(_band(judged, "spelling", lower_width, upper_width), "lang", "left").select(
        F.col("id").alias(id_col), *(F.col(name).cast("long").alias(name) for name in _COUNTS), "base_failed",
        (~F.col("base_failed") & spelled & ordered).alias("kept"), F.exp("log_perplexity").alias("perplexity"),
        F.when(F.col("log_perplexity_high").isNotNull(), 0.0).alias("lower_band"), F.exp("log_perplexity_high").alias("upper_band"),
        (~spelled).alias("misspelled"))
