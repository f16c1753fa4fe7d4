"""Quality scores from gradient-boosted trees over statistics of a document.

The statistics are shares of kinds of characters, words and lines, all computed
for a batch of texts at once.  Trees are grown on binned statistics and kept as
flat arrays, one row per tree, so scoring moves all documents of a batch one
level down at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import samples, wordhash

FEATURES = [
    "log_words", "word_length", "word_length_spread", "upper", "digits", "marks", "symbols", "non_ascii",
    "exclamations", "bars", "sentence_ends", "words_per_line", "repeated_words", "repeated_pairs", "repeated_lines",
    "marked_words",
]
BINS = 64
TREES = 80
DEPTH = 4
SHRINKAGE = 0.15
L2 = 1.0
MIN_HESSIAN = 2.0


def _class(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=np.float32)
    found[list(characters)] = 1
    return found


_UPPER, _DIGITS = _class(bytes(range(65, 91))), _class(b"0123456789")
_MARKS = _class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_SYMBOLS, _ENDS = _class(b"#*$%&|<>"), _class(b".?!")
_WIDE, _LEADING = _class(bytes(range(192, 256))), 1 - _class(bytes(range(128, 192)))


def _repeated_share(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each document's hashes that repeat an earlier one of the same document."""
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((owner << np.uint64(40)) | (values >> np.uint64(24)))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(again.astype(np.int64), minlength=len(counts)) / np.maximum(counts, 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """The statistics named in ``FEATURES``, one row per text; an empty or null text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for a, b in wordhash.slices(texts):
        out[a:b] = _statistics(texts.slice(a, b - a))
    return out


def _statistics(texts: pa.Array) -> np.ndarray:
    raw, offsets = wordhash.text_buffers(texts)
    begins, ends = wordhash.word_bounds(raw, offsets)
    of = np.searchsorted(begins, offsets)
    words = np.diff(of)
    some = np.maximum(words, 1)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[at[1:]] - sums[at[:-1]]

    letters = np.concatenate([[0], np.cumsum(_LEADING[raw], dtype=np.int64)])
    lengths = letters[ends] - letters[begins]
    characters = np.maximum(total(lengths, of), 1)
    mean = total(lengths, of) / some
    spread = np.sqrt(np.maximum(total(lengths.astype(np.float64) ** 2, of) / some - mean**2, 0))
    shares = {name: total(kind[raw], offsets) / characters for name, kind in
              (("upper", _UPPER), ("digits", _DIGITS), ("marks", _MARKS), ("symbols", _SYMBOLS), ("non_ascii", _WIDE))}
    hashes, _ = wordhash.hash_words(texts)
    pairs, at = wordhash.shingle_hashes(hashes, of, 2)
    lines, line_at = wordhash.hash_words(texts, word_bytes=np.arange(256) != 10)
    last = raw[ends - 1] if len(ends) else raw[:0]
    columns = {
        "log_words": np.log1p(words), "word_length": mean, "word_length_spread": spread, **shares,
        "exclamations": total(raw == ord("!"), offsets) / some, "bars": total(raw == ord("|"), offsets) / some,
        "sentence_ends": total(_ENDS[last], of) / some, "words_per_line": words / np.maximum(np.diff(line_at), 1),
        "repeated_words": _repeated_share(hashes, of), "repeated_pairs": _repeated_share(pairs, at),
        "repeated_lines": _repeated_share(lines, line_at), "marked_words": total(_MARKS[last], of) / some,
    }
    return np.stack([columns[name] for name in FEATURES], axis=1)


@dataclass
class BoostedTrees:
    """Complete binary trees in heap order: node ``i`` has children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        margin = np.full(len(rows), self.base)
        every, inner = np.arange(len(rows)), self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            margin += leaves[node - inner]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Grow the trees level by level on histograms of gradients."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(rate / (1 - rate))), 2**DEPTH - 1
    if len(rows) == 0:
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    margin = np.full(len(rows), base)
    grown = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = p - labels, p * (1 - p)
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            split = np.full(width, BINS)
            for f, column in enumerate(binned):
                cell = (node - first) * BINS + column
                g = np.bincount(cell, gradient, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, hessian, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
                gain[(h < MIN_HESSIAN) | (all_h - h < MIN_HESSIAN)] = 0
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                split[better] = at[better]
                features[first + better], cuts[first + better] = f, edges[f][at[better]]
            node = 2 * node + 1 + (binned[features[node], np.arange(len(rows))] > split[node - first])
        g = np.bincount(node - inner, gradient, minlength=inner + 1)
        h = np.bincount(node - inner, hessian, minlength=inner + 1)
        leaves = -SHRINKAGE * g / (h + L2)
        margin += leaves[node - inner]
        grown.append((features, cuts, leaves))
    return BoostedTrees(base, *(np.stack(x) for x in zip(*grown)))


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, rows: int = samples.SAMPLE_ROWS) -> BoostedTrees:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float32())), batch.column(1)], names=["stats", "label"])

    sample = samples.labelled_texts(docs, labels, "quality", folds, fold, rows).mapInArrow(measure, "stats array<float>, label int").toArrow()
    stats = sample["stats"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES)) if len(sample) else np.zeros((0, len(FEATURES)))
    return fit(stats, sample["label"].to_numpy().astype(float))


def with_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of good quality to every row.

    Null and empty texts are scored by their zero statistics.  All columns are
    kept; one named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(statistics(batch.column(place))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score, schema)
