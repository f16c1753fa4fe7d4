"""Toxicity scores from a factorization machine over hashed terms.

A linear weight per term misses pairs that are harmful only together.  The
factorization machine adds, for every pair of terms in a document, the product
of two short learned vectors, at a cost linear in the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import samples, wordhash

HASH_BITS = 18
FACTORS = 4
#: Batches learned from with all terms, and then with the strongest ones.
STEPS = (300, 1500)
BATCH = 256
#: First bytes of a word that make a term of their own, so that inflected forms share one.
STEM_BYTES = 4
#: Documents of the sample that must hold a term for it to get weights.
MIN_DOCS = 5
#: Terms that the final model has weights for.
TERMS = 300
L2 = 1e-4
RATE = 0.2
THRESHOLD = 0.5


@dataclass
class FactorizationMachine:
    """Weights of the terms; ``slots`` maps a term's hash bucket to its row, where row 0 has no effect."""

    slots: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-odds per document, given the distinct term rows of all documents one after another."""
        return self.bias + _sums(self.linear[rows], offsets) + _pairwise(self.factors[rows], offsets)[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for every text."""
        out = np.empty(len(texts))
        for a, b in wordhash.slices(texts):
            rows, offsets = distinct_terms(texts.slice(a, b - a), self.slots)
            out[a:b] = 1 / (1 + np.exp(-np.clip(self.margins(rows, offsets), -30, 30)))
        return out


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _pairwise(factors: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum over all pairs of terms of the product of their vectors, and the summed vectors."""
    total = _sums(factors, offsets)
    return 0.5 * (total**2 - _sums(factors**2, offsets)).sum(axis=1), total


def distinct_terms(texts: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hash buckets (or, with ``slots``, weight rows above 0) of each text's words and their stems."""
    words, offsets = wordhash.hash_words(texts, word_bytes=wordhash.IS_LETTER_BYTE)
    stems, _ = wordhash.hash_words(texts, word_bytes=wordhash.IS_LETTER_BYTE, prefix=STEM_BYTES)
    owner = np.tile(np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets)), 2)
    rows = (np.concatenate([words, ~stems]) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    if slots is not None:
        rows = slots[rows]
        owner, rows = owner[rows > 0], rows[rows > 0]
    pairs = np.unique((owner << HASH_BITS) | rows)
    return pairs & ((1 << HASH_BITS) - 1), np.searchsorted(pairs >> HASH_BITS, np.arange(len(texts) + 1))


def fit(terms: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit on the distinct hash buckets of each labelled document, first with all terms, then with the strongest.

    A term is judged by what it changes together with the others of its
    documents, so one that tells nothing alone stays if its pairs do.  Leaving
    the weak ones out keeps their noise from adding up in long texts.
    """
    counts = np.bincount(np.concatenate([*terms, np.zeros(0, np.int32)]), minlength=1 << HASH_BITS)
    seen = np.flatnonzero(counts >= MIN_DOCS)
    rough = _descend(seen, terms, labels, STEPS[0])
    effect = np.zeros(len(seen) + 1)
    for start in range(0, len(terms), BATCH):
        batch = [rough.slots[t] for t in terms[start:start + BATCH]]
        rows, offsets = np.concatenate(batch), np.concatenate([[0], np.cumsum([len(r) for r in batch])])
        others = np.repeat(_pairwise(rough.factors[rows], offsets)[1], np.diff(offsets), axis=0) - rough.factors[rows]
        change = rough.linear[rows] + (rough.factors[rows] * others).sum(axis=1)
        effect += np.bincount(rows, change**2, minlength=len(effect))
    effect = effect[1:]
    return _descend(np.sort(seen[np.argsort(-effect, kind="stable")[:TERMS]]), terms, labels, STEPS[1])


def _descend(telling: np.ndarray, terms: list[np.ndarray], labels: np.ndarray, steps: int, seed: int = 7) -> FactorizationMachine:
    """Mini-batch AdaGrad with weights for the hash buckets ``telling`` only."""
    positives = float(labels.sum())
    rate = (positives + 0.5) / (len(labels) + 1)
    slots = np.zeros(1 << HASH_BITS, dtype=np.int32)
    slots[telling] = np.arange(1, len(telling) + 1)
    docs = [r[r > 0] for r in (slots[t] for t in terms)]
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(slots, float(np.log(rate / (1 - rate))), np.zeros(len(telling) + 1),
                                 rng.normal(0, 0.01, (len(telling) + 1, FACTORS)))
    model.factors[0] = 0
    if not 0 < positives < len(labels):
        return model
    seen_linear, seen_factors, seen_bias = np.full(len(telling) + 1, 1e-6), np.full(model.factors.shape, 1e-6), 1e-6
    for _ in range(-(-steps * BATCH // len(docs))):
        order = rng.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            batch = order[start:start + BATCH]
            rows = np.concatenate([docs[i] for i in batch])
            offsets = np.concatenate([[0], np.cumsum([len(docs[i]) for i in batch])])
            pair, total = _pairwise(model.factors[rows], offsets)
            margin = np.clip(model.bias + _sums(model.linear[rows], offsets) + pair, -30, 30)
            error = (1 / (1 + np.exp(-margin)) - labels[batch]) / len(batch)
            owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
            used, place = np.unique(rows, return_inverse=True)
            gradient = np.bincount(place, error[owner], minlength=len(used)) + L2 * model.linear[used]
            seen_linear[used] += gradient**2
            for k in range(FACTORS):
                own = model.factors[rows, k]
                slope = np.bincount(place, error[owner] * (total[owner, k] - own), minlength=len(used)) + L2 * model.factors[used, k]
                seen_factors[used, k] += slope**2
                model.factors[used, k] -= 0.3 * RATE * slope / np.sqrt(seen_factors[used, k])
            model.linear[used] -= RATE * gradient / np.sqrt(seen_linear[used])
            seen_bias += error.sum() ** 2
            model.bias -= RATE * error.sum() / np.sqrt(seen_bias)
    return model


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, rows: int = samples.SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in wordhash.slices(batch.column(0)):
                found, offsets = distinct_terms(batch.column(0).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.astype(np.int32))),
                     batch.column(1).slice(a, b - a)], names=["terms", "label"])

    sample = samples.labelled_texts(docs, labels, "toxic", folds, fold, rows).mapInArrow(terms, "terms array<int>, label int").toArrow()
    found = [x.values.to_numpy() for x in sample["terms"]]
    return fit(found, sample["label"].to_numpy().astype(float))


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of being toxic to every row.

    Null and empty texts get the score of a text without known terms.  All
    columns are kept; one named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(place)))],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score, schema)
