"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), which on UTF-8 text equals the
regular expression ``[^\\x20\\x09-\\x0D]+``.  Every word becomes a 64-bit
polynomial hash; no Python object is made per word.  Texts are read in slices
of bounded size, so memory does not follow the length of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[_SPACES] = False

#: Letters, digits and all bytes of non-ASCII characters: words without the punctuation around them.
IS_LETTER_BYTE = np.arange(256) >= 128
for _first, _last in (b"az", b"AZ", b"09"):
    IS_LETTER_BYTE[_first:_last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A pseudo-random 64-bit value per byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and the offsets where each begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text; a longer text is a range of its own."""
    _, offsets = text_buffers(texts)
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield start, end
        start = end


def word_bounds(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = IS_WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end; a word never crosses from one text into the next."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(texts: pa.Array, fold_case: bool = True, word_bytes: np.ndarray = IS_WORD_BYTE,
               prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the offsets where each text's words begin.

    ``word_bytes`` marks the bytes that belong to words; all others separate
    them.  With ``prefix`` only that many first bytes of each word count.
    """
    raw, offsets = text_buffers(texts)
    begins, ends = word_bounds(raw, offsets, word_bytes)
    stops = np.minimum(ends, begins + prefix) if prefix else ends
    return hash_spans(raw, begins, stops, fold_case), np.searchsorted(begins, offsets)


def hash_spans(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the byte ranges ``begins`` to ``ends``, which ascend and don't overlap."""
    hashes = np.empty(len(begins), dtype=np.uint64)
    values = _byte_values(fold_case)
    first = 0
    while first < len(begins):
        base = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _PIECE_BYTES, side="right")))
        piece = raw[base:ends[last - 1]]
        size = _PIECE_BYTES if len(piece) <= _PIECE_BYTES else 1 << int(len(piece)).bit_length()
        up, down = _powers(size)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=sums[1:])
        b, e = begins[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[e] - sums[b]) * down[b]
        first = last
    return mix(hashes)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, with offsets per text.

    A text with fewer words gives one shingle of its whole word sequence; one
    without words gives none.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - size + 1, 0)
    out_counts = np.where((full == 0) & (counts > 0), 1, full)
    out_offsets = np.concatenate([[0], np.cumsum(out_counts)])
    n = len(words) - size + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(size):
        if n > 0:
            runs = mix(runs + words[k:k + n]) if k == size - 1 else (runs + words[k:k + n]) * np.uint64(_BASE)
    keep = np.repeat(offsets[:-1] - out_offsets[:-1], out_counts) + np.arange(out_offsets[-1])
    out = runs[np.minimum(keep, max(n - 1, 0))] if n > 0 else np.zeros(out_offsets[-1], dtype=np.uint64)
    for row in np.flatnonzero((full == 0) & (counts > 0)):
        value = counts[row:row + 1].astype(np.uint64)
        for k in range(offsets[row], offsets[row + 1]):
            value = mix(value + words[k:k + 1])
        out[out_offsets[row]] = value[0]
    return out, out_offsets
