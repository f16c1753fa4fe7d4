"""Documents as token ids in binary shard files, with constant-time access by document key.

A shard is two files.  ``<name>.ids`` holds the ids of all its documents one
after another as little-endian unsigned integers, two bytes each where the
vocabulary allows, else four.  ``<name>.idx`` is a NumPy archive: where each
document begins, and a minimal perfect hash of the document keys.  The hash
gives every key a slot of its own in a table without gaps; the slot stores a
fingerprint, which exposes keys that are not in the shard, and the document's
number.  Shards follow each other in ascending key order, and a manifest table
lists them.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rillet.llm import storage, wordhash
from rillet.session import work_folder

#: Ids after which a shard is closed, at the next document with another key.
SHARD_IDS = 1 << 26
#: Distinct text pieces whose ids a task remembers.
_KNOWN_PIECES = 1_000_000
#: Text encoded at once; memory grows by about 40 times as much.
_SLICE_BYTES = 1 << 20
#: Ids read from a shard at once.
_READ_IDS = 1 << 21
_MANIFEST = "part int, number int, path string, documents long, ids long, first_key long, last_key long"


def _byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _byte_kinds() -> np.ndarray:
    """1 letters, 2 digits, 3 ASCII marks, 0 all other bytes; a text may be cut where one of 1-3 meets another."""
    kinds = np.zeros(256, dtype=np.int8)
    kinds[33:127] = 3
    kinds[list(b"0123456789")] = 2
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[ord("'")] = 0
    return kinds


_KINDS = _byte_kinds()
_TABLE_BITS = 22
#: White space outside ASCII.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Encoder:
    """Encode whole texts, running the tokenizer once per distinct piece of text.

    The tokenizer splits texts into words, numbers and marks with at most one
    space before them, and never joins what it has split.  Texts cut at such
    places therefore get the same ids as in one go.  Pieces that are one word,
    number or run of marks go to the vocabulary's merges directly, all others
    through the whole tokenizer.  Texts with white space outside ASCII, or with
    a token added to the vocabulary such as an end mark, are encoded in one go.
    """

    def __init__(self, tokenizer_path: str):
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.letters = {b: c for b, c in enumerate(_byte_letters()) if b != 0x0A}
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.table = np.zeros(0, self.kind), np.zeros(1 << _TABLE_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        raw, offsets = wordhash.text_buffers(texts)
        if not len(raw):
            return self.ids[:0], np.zeros(len(texts), np.int64)
        begins, plain = _pieces(raw, offsets, self.added)
        ends = np.append(begins[1:], len(raw))
        keys = wordhash.hash_spans(raw, begins, ends)
        if len(self.keys) > _KNOWN_PIECES:
            self._forget()
        at = self._places(keys)
        missing = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        new, first = np.unique(keys[missing], return_index=True)
        absent = ~np.isin(new, self.keys, assume_unique=True)
        if absent.any():
            pick = missing[first[absent]]
            self._learn(raw, keys[pick], begins[pick], ends[pick], plain[pick])
            at = self._places(keys)
            missing = np.flatnonzero(self.keys[at] != keys)
        at[missing] = np.searchsorted(self.keys, keys[missing])
        take, sums = _ranges(self.starts[at], self.lengths[at])
        return self.ids[take], np.diff(sums[np.searchsorted(begins, offsets)])

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key should be among the known ones; wrong for some keys that share a place in the table."""
        return self.table[keys >> np.uint64(64 - _TABLE_BITS)].astype(np.int64)

    def _learn(self, raw: np.ndarray, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> None:
        """Encode pieces not met before, many to a call, and remember their ids."""
        take, sums = _ranges(begins[plain], ends[plain] - begins[plain] + 1)
        lines = raw[np.minimum(take, len(raw) - 1)]
        lines[sums[1:] - 1] = 0x0A
        words = lines.tobytes().decode("latin-1").translate(self.letters).split("\n")[:-1]
        found = self.merges.encode_batch(["\n".join(words[i:i + 500]) for i in range(0, len(words), 500)], add_special_tokens=False)
        sizes = [np.bincount(np.array(x.word_ids, dtype=np.int64)) for x in found]
        others = self.tokenizer.encode_batch([raw[b:e].tobytes().decode() for b, e in zip(begins[~plain], ends[~plain])], add_special_tokens=False)
        lengths = np.concatenate([np.zeros(0, np.int64), *sizes, np.array([len(x.ids) for x in others], dtype=np.int64)])
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *(np.array(x.ids, dtype=self.kind) for x in (*found, *others))])
        keys = np.concatenate([self.keys, keys[plain], keys[~plain]])
        sort = np.argsort(keys)
        self.keys, self.starts, self.lengths = keys[sort], np.concatenate([self.starts, starts])[sort], np.concatenate([self.lengths, lengths])[sort]
        self.table[self.keys >> np.uint64(64 - _TABLE_BITS)] = np.arange(len(self.keys))


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> Encoder:
    """The encoder of this process, which keeps what it has learned from one task to the next."""
    return Encoder(tokenizer_path)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all ranges one after another, and where each range's indices begin and the last end."""
    sums = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(starts - sums[:-1], lengths) + np.arange(sums[-1]), sums


def _pieces(raw: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places where texts can be cut without changing their ids, and which pieces are one word, number or run of marks.

    Of a run of white space, the last character stands apart from those before
    it; if it is a space, it belongs to what follows.
    """
    word, kind = wordhash.IS_WORD_BYTE[raw], _KINDS[raw]
    begin, last = np.zeros(len(raw) + 1, dtype=bool), np.zeros(len(raw) + 1, dtype=bool)
    begin[offsets[:-1]] = True
    last[offsets[1:] - 1] = True
    cut = np.zeros(len(raw), dtype=bool)
    cut[1:] = (word[:-1] & ~word[1:]) | (word[1:] & ~word[:-1] & (raw[:-1] != 0x20))
    cut[1:-1] |= ~word[1:-1] & word[2:] & ~last[1:-2]
    cut[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    marked = _texts_with_added_token(raw, offsets, added)
    for row in (*_texts_with_wide_space(raw, offsets), *marked):
        cut[offsets[row]:offsets[row + 1]] = False
    begins = np.flatnonzero(begin[:-1] | cut)
    ends = np.append(begins[1:], len(raw))
    first = np.minimum(begins + (raw[begins] == 0x20), ends - 1)
    odd = np.concatenate([[0], np.cumsum(kind == 0, dtype=np.int64)])
    mixed = np.concatenate([[0, 0], np.cumsum(kind[1:] != kind[:-1], dtype=np.int64)])
    plain = (odd[ends] == odd[first]) & (mixed[ends] == mixed[first + 1])
    plain[np.searchsorted(begins, offsets[marked])] = False
    return begins, plain


def _texts_with_added_token(raw: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> np.ndarray:
    data, found = raw.tobytes(), set()
    for token in added:
        at = data.find(token)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            found.add(row)
            at = data.find(token, int(offsets[row + 1]))
    return np.array(sorted(found), dtype=np.int64)


def _texts_with_wide_space(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lead = np.flatnonzero(np.isin(raw, [0xC2, 0xE1, 0xE2, 0xE3]))
    second, third = raw[np.minimum(lead + 1, len(raw) - 1)], raw[np.minimum(lead + 2, len(raw) - 1)]
    code = (raw[lead].astype(np.int64) << 16) | (second.astype(np.int64) << 8) | np.where(raw[lead] == 0xC2, 0, third)
    wide = [int.from_bytes(chr(c).encode().ljust(3, b"\0"), "big") for c in _WIDE_SPACES]
    return np.unique(np.searchsorted(offsets, lead[np.isin(code, wide)], side="right") - 1)


def _hash_keys(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return wordhash.mix(keys.astype(np.int64).view(np.uint64) + np.asarray(seed, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash of distinct keys: ``pilots`` per bucket, ``fingerprints`` and ``rows`` per slot.

    Keys are hashed into as many buckets as there are keys.  For buckets with
    several keys, largest first, seeds are tried until all their keys fall on
    free slots.  A bucket with one key stores its slot itself, as a negative
    number.
    """
    n = len(keys)
    pilots, slots = np.zeros(n, np.int32), np.zeros(n, np.int64)
    if n:
        bucket = (_hash_keys(keys, 0) % np.uint64(n)).astype(np.int64)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=n)
        ends = np.cumsum(sizes)
        taken = np.zeros(n, dtype=bool)
        for b in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
            own, pilot = order[ends[b] - sizes[b]:ends[b]], 1
            while True:
                at = (_hash_keys(keys[own], pilot) % np.uint64(n)).astype(np.int64)
                if not taken[at].any() and len(set(at.tolist())) == len(at):
                    break
                pilot += 1
            taken[at], slots[own], pilots[b] = True, at, pilot
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        slots[order[ends[single] - 1]], pilots[single] = free, -free - 1
    fingerprints, rows = np.zeros(n, np.uint32), np.zeros(n, np.int64)
    fingerprints[slots] = (_hash_keys(keys, 2**32) >> np.uint64(32)).astype(np.uint32)
    rows[slots] = np.arange(n)
    return {"pilots": pilots, "fingerprints": fingerprints, "rows": rows}


class Shard:
    """One shard opened for reading."""

    def __init__(self, path: str):
        self.files, self.path = storage.file_system(path)
        with self.files.open_input_file(f"{self.path}.idx") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self.width = int(self.index["width"])

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids at places ``first`` to ``last`` of the shard."""
        with self.files.open_input_file(f"{self.path}.ids") as f:
            return np.frombuffer(f.read_at((last - first) * self.width, first * self.width), dtype=f"<u{self.width}")

    def find(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with this key, or None if the shard has no such document."""
        index, n = self.index, len(self.index["pilots"])
        if not n:
            return None
        keys = np.array([key], dtype=np.int64)
        pilot = int(index["pilots"][int(_hash_keys(keys, 0)[0] % np.uint64(n))])
        slot = -pilot - 1 if pilot < 0 else int(_hash_keys(keys, pilot)[0] % np.uint64(n))
        if index["fingerprints"][slot] != np.uint32(_hash_keys(keys, 2**32)[0] >> np.uint64(32)):
            return None
        row = int(index["first_rows"][index["rows"][slot]])
        return self.ids(int(index["offsets"][row]), int(index["offsets"][row + 1]))


class _ShardWriter:
    def __init__(self, folder: str, part: int, number: int, width: int):
        self.files, root = storage.file_system(folder)
        self.name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}"
        self.root, self.folder, self.part, self.number, self.width = root, folder, part, number, width
        self.out = self.files.open_output_stream(f"{root}/{self.name}.ids")
        self.keys: list[int | None] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: list[int | None], ids: np.ndarray, counts: np.ndarray) -> None:
        self.out.write(ids.tobytes())
        self.keys += keys
        self.counts.append(counts)
        self.size += len(ids)

    def close(self) -> tuple:
        self.out.close()
        known = np.array([k is not None for k in self.keys], dtype=bool)
        rows = np.flatnonzero(known)
        keys, first = np.unique(np.array([k for k in self.keys if k is not None], dtype=np.int64), return_index=True)
        saved = io.BytesIO()
        np.savez(saved, width=self.width, offsets=np.concatenate([[0], np.cumsum(np.concatenate(self.counts))]).astype(np.int64),
                 keys=np.array([k or 0 for k in self.keys], dtype=np.int64), known=known, first_rows=rows[first], **build_index(keys))
        with self.files.open_output_stream(f"{self.root}/{self.name}.idx") as f:
            f.write(saved.getvalue())
        return (self.part, self.number, f"{self.folder}/{self.name}", len(self.keys), self.size,
                int(keys[0]) if len(keys) else None, int(keys[-1]) if len(keys) else None)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                 shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode every text, append ``end_id``, and write shard files in ascending key order; returns the manifest.

    ``folder`` must be shared by all executors.  A repeated task writes files
    under new names, and the manifest lists only those of the tasks that
    counted.  Null and empty texts are documents of the end id alone.  Rows
    without a key come first and can only be read in sequence; of several rows
    with one key, keyed access finds the first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, writer, last = TaskContext.get().partitionId(), 0, None, None
        closed, encode = [], encoder(tokenizer_path)
        for batch in batches:
            for a, b in wordhash.slices(batch.column(1), _SLICE_BYTES):
                keys = batch.column(0).slice(a, b - a).to_pylist()
                ids, counts = encode.encode(batch.column(1).slice(a, b - a))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                if writer and writer.size >= shard_ids and keys[0] != last:
                    closed.append(writer.close())
                    writer = None
                if writer is None:
                    writer, number = _ShardWriter(folder, part, number, encode.kind.itemsize), number + 1
                writer.add(keys, ids, counts + 1)
                last = keys[-1]
        if writer:
            closed.append(writer.close())
        names = [field.split()[0] for field in _MANIFEST.split(", ")]
        kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kinds[field.split()[1]]) for field, c in zip(
            _MANIFEST.split(", "), zip(*closed) if closed else [[]] * len(names))], names=names)

    files, root = storage.file_system(folder)
    files.create_dir(root, recursive=True)
    source = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    ordered = source.repartitionByRange(parts, "key").sortWithinPartitions("key")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read shard files back: one row per document with its place among all ids, its length and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """
    spark = manifest.sparkSession
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(path)
                offsets, row = shard.index["offsets"], 0
                while row < len(offsets) - 1:
                    end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _READ_IDS, side="right")) - 1)
                    ids = shard.ids(int(offsets[row]), int(offsets[end])).astype("<u4")
                    cuts = offsets[row:end + 1] - offsets[row]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.index["keys"][row:end], mask=~shard.index["known"][row:end]),
                        pa.array(start + offsets[row:end]), pa.array(np.diff(cuts)),
                        pa.array([zlib.crc32(ids[x:y]) for x, y in zip(cuts[:-1], cuts[1:])], pa.int64())],
                        names=[id_col, "start", "n_tokens", "ids_crc32"])
                    row = end

    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A fresh folder for shard files in the session's shared work folder."""
    return work_folder(docs.sparkSession, "tokens")
