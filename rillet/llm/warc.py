"""Web archive (WARC) files as a Spark data source.

``df.write.format("warc").save(path)`` writes one gzip member per record, and
``spark.read.format("warc").load(path)`` reads archives back.  Each member says
in its gzip header how long it is (the ``sl`` field that the WARC standard
describes), so a record whose type or headers are not asked for is skipped
without unpacking its payload.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)

from rillet.llm import storage

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
#: Payloads shorter than this are always stored, since a reference to another record saves nothing.
MIN_SHARED_BYTES = 1000
_HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
_FILE_BYTES = 256 << 20
_PARTITION_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
#: Beginning of the names of files written here, which count only once a list names them.
_OWN = "records-"
_DATE = "2000-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(record: bytes) -> bytes:
    """One gzip member that states its own packed and unpacked length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _clean(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_clean(row['record_id'])}>", f"WARC-Date: {_DATE}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
             "Content-Type: application/http;msgtype=response"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_clean(row['target_uri'])}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{_clean(row['refers_to'])}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    head = "\r\n".join([*lines, f"Content-Length: {len(http) + len(payload)}"])
    return b"".join([head.encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def _fields(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of bounded size; only those of tasks that counted are listed for readers."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = storage.file_system(self.path)
        files.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or size >= _FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{_OWN}{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                member = _member(_record({name: batch.column(name)[i].as_py() for name in batch.schema.names}))
                out.write(member)
                size += len(member)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list) -> None:
        files, root = storage.file_system(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/_files-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps([name for m in messages if m for name in m.names]).encode())


@dataclass
class Archives(InputPartition):
    paths: list[str] = field(default_factory=list)


class WarcReader(DataSourceReader):
    """Reads archives, several small ones or one large one per task.

    Equality, ``IN`` and prefix filters on the columns that are record headers
    are applied before a payload is unpacked.
    """

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if name in _HEADERS and isinstance(f, EqualTo):
                self.wanted.append((name, "in", (f.value,)))
            elif name in _HEADERS and isinstance(f, In):
                self.wanted.append((name, "in", tuple(f.value)))
            elif name in _HEADERS and isinstance(f, StringStartsWith):
                self.wanted.append((name, "prefix", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Archives]:
        files, root = storage.file_system(self.path)
        found = {f.base_name: f for f in files.get_file_info(pafs.FileSelector(root)) if f.is_file}
        lists = [f for name, f in found.items() if name.startswith("_files-")]
        names = [n for n in found if n.endswith((".warc.gz", ".warc"))]
        if lists:
            names = {n for n in names if not n.startswith(_OWN)}.union(*(json.loads(files.open_input_file(f.path).read()) for f in lists))
        parts, size = [Archives()], 0
        for name in sorted(names, key=lambda n: found[n].size):
            if size and size + found[name].size > _PARTITION_BYTES:
                parts.append(Archives())
                size = 0
            parts[-1].paths.append(found[name].path)
            size += found[name].size
        return parts

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        files, _ = storage.file_system(self.path)
        schema = pa.schema([(n, pa.int64() if n == "payload_length" else pa.binary() if n == "payload" else pa.string())
                            for n in (f.split()[0] for f in SCHEMA.split(", "))])
        rows, size = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as f:
                for row in self._records(f, path.endswith(".gz")):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _accepts(self, row: dict) -> bool:
        for name, how, values in self.wanted:
            value = row[name]
            if value is None or (value not in values if how == "in" else not value.startswith(values[0])):
                return False
        return True

    def _records(self, f: pa.NativeFile, packed: bool) -> Iterator[dict]:
        end, at = f.size(), 0
        while at < end:
            block = _Block(f, at, packed)
            head = _fields(block.until(b"\r\n\r\n"))
            row = {name: head.get(header.lower()) for name, header in _HEADERS.items()}
            row |= {name: row[name].strip("<>") for name in ("record_id", "refers_to") if row[name]}
            length = int(head.get("content-length", 0))
            if self._accepts(row):
                http = block.until(b"\r\n\r\n") if "application/http" in head.get("content-type", "") else b""
                stored = length - (len(http) + 4 if http else 0)
                digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
                row["payload_digest"] = base64.b32decode(digest).hex() if len(digest) == 32 else digest or None
                row["payload_length"] = int(_fields(http).get("content-length", stored)) if http else stored
                row["payload"] = block.take(stored) if self.with_payload and row["record_type"] != "revisit" else None
                yield row
            at = block.next_record(length)


class _Block:
    """One record, unpacked only as far as it is read."""

    def __init__(self, f: pa.NativeFile, at: int, packed: bool):
        self.f, self.at, self.packed, self.read_to, self.data, self.used = f, at, packed, at, b"", 0
        self.unpacker = zlib.decompressobj(31) if packed else None
        self.size = None
        if packed:
            start = f.read_at(24, at)
            if len(start) == 24 and start[3] & 4 and start[12:14] == b"sl":
                self.size = struct.unpack("<I", start[16:20])[0]

    def _more(self) -> bool:
        limit = _READ_BYTES if self.size is None else min(_READ_BYTES, self.at + self.size - self.read_to)
        if self.unpacker and self.unpacker.unconsumed_tail:
            chunk = self.unpacker.unconsumed_tail
        else:
            chunk = self.f.read_at(limit, self.read_to) if limit > 0 else b""
            self.read_to += len(chunk)
        if not chunk or (self.unpacker and self.unpacker.eof):
            return False
        self.data += self.unpacker.decompress(chunk, max(4096, len(self.data))) if self.unpacker else chunk
        return True

    def until(self, mark: bytes) -> bytes:
        while (found := self.data.find(mark, self.used)) < 0:
            if not self._more():
                raise ValueError("truncated archive record")
        out, self.used = self.data[self.used:found], found + len(mark)
        return out

    def take(self, size: int) -> bytes:
        while len(self.data) < self.used + size:
            if not self._more():
                raise ValueError("truncated archive record")
        return self.data[self.used:self.used + size]

    def next_record(self, length: int) -> int:
        if self.size is not None:
            return self.at + self.size
        if not self.packed:
            start = self.data.find(b"\r\n\r\n") + 4
            return self.at + start + length + 4
        while not self.unpacker.eof and self._more():
            pass
        return self.read_to - len(self.unpacker.unused_data)


class WarcDataSource(DataSource):
    """``format("warc")``.  The option ``payload`` = ``false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark pass filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> DataFrame:
    """Turn pages into records, storing each payload of at least 1000 bytes once.

    Of the pages with equal payloads, that with the largest id keeps it and the
    others refer to it.  Rows repeated under this id all keep it.  A null page
    is an empty payload; a page without an id is stored under the empty id.
    """
    html = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    found = pages.select(F.col(id_col).cast("string").alias("key"), F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), html.alias("payload"))
    found = found.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload").cast("long"))
    copies = (found.where(F.col("payload_length") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").drop("n"))
    found = found.join(copies, "payload_digest", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    name = F.concat(F.lit("urn:page:"), F.coalesce("key", F.lit("")))
    return found.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name.alias("record_id"), "target_uri",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("kept").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_length", F.when(~revisit, F.col("payload")).alias("payload"))


def page_of(record_id):
    """The page id within a record id written by ``archive_records``."""
    return F.nullif(F.substring_index(record_id, ":", -1), F.lit("")).cast("long")
