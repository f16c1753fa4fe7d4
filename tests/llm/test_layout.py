"""Sharding, mixing, token files and web archives: laws and exact round trips."""

import gzip
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import mixing, sharding, token_files, warc
from rillet.llm.queries import tokenizer_path


def test_more_shards_take_keys_only_into_new_ones(spark):
    keys = spark.range(3000).select("id", *(sharding.jump_shard("id", n).alias(f"s{n}") for n in (1, 2, 8, 9, 40))).collect()
    for row in keys:
        assert row.s1 == 0 and (row.s2 == row.s8 or row.s8 >= 2) and (row.s8 == row.s9 or row.s9 == 8) and (row.s9 == row.s40 or row.s40 >= 9)
    sizes = Counter(r.s8 for r in keys)
    assert len(sizes) == 8 and max(sizes.values()) < 1.25 * 3000 / 8


def test_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 90 if i % 7 else None, f"t{i}", i) for i in range(200)], "doc_id long, text string, shard int")
    placed = sharding.shard_documents(docs, 3)
    slots = defaultdict(list)
    for row in placed.collect():
        slots[row.shard].append(row.slot)
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    assert sum(map(len, slots.values())) == 200 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0


@pytest.fixture(scope="module")
def sources(spark):
    sizes = {"large": 600, "small": 60, None: 100}
    return spark.createDataFrame([(i, "w " * 9, s) for s, n in sizes.items() for i in range(n)], "doc_id long, text string, source string")


def test_mix_repeats_small_sources_up_to_the_limit(sources):
    rows = mixing.mix_sources(sources, max_passes=3.0, block_tokens=500).collect()
    times = Counter((r.source, r.doc_id) for r in rows)
    share = {s: sum(n for (x, _), n in times.items() if x == s) / n for s, n in (("large", 600), ("small", 60), (None, 100))}
    assert share["large"] == 1 and 2.9 <= share["small"] <= 3.05 and 1 < share[None] < share["small"]
    blocks = Counter(r.mix_block for r in rows)
    small = Counter(r.mix_block for r in rows if r.source == "small")
    assert max(blocks.values()) <= 1.2 * min(blocks.values()) and max(small.values()) - min(small[b] for b in blocks) <= 2


def test_mix_meets_an_entropy_and_a_budget(sources):
    totals = sources.groupBy("source").agg(F.sum(mixing.tokens(F.col("text"))).alias("tokens"))
    sizes = np.array([r.tokens for r in totals.collect()], dtype=float)
    power = mixing.exponent(totals, None, 0.95)
    weights = sizes**power / (sizes**power).sum()
    assert abs(-(weights * np.log(weights)).sum() - 0.95) < 1e-3
    rows = mixing.mix_sources(sources, budget=2000).collect()
    assert abs(10 * len(rows) - 2000) <= 40
    assert mixing.mix_sources(sources.limit(0)).count() == 0


ODD = ["", None, "a  b\n\nc \n d\t\te ", "it's   x　　 y ", " \n ", "don't 123abc  <|endoftext|> x\r\n", "\n\nfoo!'s\n bar", "日本語 です。   z", "x" * 5000]


def test_token_files_round_trip(spark):
    texts = ODD + [f"word{i} and {i} more, " * (i % 50) for i in range(300)]
    docs = spark.createDataFrame([(3 * i - 5, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1), (4, "again", 2)], "doc_id long, text string, start int")
    manifest = token_files.write_tokens(docs, token_files.token_folder(docs), tokenizer_path(), shard_ids=2000)
    plain = Tokenizer.from_file(tokenizer_path())
    expected = {3 * i - 5: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    found = sorted(token_files.read_tokens(manifest).collect(), key=lambda r: r.start)
    assert found[0].doc_id is None and [r.doc_id for r in found[1:]] == sorted([*expected, 4])
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
        if row.doc_id not in (None, 4):
            assert row.ids_crc32 == zlib.crc32(np.array(expected[row.doc_id], "<u4").tobytes())
    shards = [(r, token_files.Shard(r.path)) for r in manifest.collect()]
    for key, ids in expected.items():
        if key != 4:
            hits = [s.find(key) for r, s in shards if r.first_key <= key <= r.last_key]
            assert [h.tolist() for h in hits if h is not None] == [ids]
    assert all(s.find(key) is None for _, s in shards for key in (10**9, -7, 5))


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000):
        index = token_files.build_index(np.arange(n) * 7 - 3)
        assert sorted(index["rows"].tolist()) == list(range(n))


def test_encoder_equals_the_tokenizer():
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice([*" \n\t ab's1.é ", "<|endoftext|>"], size=rng.integers(0, 14))) for _ in range(3000)]
    encoder = token_files.Encoder(tokenizer_path())
    ids, counts = encoder.encode(pa.array(texts))
    ends = np.cumsum(counts)
    plain = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert all(ids[e - n:e].tolist() == p.ids for e, n, p in zip(ends, counts, plain))


def test_archives_round_trip(spark, scratch):
    big, other = "é" * 600, "x" * 3000
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c\n", big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", other), (None, "u", "")]
    warc.register(spark)
    warc.archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(scratch)
    records = spark.read.format("warc").load(scratch)
    found = {r.page: r for r in records.withColumn("page", warc.page_of("record_id")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.record_type == "revisit"} == {
        1: ("revisit", "urn:page:3"), 2: ("revisit", "urn:page:3")}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (found[key].payload_length, found[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[key].payload is None if found[key].record_type == "revisit" else bytes(found[key].payload) == data
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where("record_id = 'urn:page:7'").first().payload_length == 3000
    unpacked = b"".join(gzip.open(os.path.join(scratch, n)).read() for n in os.listdir(scratch) if n.endswith(".gz"))
    assert unpacked.count(b"WARC/1.1\r\n") == len(pages)


def test_plain_archives_are_read(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    data = [record % (i, len(http), http) for i in (1, 2)]
    with open(f"{scratch}/a.warc", "wb") as f:
        f.write(b"".join(data))
    with open(f"{scratch}/b.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, data)))
    warc.register(spark)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(scratch).collect()] == [b"hello"] * 4
    warc.archive_records(spark.createDataFrame([(1, "u", "own")], "page_id long, url string, html string")).write.format("warc").mode("append").save(scratch)
    assert sorted(bytes(r.payload) for r in spark.read.format("warc").load(scratch).collect()) == [b"hello"] * 4 + [b"own"]
