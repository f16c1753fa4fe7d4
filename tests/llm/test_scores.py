"""Quality rules against plain Python, and classifiers on documents they were not fitted on."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import perplexity, queries, quality, toxicity, word_pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words, seen, repeats, covered = WORD.findall(text or ""), set(), 0, set()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if times[w] > 1 else set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)]


def test_text_counts_equal_plain_python():
    texts = [None, "", "a", "a b c a b c", "é é é é", "x\nx\n x\n\n \n x\r\nx\r", "a b\nc a b c d|# <*>", "q " * 500, "\x0b\x0c", "one\ntwo\none two one\ntwo"]
    found = perplexity.text_counts(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [[int(found[n][i]) for n in names] for i in range(len(texts))] == [counted(t) for t in texts]


def test_rules_keep_prose_and_reject_noise(spark):
    # Made-up prose and noise.
    rng = random.Random(3)
    words = "the old house near river was sold again in spring and nobody town knew why number mattered so much while rain fell on every roof".split()
    docs = [(i, " ".join(rng.choices(words, k=60 + i)), "en") for i in range(60)]
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(8)) for _ in range(80))
    docs += [(100, noise, "en"), (101, None, "en"), (102, "", None), (103, "too short", "xx"), (None, docs[0][1], "en")]
    found = {r.doc_id: r for r in perplexity.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(docs) and not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[102].base_failed and found[103].base_failed
    assert all(found[i].kept != found[i].base_failed for i in range(60))


def test_rules_reject_words_in_senseless_order(spark):
    # A made-up language in which three words can follow each word.
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("ba", "de", "ki", "lo", "mu", "ra", "so", "ti") for b in ("na", "ve", "go", "li") for c in ("n", "rt", "l", "sh", "m", "ck", "st", "p")]
    after = {w: rng.sample(words, 3) for w in words}
    texts = []
    for _ in range(120):
        text = [rng.choice(words)]
        while len(text) < 150:
            text.append(rng.choice(after[text[-1]]))
        texts.append(text)
    docs = [(i, " ".join(t), "xx") for i, t in enumerate(texts)] + [(1000 + i, " ".join(rng.sample(t, len(t))), "xx") for i, t in enumerate(texts[:5])]
    kept = {r.doc_id for r in perplexity.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect() if r.kept}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 118


def test_a_language_of_symbols_only_is_rejected(spark):
    # Made-up noise.
    rng = random.Random(6)
    docs = [(i, " ".join("".join(rng.choices("#*$%&|<>abc", k=7)) for _ in range(80)), "yy") for i in range(20)]
    rows = perplexity.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()
    assert len(rows) == 20 and not any(r.kept or r.base_failed for r in rows)


def test_words_count_as_known_only_if_other_documents_have_them(spark, scratch):
    texts = ["a b a c", "a b c", "b a b b"]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)] + [(9, None, "xx"), (None, "a", None)], "id long, text string, lang string")
    found = {r.id: r for r in word_pairs.perplexities(docs, scratch, lambda lang, part: {}, []).collect()}
    assert [found[i].n_known for i in (0, 1, 2, 9, None)] == [4, 3, 4, 0, 0]
    assert found[9].log_perplexity is None and all(found[i].log_perplexity > 0 for i in (0, 1, 2))


@pytest.mark.parametrize(("job", "label", "floor"), [(queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.93)])
def test_scores_of_held_out_documents(spark, sf_dir, job, label, floor):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = [r for r in job(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) >= floor * len(rows)


def test_words_that_are_toxic_only_in_pairs():
    # Made-up texts: each marked word is in as many toxic texts as clean ones.
    rng = random.Random(2)
    first, second = ["aaa", "bbb", "ccc", "ddd"], ["kkk", "lll", "mmm", "nnn"]
    texts, labels = [], []
    for _ in range(8000):
        a, b = rng.randrange(4), rng.randrange(4)
        words = [f"f{rng.randrange(200)}x" for _ in range(20)] + [first[a], second[b]]
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(float((a + b) % 2 == 0))
    rows, offsets = toxicity.distinct_terms(pa.array(texts[:6000]))
    model = toxicity.fit(np.split(rows, offsets[1:-1]), np.array(labels[:6000]))
    found = model.scores(pa.array(texts[6000:])) >= 0.5
    assert (found == np.array(labels[6000:])).mean() > 0.98


def test_scoring_keeps_odd_rows_and_columns(spark):
    texts = ["", None, "plain words", "you awful fool", "y" * 10000] * 8
    docs = spark.createDataFrame([(i if i % 3 else None, t, 5.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2, None) for i in range(30)] + [(None, 1, 1, None)], "doc_id long, quality int, toxic int, text string")
    for found in (toxicity.with_toxicity(docs, toxicity.train(docs, labels)), quality.with_quality(docs, quality.train(docs, labels)),
                  toxicity.with_toxicity(docs, toxicity.train(docs, labels.limit(0))), quality.with_quality(docs, quality.train(docs, labels.limit(0)))):
        rows = found.collect()
        assert found.columns == ["doc_id", "text", "score"] and len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (1, "", "xx"), (None, " \n", "xx")]])
def test_quality_rules_without_words(spark, rows):
    found = perplexity.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows) and all(r.base_failed and not r.kept and r.perplexity is None for r in found)
