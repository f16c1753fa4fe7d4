"""Source divergence compared with plain Python."""

import random
import re
from collections import Counter, defaultdict

from rillet.llm.divergence import source_divergence


def plain_divergence(rows, min_docs, top):
    """Work out every pair term by term."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        others = [s for g, s in groups if g == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, whole = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in others), Counter()))
        found = {"pair": [], "term": [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]}
        for other in others:
            q = shares(counts[lang, other])
            found["pair"] += [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other)] if other != source else []
        for part, items in found.items():
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, n) for n, (value, item) in enumerate(items[:top if part == "term" else None], 1)]
    return sorted(out)


def test_divergence_equals_a_term_by_term_sum(spark):
    draw = random.Random(5)
    words = ["The", "the", "dog-house", "été", "ÉTÉ", "naïve", "x1y", "漢字", "a b", "[z]"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["web", "web", "web", "book", "news", None])
        first = len(source or "")
        rows.append((i, " ".join(draw.choices(words[first:], [1 / (k + 1) for k in range(len(words) - first)], k=draw.randint(0, 40))), lang, source))
    # Copies, a very long text, and sources and languages without any kept term.
    rows += [rows[0]] * 50 + [(900, "long " * 60_000, "en", "web"), (901, None, "en", "silent"), (902, "42", "fr", "b"), (903, "seul", "fr", "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, term string")
    for top in (7, 200):
        got = source_divergence(table, top_terms=top)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 3, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
