"""Similarity groups, repeated passages and benchmark items, on small made-up texts, against plain Python."""

import itertools
import random
import re

import pytest

from rillet.llm import decontamination, line_dedup, ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(spark, texts, more=""):
    return spark.createDataFrame(list(texts), f"doc_id long, text string{more}")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    common = [" ".join(rng.choices("abcdefgh", k=12)) for _ in range(3)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c d", "A b c\nd", "a b c d e", "é É"]
    for _ in range(12):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy) + rng.choice(["", " " + rng.choice(common)]))
    texts = list(enumerate(texts))
    rng.shuffle(texts)
    found = ngram_join.similar_groups(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)


def test_short_texts_with_words_added_equal_brute_force(spark):
    texts = []
    for size in range(5, 41):
        for copy in range(6):
            base = [f"s{size}c{copy}w{i}" for i in range(size)]
            more = [f"{base[0]}more{i}" for i in range(1 + copy % 3 * (size - 4) // 6)]
            texts += [" ".join(base), " ".join(more + base if copy < 3 else base + more)]
    texts = list(enumerate(texts))
    found = ngram_join.similar_groups(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)


def test_groups_of_odd_rows(spark):
    text = "one two three four five six seven"
    docs = rows(spark, [(1, text, 5), (1, text, 6), (None, text, 7), (None, None, 8)], ", n int")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect() if r.n_shingles)
    assert found == [(0, 3, 1), (1, 3, 1), (1, 3, 1)]
    assert ngram_join.similar_groups(rows(spark, [])).count() == 0


def passage(name, words):
    return " ".join(f"{name}{i}" for i in range(words))


def test_repeated_passages_are_found_and_deleted(spark):
    long, first, second, short = passage("p", 60), passage("q", 30), passage("r", 25), passage("s", 20)
    texts = [
        (1, f"title one\n{long}\nend"), (2, f"{short}\nother\n{long} "), (3, f"{first}\n\n{second}\nown line"),
        (4, f"intro\n{first}\n\n{second}"), (5, short), (6, f"{long}\nnew\n{long}"), (7, None), (8, ""),
    ]
    runs = {(r.doc_id, r.first_line, r.last_line, r.words, r.source_id) for r in line_dedup.repeated_runs(rows(spark, texts)).collect()}
    assert runs == {(2, 2, 2, 60, 1), (4, 1, 3, 55, 3), (6, 0, 0, 60, 1), (6, 2, 2, 60, 1)}
    kept = {r.doc_id: r.text for r in line_dedup.delete_repeats(rows(spark, texts)).collect()}
    assert kept == {**dict(texts), 2: f"{short}\nother", 4: "intro", 6: "new"}
    assert line_dedup.repeated_runs(rows(spark, [])).count() == 0


def test_every_shared_run_of_lines_is_covered(spark):
    rng = random.Random(5)
    pool = [passage(f"l{k}x", rng.randrange(5, 30)) for k in range(14)]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)))) for i in range(40)]
    found = {(r.doc_id, line) for r in line_dedup.repeated_runs(rows(spark, texts)).collect() for line in range(r.first_line, r.last_line + 1)}
    expected, seen = set(), set()
    for i, text in texts:
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= 50:
                    if tuple(lines[a:b]) in seen:
                        expected |= {(i, line) for line in range(a, b)}
                    seen.add(tuple(lines[a:b]))
    assert found == expected


def test_benchmark_items_with_other_values_are_found(spark):
    # Made-up arithmetic questions.
    item = "A farmer named Smith has 12 apples and gives 5 apples away, then Smith eats 12 km from home with 3 friends in the evening."
    other = item.replace("Smith", "Jones").replace("12", "40").replace("5", "7")
    mixed = item.replace("Smith", "Jones", 1).replace("12", "40", 1)
    texts = [
        (1, f"some words before {item} and after"), (2, f"before\n{other}"), (3, f"here {mixed}"), (4, "A farmer named Smith has 12 apples"),
        (5, None), (6, ""), (None, item), (7, "nothing of the kind is written in this text, not even a number"),
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in decontamination.contaminated(rows(spark, texts), benchmark).collect()}
    assert found == {(1, 1, False), (2, 1, True), (3, 1, True)}
    assert decontamination.contaminated(rows(spark, []), benchmark).count() == 0
    assert decontamination.contaminated(rows(spark, texts), benchmark.limit(0)).count() == 0


def test_values_of_benchmark_items_may_become_equal_but_not_contradict(spark):
    # Made-up arithmetic questions.
    items = [
        (1, "In the shop there are 3 apples in a bowl and 5 more on the shelf, so how many are there in all?"),
        (2, "First you count 3 red then you count 3 blue then you count 3 green then you count 3 white then you count 3 black"),
    ]
    texts = [(1, items[0][1].replace("3", "4").replace("5", "4")), (2, items[1][1].replace("3", "8"))]
    several = iter("45678")
    texts.append((3, "".join(next(several) if c == "3" else c for c in items[1][1])))
    found = decontamination.contaminated(rows(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(1, 1, True), (2, 2, True)}


def test_clean_texts_that_share_a_phrase_or_numbers_are_not_found(spark):
    items = [(1, "Where is the tallest building in the world?"), (2, "Sort these numbers : 12 7 55 3 91 18 40 6 27 33"), (3, "Who wrote the first opera?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = ["From the river you see the tallest building in the city , which was sold last year .", "Readings of the day : 14 9 51 8 90 11 42 5 20 31 77 12 8 4",
             "It is not known who wrote the first letter ."]
    found = decontamination.contaminated(rows(spark, enumerate(clean)), benchmark)
    assert found.count() == 0
    held = [f"He asked : {text} Nobody knew ." for _, text in items]
    held.append("He asked : " + " ".join(["filler"] * 30_000) + f" {items[0][1]}")
    found = decontamination.contaminated(rows(spark, enumerate(held)), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 2), (2, 3), (3, 1)]
