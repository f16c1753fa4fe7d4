"""Find benchmark items in documents, also with other numbers, names and units.

Both texts are brought to template form: numbers, names and units of measure
become placeholders of their kind.  Windows of template words are joined by
hash.  What stands at the placeholders then tells a re-worded item from a
chance likeness: where the item repeats a value, the document must repeat its
own, or hold the item's words unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Share of an item's words that must lie in matching windows.
MIN_COVER_PCT = 50
#: Share of an item's words that fewer than ``MIN_WINDOWS`` windows must cover, since short items share phrases with many texts.
FEW_WINDOWS_COVER_PCT = 80
MIN_WINDOWS = 3
#: Words other than placeholders that a window of an item must have to count.
MIN_PLAIN_WORDS = 2
#: Benchmark windows up to which the benchmark is sent to all executors; beyond it, both sides are shuffled.
BROADCAST_WINDOWS = 2_000_000

#: Private-use characters that stand for the three kinds of values.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
#: Units that follow a number, in English, German, French and Spanish.
UNITS = [
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "cl", "l", "s", "ms", "min", "h", "kmh", "mph", "in", "ft", "yd", "mi", "oz", "lb", "lbs",
    "meter", "meters", "metre", "metres", "kilometers", "kilometres", "inches", "feet", "yards", "miles", "grams", "kilograms", "pounds",
    "ounces", "tons", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents",
    "euros", "percent", "degrees", "Meter", "Kilometer", "Gramm", "Kilogramm", "Liter", "Sekunden", "Minuten", "Stunden", "Tage", "Jahre",
    "Euro", "Prozent", "secondes", "heures", "jours", "ans", "segundos", "minutos", "horas", "días", "años",
]


def template(text: Column) -> Column:
    """Text with placeholders for numbers, units after numbers, and capitalised words inside a sentence; lower case."""
    numbered = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    measured = F.regexp_replace(numbered, rf"({NUMBER} ?)(?:{'|'.join(UNITS)})(?![\p{{L}}])", f"$1{UNIT}")
    named = F.regexp_replace(measured, rf"(?<=[\p{{Ll}},;{NUMBER}] )\p{{Lu}}\p{{Ll}}+", NAME)
    return F.lower(named)


def template_windows(texts: DataFrame, id_col: str, text_col: str, size: int = WINDOW) -> DataFrame:
    """One row per window: ``id``, ``at`` (first word), ``words`` in the text, ``hash``, and the values at its placeholders."""
    text = F.trim(F.regexp_replace(text_col, r"[\x20\x09-\x0D]+", " "))
    value = f"[{NUMBER}{NAME}{UNIT}]"
    shaped = texts.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("template", template(F.col("text")))
    split = shaped.select("id", F.split("text", " ").alias("raw"), F.split("template", " ").alias("terms"), F.col("template").rlike(value).alias("valued"))
    split = split.where(F.size("terms") >= size)
    values = F.zip_with("terms", "raw", lambda term, raw: F.when(term.rlike(value), raw))
    count = F.size("terms")
    split = split.select("id", count.alias("words"), F.transform("terms", lambda term: F.xxhash64(term)).alias("hashes"),
                         F.when(F.col("valued"), values).otherwise(F.array_repeat(F.lit(None).cast("string"), count)).alias("values"))
    shifted = [F.slice(name, k + 1, F.col("words") - size + 1).alias(f"{name}_{k}") for name in ("hashes", "values") for k in range(size)]
    windows = split.select("id", "words", F.posexplode(F.arrays_zip(*shifted)).alias("at", "window"))
    return windows.select("id", "words", "at", F.xxhash64(*(F.col("window")[f"hashes_{k}"] for k in range(size))).alias("hash"),
                          F.array(*(F.col("window")[f"values_{k}"] for k in range(size))).alias("slots"))


def _consistent(windows: str) -> Column:
    """The windows of a line-up that are word for word the item's, or in which each value stands for the one it mostly stands for."""
    pairs = F.flatten(f"{windows}.pairs")

    def chosen(counted: Column) -> Column:
        return F.filter(counted, lambda p: ~F.exists(counted, lambda q: (q["pair"]["item"] == p["pair"]["item"]) & (
            F.struct(q["n"], q["pair"]["doc"]) > F.struct(p["n"], p["pair"]["doc"]))))["pair"]

    def fits(window: Column, allowed: Column) -> Column:
        return F.forall(window["pairs"], lambda p: p["item"] == p["doc"]) | F.forall(window["pairs"], lambda p: F.array_contains(allowed, p))

    # Arrays of one element hold what is computed once and used for every window.
    counted = F.transform(F.array_distinct(pairs), lambda p: F.struct(p.alias("pair"), F.size(F.filter(pairs, lambda q: q == p)).alias("n")))
    allowed = F.transform(F.array(counted), chosen)
    kept = F.flatten(F.transform(allowed, lambda a: F.filter(windows, lambda w: fits(w, a))))
    clash = F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"]))) < F.size(F.array_distinct(pairs))
    return F.when(clash, kept).otherwise(F.col(windows))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", min_cover_pct: int = MIN_COVER_PCT) -> DataFrame:
    """Documents that hold a benchmark item, or one with other numbers, names or units.

    Windows are lined up by how far the item is shifted within the document.
    In each line-up, equal values of the item must stand for equal values of the
    document; different ones may become equal.  Where a value stands for several,
    the one in most windows counts, and windows with another are dropped unless
    they are word for word the item's.  An item is found if the remaining
    windows cover at least ``min_cover_pct`` per cent of its words, or nearly
    all of them where only one or two windows remain.  Windows of little but
    placeholders, as in lists of numbers, don't count.  Returns one
    row per document and item: the ids, ``covered_words``, ``item_words``,
    ``first_word`` of the match in the document, and ``reworded``, whether any
    value differs.  Rows without an id, null texts, and texts and items shorter
    than a window are never found.
    """
    items = template_windows(benchmark.dropDuplicates([item_col, item_text_col]), item_col, item_text_col)
    items = items.where(F.size(F.filter("slots", lambda value: value.isNotNull())) <= WINDOW - MIN_PLAIN_WORDS)
    items = items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("words").alias("item_words"), "hash", F.col("slots").alias("item_slots"))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    hits = template_windows(docs, id_col, text_col).where("id is not null").drop("words").join(items, "hash")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda p: p["item"].isNotNull())
    hits = hits.select("id", "item", "item_words", F.struct("item_at", "at", pairs.alias("pairs")).alias("window"), (F.col("at") - F.col("item_at")).alias("shift"))

    lined_up = hits.groupBy("id", "item", "item_words", "shift").agg(F.collect_list("window").alias("windows"))
    lined_up = lined_up.select("id", "item", "item_words", _consistent("windows").alias("windows"), F.exists(
        "windows", lambda w: F.exists(w["pairs"], lambda p: p["item"] != p["doc"])).alias("reworded")).where(F.size("windows") > 0)
    places = F.flatten(F.collect_list("windows.item_at"))
    cover = F.array_distinct(F.flatten(F.transform(F.array_distinct(places), lambda p: F.sequence(p, p + WINDOW - 1))))
    found = lined_up.groupBy("id", "item", "item_words").agg(
        F.size(cover).alias("covered_words"), F.size(F.array_distinct(places)).alias("windows"), F.min(F.array_min("windows.at")).alias("first_word"), F.max("reworded").alias("reworded"))
    needed = F.when(F.col("windows") >= MIN_WINDOWS, min_cover_pct).otherwise(max(min_cover_pct, FEW_WINDOWS_COVER_PCT))
    return found.where(100 * F.col("covered_words") >= needed * F.col("item_words")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "covered_words", "item_words", "first_word", "reworded")
