"""Find credentials in texts, and weak candidates through the parts that belong to them.

Some secrets show by themselves: a value assigned to a name such as
``password``, an access identifier, a long hexadecimal run.  Others are too
weak to report alone: a short password, a random-looking string, an account
name, an address.  They are reported only where complementary parts of one
credential stand close together in the same block of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most characters between two parts of one credential; blank lines also part them.
REACH = 300

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)"

#: Pattern of every kind of part, in the order in which spans with one start are listed.
PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    # Random-looking: 20 or more characters with upper case, lower case and digits.
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[0-9])[A-Za-z0-9+/]{20,}+={0,2}",
    "account": rf"""(?<![A-Za-z0-9])(?i:user|username|user_?id|login|account|client_?id){_VALUE}[A-Za-z0-9._@+-]{{3,}}""",
    "endpoint": r"""(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""",
    "break": r"\n[\x20\t\r]*\n",
}
KINDS = list(PATTERNS)
SURE = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind, each with its length, the kind it counts as, and the characters since the match before."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)

    def counts_as(match: Column) -> Column:
        if kind == "assign":
            size = F.length(F.regexp_extract(match, _ASSIGN, 2))
            return F.when(size >= 8, "assign").when(size >= 4, "key")
        return F.when(F.length(match) >= 16, kind) if kind == "access" else F.lit(kind)

    matches = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.struct(
        F.lit(kind).alias("pattern"), counts_as(match).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size")))
    none = F.array().cast("array<struct<pattern:string,kind:string,gap:int,size:int>>")
    return F.when(F.rlike(text, F.lit(PATTERNS[kind])), matches).otherwise(none)


def _parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every part of every text once, with its ``kind``, ``rank``, ``start`` and ``end``."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = texts.select("id", "copy", F.posexplode(F.concat(*(_matches(F.col("text"), k) for k in KINDS))))
    rows = found.select("id", "copy", F.col("pos").alias("place"), "col.*").distinct()
    upto = Window.partitionBy("id", "copy", "pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto)).where("kind is not null")
    rank = F.array_position(F.lit(KINDS), F.col("kind"))
    return placed.select("id", "copy", "kind", rank.alias("rank"), (F.col("end") - F.col("size")).alias("start"), "end")


def _usable(parts: DataFrame) -> DataFrame:
    """Drop weak parts that overlap a sure one or begin inside an earlier one, and number the ``block`` of each part."""
    before = Window.partitionBy("id", "copy").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("id", "copy").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    sure, blank = F.col("kind").isin(*SURE), F.col("kind") == "break"
    seen = parts.select(
        "*", F.coalesce(F.count_if(blank).over(before), F.lit(0)).alias("block"), F.max(F.when(~blank, F.col("end"))).over(before).alias("reached"),
        F.min(F.when(sure, F.col("start"))).over(after).alias("next_sure"))
    covered = (F.col("reached") > F.col("start")) | (F.col("next_sure") < F.col("end"))
    return seen.where(~blank & (sure | ~F.coalesce(covered, F.lit(False)))).drop("reached", "next_sure")


def _near(role: Column) -> Column:
    """The part in this role that is closest before the current one, else closest after it, within reach."""
    block = Window.partitionBy("id", "copy", "block").orderBy("start")
    part = F.when(role, F.struct("start", "end"))
    return F.coalesce(F.max(part).over(block.rangeBetween(-REACH, -1)), F.min(part).over(block.rangeBetween(1, REACH)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the credentials in every text: one row per row of ``docs``, with its id and ``spans``.

    A span has ``start`` and ``end`` (characters from 0, end exclusive), its
    ``kind``, and the places of the ``identifier``, ``secret`` and ``endpoint``
    close to it, where there are any.  Sure kinds (``SURE``) are always listed.
    Of the weak ones, a ``key`` is listed if an identifier or an endpoint is
    near, an ``account`` if a secret is, and an ``endpoint`` if both an
    identifier and a secret are.  Near means at most ``REACH`` characters
    between the starts and no blank line between.  The parts are joined by
    place, each with the closest ones only, so a text full of parts takes no
    more than proportional work.

    Null and empty texts have no spans.  Ids may be null or repeated; rows with
    equal id and text each get the same spans.  An empty table gives no rows.
    """
    kind = F.col("kind")
    linked = _usable(_parts(docs, id_col, text_col)).select(
        "*", _near(kind.isin("access", "account")).alias("identifier"), _near(kind.isin("assign", "hex", "key")).alias("secret"),
        _near(kind == "endpoint").alias("endpoint"))
    account, secret, endpoint = (F.col(c).isNotNull() for c in ("identifier", "secret", "endpoint"))
    listed = F.when(kind == "key", account | endpoint).when(kind == "account", secret).when(kind == "endpoint", account & secret).otherwise(True)
    span = F.struct("start", "rank", "end", "kind", "identifier", "secret", "endpoint")
    spans = linked.where(listed).groupBy(F.col("id").alias("_rillet_id"), F.col("copy").alias("_rillet_copy")).agg(
        F.transform(F.array_sort(F.collect_list(span)), lambda s: s.dropFields("rank")).alias("spans"))
    rows = docs.select(id_col, F.xxhash64(text_col).alias("_rillet_text"))
    found = rows.join(spans, F.col(id_col).eqNullSafe(F.col("_rillet_id")) & (F.col("_rillet_text") == F.col("_rillet_copy")), "left")
    return found.select(id_col, F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
