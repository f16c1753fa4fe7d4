"""General keyed sequence matching.

A pattern is a list of :class:`Step` values (and :class:`Group` values holding
steps).  Step conditions are Spark ``Column`` expressions, evaluated JVM-side
as boolean columns; there is no pattern language to parse.  Spark then
shuffles the rows by key and sorts them within partitions, and each executor
scans its keys in order with a small non-deterministic automaton
(``mapInPandas``).  The scan streams through Arrow batches keeping only the
open partial matches of the current key, so no key is ever held in memory
whole.  When the pattern has a ``within`` limit (and no skip rule), keys are
also split into time buckets of that width, each bucket carrying the next
one's rows as context, so a key with a huge share of the rows is spread over
many tasks.  Patterns whose steps must all follow each other directly are cut
instead wherever an event can't go on from the one before it: no partial match
is open there, so each piece is scanned by itself.

Semantics (per key, events in order):

* contiguity of a step to the one before it: ``strict`` (the very next event
  must match), ``relaxed`` (non-matching events are skipped; a matching event
  is taken) or ``any`` (any event may be skipped, so every later match counts);
* a step repeats ``min_times`` .. ``max_times`` (``None`` = unbounded); the
  repetitions follow ``loop`` contiguity (``relaxed``, ``strict`` or ``any``
  for every combination); ``greedy`` loops keep taking events the next step
  could also take; ``until`` stops a loop (the stopping event is not taken);
* ``min_times=0`` makes a step optional;
* ``negate="next"``: the next event must exist and not match (it is not
  captured); ``negate="between"``: no matching event may occur before the
  next step;
* ``where``: a Python check ``where(captured_rows, row)`` for conditions that
  read the events already accepted;
* ``within``: the match must satisfy ``last time - first time < within``;
  expired partial matches are reported with status ``timed_out`` when
  ``report_timeouts`` is set;
* ``skip``: after a match, ``no_skip``, ``skip_to_next``,
  ``skip_past_last_event``, ``skip_to_first:<step>`` or ``skip_to_last:<step>``
  discards partial matches as named; with ``!`` after the step's name, a match
  that left that step empty is an error instead of skipping nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import scan as scans


@dataclass
class Step:
    name: str
    cond: Column | None = None
    min_times: int = 1
    max_times: int | None = 1
    contiguity: str = "relaxed"
    loop: str = "relaxed"
    greedy: bool = False
    until: Column | None = None
    negate: str | None = None
    where: Callable[[list[dict], dict], bool] | None = None


@dataclass
class Group:
    steps: Sequence[Step]
    min_times: int = 1
    max_times: int | None = 1
    contiguity: str = "relaxed"


@dataclass
class _Node:
    name: str
    cond: int | None
    min_times: int
    max_times: int | None
    entry: str
    loop: str
    greedy: bool
    until: int | None
    negate: str | None
    where: Callable | None
    after: list[int] = field(default_factory=list)


def compile_pattern(pattern: Sequence[Step | Group]):
    """Flatten steps and groups into nodes; groups are unrolled by their bounds.

    A group repeated ``n..m`` times becomes ``n`` copies plus ``m - n``
    optional copies (each skippable as a whole); an unbounded group loops
    from its last copy back to that copy's first step.
    """
    nodes: list[_Node] = []
    skip_edges: dict[int, int] = {}
    conds: list[Column] = []
    untils: list[Column] = []

    def add_step(s: Step, entry: str) -> int:
        ci = None
        if s.cond is not None:
            conds.append(s.cond)
            ci = len(conds) - 1
        ui = None
        if s.until is not None:
            untils.append(s.until)
            ui = len(untils) - 1
        nodes.append(_Node(s.name, ci, s.min_times, s.max_times, entry, s.loop, s.greedy, ui, s.negate, s.where))
        return len(nodes) - 1

    def add_group_copy(g: Group, entry: str) -> tuple[int, int]:
        first = None
        last = None
        for k, s in enumerate(g.steps):
            idx = add_step(s, entry if k == 0 else s.contiguity)
            first = idx if first is None else first
            last = idx
        return first, last

    for item in pattern:
        if isinstance(item, Step):
            add_step(item, item.contiguity)
            continue
        copies = item.min_times if item.max_times is not None else max(item.min_times, 1)
        extra = (item.max_times - item.min_times) if item.max_times is not None else 0
        spans = [add_group_copy(item, item.contiguity) for _ in range(copies)]
        for _ in range(extra):
            first, last = add_group_copy(item, item.contiguity)
            skip_edges[first] = last + 1
        if item.max_times is None:
            first, last = spans[-1]
            nodes[last].after.append(first)
            if item.min_times == 0:
                skip_edges[first] = last + 1
    return nodes, conds, untils, skip_edges


def adjacent_steps(nodes: Sequence[_Node], skip_edges: dict[int, int]) -> list[tuple[int, int]] | None:
    """Steps that two neighbouring events of a match may stand for; None if events may be skipped in between."""
    looped = {n for node in nodes for n in node.after}
    for i, node in enumerate(nodes):
        if node.negate or ((i or i in looped) and node.entry != "strict") or (node.max_times != 1 and node.loop != "strict"):
            return None
    pairs = set()
    for i, node in enumerate(nodes):
        follow, seen = [i + 1, *node.after] + ([i] if node.max_times != 1 else []), set()
        while follow:
            n = follow.pop()
            if n in seen or n >= len(nodes):
                continue
            seen.add(n)
            pairs.add((i, n))
            follow += [n + 1] * (nodes[n].min_times == 0) + ([skip_edges[n]] if n in skip_edges else [])
    return sorted(pairs)


def _pieces(rows: DataFrame, keys: Sequence[str], order: Sequence[str], nodes: Sequence[_Node], pairs: list[tuple[int, int]]) -> DataFrame | None:
    """Number the pieces of each key that no match can cross, as ``_bucket``; None if the order has no chunks."""
    kind = rows.schema[order[0]].dataType
    if isinstance(kind, T.TimestampType):
        chunk = scans.time_chunks(order[0])
    elif isinstance(kind, T.IntegralType):
        chunk = scans.id_chunks(order[0])
    else:
        return None

    def meets(node: int, prefix: str) -> Column:
        cond = nodes[node].cond
        return F.lit(True) if cond is None else F.col(f"{prefix}_c{cond}")

    conds = [c for c in rows.columns if c.startswith("_c")]
    before = scans.keyed_scan(rows, keys, order, chunk, [scans.prev_row("_before", conds)])
    goes_on = reduce(lambda a, b: a | b, [meets(a, "_before.") & meets(b, "") for a, b in pairs])
    cut = before.withColumn("_cut", ~F.coalesce(goes_on, F.lit(False))).drop("_before")
    return scans.keyed_scan(cut, keys, order, chunk, [scans.running_count("_bucket", F.col("_cut"))]).drop("_cut")


@dataclass
class _Partial:
    node: int
    count: int
    waiting: bool
    events: list
    start_idx: int
    start_time: int
    greedy_from: int | None = None


def match_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    event_id: str,
    pattern: Sequence[Step | Group],
    time_col: str | None = None,
    within_us: int | None = None,
    skip: str = "no_skip",
    report_timeouts: bool = False,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Find every match of ``pattern`` per key; one output row per match.

    Output: the key columns, ``status`` ('matched' or 'timed_out'),
    ``first_id``, ``last_id``, ``n_events``, ``ids`` (event ids in order) and
    ``steps`` (step name to the ids it captured).
    """
    nodes, conds, untils, skip_edges = compile_pattern(pattern)
    time_expr = F.unix_micros(F.col(time_col)) if time_col else F.lit(0).cast("long")
    cols = [
        *[F.col(k) for k in keys], F.col(event_id).cast("long").alias("_id"), time_expr.alias("_t"),
        *[F.coalesce(c, F.lit(False)).alias(f"_c{i}") for i, c in enumerate(conds)],
        *[F.coalesce(u, F.lit(False)).alias(f"_u{i}") for i, u in enumerate(untils)],
        *[F.col(p) for p in payload], *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
    ]
    rows = df.select(*cols)
    split = within_us is not None and skip == "no_skip"
    if split:
        bucket = F.col("_t") - F.pmod(F.col("_t"), F.lit(within_us))
        rows = rows.withColumn("_own", bucket).withColumn(
            "_bucket", F.explode(F.array(bucket, bucket - F.lit(within_us)))
        )
        group_keys = [*keys, "_bucket"]
    else:
        pairs = None if report_timeouts else adjacent_steps(nodes, skip_edges)
        pieces = _pieces(rows, keys, [*(f"_o{i}" for i in range(len(order))), "_id"], nodes, pairs) if pairs else None
        rows = (rows.withColumn("_bucket", F.lit(0).cast("long")) if pieces is None else pieces).withColumn("_own", F.lit(0).cast("long"))
        group_keys = [*keys, "_bucket"]
    ordered = rows.repartition(*group_keys).sortWithinPartitions(*group_keys, *[f"_o{i}" for i in range(len(order))], "_id")

    out_schema = output_schema(df, keys)
    n_cond, n_until = len(conds), len(untils)
    key_names = list(keys)
    payload_names = list(payload)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current = None
        matcher = None
        for batch in batches:
            for rec in batch.to_dict("records"):
                gkey = (*(rec[k] for k in key_names), rec["_bucket"])
                if gkey != current:
                    if matcher is not None:
                        out.extend(matcher.finish())
                    current = gkey
                    matcher = KeyMatcher(nodes, skip_edges, tuple(rec[k] for k in key_names), within_us, skip,
                                       report_timeouts, split, n_cond, n_until, payload_names)
                matcher.feed(rec)
                out.extend(matcher.take_output())
                if len(out) >= 10_000:
                    yield _frame(out, out_schema)
                    out = []
        if matcher is not None:
            out.extend(matcher.finish())
        if out:
            yield _frame(out, out_schema)

    return ordered.mapInPandas(scan, out_schema)


def output_schema(df: DataFrame, keys: Sequence[str]) -> T.StructType:
    """Key columns, then status, first and last event id, event count, ids and ids per step."""
    return T.StructType(
        [T.StructField(df.schema[k].name, df.schema[k].dataType, True) for k in keys]
        + [
            T.StructField("status", T.StringType()), T.StructField("first_id", T.LongType()),
            T.StructField("last_id", T.LongType()), T.StructField("n_events", T.IntegerType()),
            T.StructField("ids", T.ArrayType(T.LongType())),
            T.StructField("steps", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
        ]
    )


def _frame(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame.from_records(rows, columns=[f.name for f in schema.fields])


class KeyMatcher:
    """Runs the automaton over one key's events (in order)."""

    def __init__(self, nodes, skip_edges, key, within_us, skip, report_timeouts, split, n_cond, n_until, payload):
        self.nodes = nodes
        self.key = key
        self.within = within_us
        self.skip = skip
        self.report = report_timeouts
        self.split = split
        self.partials: list[_Partial] = []
        self.index = 0
        self.payload = payload
        self.skip_edges = skip_edges
        self.matched: dict[tuple, int] = {}
        self.out: list[tuple] = []

    # -- helpers -----------------------------------------------------------
    def _cond(self, node: _Node, rec, partial_events) -> bool:
        ok = True if node.cond is None else bool(rec[f"_c{node.cond}"])
        if ok and node.where is not None:
            ok = bool(node.where([e[2] for e in partial_events], self._row(rec)))
        return ok

    def _row(self, rec) -> dict:
        return {p: rec[p] for p in self.payload} | {"_id": rec["_id"]}

    def _closure(self, p: _Partial) -> list[_Partial]:
        """States reachable without consuming an event: finished loops move on, optional steps are skipped."""
        out, stack, seen = [], [p], set()
        while stack:
            s = stack.pop()
            ident = (s.node, s.count, s.waiting, len(s.events))
            if ident in seen:
                continue
            seen.add(ident)
            out.append(s)
            if s.node >= len(self.nodes):
                continue
            node = self.nodes[s.node]
            done = (not s.waiting and s.count >= node.min_times) or (s.waiting and node.min_times == 0)
            if s.waiting and s.node in self.skip_edges:
                stack.append(_Partial(self.skip_edges[s.node], 0, True, s.events, s.start_idx, s.start_time))
            if done and node.negate is None:
                greedy = s.node if (node.greedy and not s.waiting) else None
                for n in [s.node + 1, *node.after]:
                    stack.append(_Partial(n, 0, True, s.events, s.start_idx, s.start_time, greedy))
        return out

    def _complete(self, p: _Partial) -> bool:
        return p.node >= len(self.nodes)

    def feed(self, rec) -> None:
        idx, t = self.index, rec["_t"]
        self.index += 1
        own = (not self.split) or rec["_own"] == rec["_bucket"]
        # Expire partial matches that can no longer finish in time.
        if self.within is not None:
            alive, expired = [], []
            for p in self.partials:
                (expired if t - p.start_time >= self.within else alive).append(p)
            self.partials = alive
            self._report_timeouts(expired, alive)
            self._forget_matches(t)
        candidates = list(self.partials)
        if own and self._may_start(rec):
            candidates += self._closure(_Partial(0, 0, True, [], idx, t))
        nxt: list[_Partial] = []
        matched: list[_Partial] = []
        for p in candidates:
            if self._complete(p):
                continue
            for q in self._step(p, rec, idx):
                if q is p:
                    # Carried over unchanged (the event was skipped): the states
                    # it reaches without events already exist and were handled.
                    nxt.append(q)
                    continue
                for r in self._closure(q):
                    if self._complete(r):
                        matched.append(r)
                    else:
                        nxt.append(r)
        # A step that reached its maximum can only move on, which the closure
        # already did; identical partial matches are kept once.
        self.partials = _dedupe([p for p in nxt if not self._exhausted(p)])
        limit = -1
        for m in _dedupe(sorted(matched, key=lambda m: (m.start_idx, -len(m.events)))):
            if m.start_idx < limit:
                continue
            self._emit(m, "matched")
            if self.report:
                self.matched[tuple(e[0] for e in m.events)] = m.start_time
            limit = max(limit, self._apply_skip(m))

    def _may_start(self, rec) -> bool:
        """Whether ``rec`` can begin a match (skips building start states for most events)."""
        first = self.nodes[0]
        if first.min_times == 0 or 0 in self.skip_edges or first.negate or first.cond is None:
            return True
        return bool(rec[f"_c{first.cond}"])

    def _exhausted(self, p: _Partial) -> bool:
        node = self.nodes[p.node]
        return (not p.waiting) and node.max_times is not None and p.count >= node.max_times

    def _step(self, p: _Partial, rec, idx) -> list[_Partial]:
        node = self.nodes[p.node]
        ev = (idx, rec["_id"], self._row(rec), node.name, rec["_t"])
        takes = self._cond(node, rec, p.events)
        out: list[_Partial] = []
        if node.negate == "next":
            # The next event must exist and not match; it is not captured.
            return [] if takes else [_Partial(p.node + 1, 0, True, p.events, p.start_idx, p.start_time)]
        if node.negate == "between":
            if takes:
                return []
            # Waiting for the step after the negated one; this event may be it.
            q = _Partial(p.node + 1, 0, True, p.events, p.start_idx, p.start_time)
            moved = [r for r in self._step(q, rec, idx) if r is not q]
            taken = any(len(r.events) > len(p.events) for r in moved)
            nxt_node = self.nodes[p.node + 1] if p.node + 1 < len(self.nodes) else None
            keep = not taken or (nxt_node is not None and nxt_node.entry == "any")
            return moved + ([p] if keep else [])
        if p.waiting and p.greedy_from is not None:
            loop = self.nodes[p.greedy_from]
            if self._cond(loop, rec, p.events):
                # A greedy loop keeps this event for itself.
                takes = False
        stopped = node.until is not None and bool(rec[f"_u{node.until}"]) and not p.waiting
        if p.waiting:
            if takes and (node.until is None or not bool(rec[f"_u{node.until}"])):
                out.append(_Partial(p.node, 1, False, p.events + [ev], p.start_idx if p.events else idx,
                                    p.start_time if p.events else rec["_t"]))
            ignorable = node.entry == "any" or (node.entry == "relaxed" and not takes)
            if ignorable and p.events:
                out.append(p)
            return out
        # Inside a loop.
        can_take = takes and not stopped and (node.max_times is None or p.count < node.max_times)
        if can_take:
            out.append(_Partial(p.node, p.count + 1, False, p.events + [ev], p.start_idx, p.start_time))
        if stopped:
            return out
        ignorable = node.loop == "any" or (node.loop == "relaxed" and not takes)
        if ignorable and (node.max_times is None or p.count < node.max_times):
            out.append(p)
        return out

    def _emit(self, p: _Partial, status: str) -> None:
        ids = [e[1] for e in p.events]
        steps: dict[str, list] = {}
        for e in p.events:
            steps.setdefault(e[3], []).append(e[1])
        self.out.append((*self.key, status, ids[0] if ids else None, ids[-1] if ids else None, len(ids), ids, steps))

    def _apply_skip(self, m: _Partial) -> int:
        """Drop partial matches the skip rule discards; return the smallest start still allowed."""
        if self.skip == "no_skip":
            return -1
        idxs = [e[0] for e in m.events]
        if self.skip == "skip_to_next":
            limit = m.start_idx + 1
        elif self.skip == "skip_past_last_event":
            limit = idxs[-1] + 1
        elif self.skip.startswith("skip_to_first:") or self.skip.startswith("skip_to_last:"):
            name = self.skip.split(":", 1)[1]
            named = [e[0] for e in m.events if e[3] == name.removesuffix("!")]
            if not named:
                if name.endswith("!"):
                    raise ValueError(f"can't skip to step {name.removesuffix('!')!r}, which is empty in a match")
                return -1
            limit = named[0] if self.skip.startswith("skip_to_first:") else named[-1]
        else:
            raise ValueError(f"unknown skip rule {self.skip}")
        self.partials = [p for p in self.partials if p.start_idx >= limit]
        return limit

    def _report_timeouts(self, expired: list[_Partial], alive: list[_Partial]) -> None:
        """Report each expired attempt once (one partial match may wait in several states)."""
        if not self.report:
            return
        live = {tuple(e[0] for e in p.events) for p in alive}
        done: set = set()
        for p in expired:
            ident = tuple(e[0] for e in p.events)
            if p.events and ident not in done and ident not in live and ident not in self.matched:
                done.add(ident)
                self._emit(p, "timed_out")

    def _forget_matches(self, now_us: int) -> None:
        """Drop matches whose attempts can't expire any more; matches are kept in order of their end."""
        while self.matched:
            oldest = next(iter(self.matched))
            if now_us - self.matched[oldest] < self.within:
                break
            del self.matched[oldest]

    def expire(self, now_us: int) -> None:
        """Report and drop partial matches whose time limit has passed by ``now_us``."""
        if self.within is None:
            return
        alive, expired = [], []
        for p in self.partials:
            (expired if now_us - p.start_time >= self.within else alive).append(p)
        self.partials = alive
        self._report_timeouts(expired, alive)
        self._forget_matches(now_us)

    def earliest_deadline(self) -> int | None:
        if self.within is None or not self.partials:
            return None
        return min(p.start_time for p in self.partials) + self.within

    def take_output(self) -> list[tuple]:
        out, self.out = self.out, []
        return out

    def finish(self) -> list[tuple]:
        self._report_timeouts(self.partials, [])
        self.partials = []
        out, self.out = self.out, []
        return out


def _dedupe(partials: list[_Partial]) -> list[_Partial]:
    seen, out = set(), []
    for p in partials:
        ident = (p.node, p.count, p.waiting, tuple(e[0] for e in p.events))
        if ident not in seen:
            seen.add(ident)
            out.append(p)
    return out
