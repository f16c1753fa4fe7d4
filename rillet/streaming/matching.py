"""General sequence matching on streams.

Each key's automaton (:class:`rillet.operators.matching.KeyMatcher`, its open
partial matches) is kept in the state store between micro-batches by
:mod:`rillet.streaming.ordered`; settled events are fed to it in event-time
order.  With a ``within`` limit, an event-time timer at the earliest deadline
reports expired partial matches even when the key receives no more events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.matching import Group, KeyMatcher, Step, compile_pattern, output_schema
from rillet.streaming.ordered import event_millis, ordered_fold
from rillet.streaming.runner import before_end


class _MatcherFold:
    def __init__(self, nodes, skip_edges, within_us, skip, report, payload, names, n_cond, n_until):
        self.args = (nodes, skip_edges, within_us, skip, report, payload)
        self.names = names
        self.n_cond, self.n_until = n_cond, n_until

    def __call__(self, key, memory, events, watermark_ms):
        nodes, skip_edges, within_us, skip, report, payload = self.args
        matcher = memory or KeyMatcher(nodes, skip_edges, tuple(key), within_us, skip, report, False,
                                     self.n_cond, self.n_until, list(payload))
        for e in events:
            rec = {(("_" + n[3:]) if n.startswith("ev_") else n): v for n, v in zip(self.names, e)}
            rec["_own"] = rec["_bucket"] = 0
            matcher.feed(rec)
        matcher.expire(watermark_ms * 1000)
        deadline = matcher.earliest_deadline()
        matcher.wake_ms = None if deadline is None else deadline // 1000 + 1
        return matcher, matcher.take_output()


def match_sequences_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    event_id: str,
    pattern: Sequence[Step | Group],
    time_col: str,
    within_us: int | None = None,
    skip: str = "no_skip",
    report_timeouts: bool = False,
    payload: Sequence[str] = (),
    disorder: str = "10 seconds",
) -> DataFrame:
    """Matches of ``pattern`` per key over a stream, each emitted once when found or timed out.

    Events are ordered by ``time_col`` then ``order``; output columns are those
    of :func:`rillet.operators.matching.match_sequences`.
    """
    nodes, conds, untils, skip_edges = compile_pattern(pattern)
    timed = stream.withWatermark(time_col, disorder).where(before_end(time_col))
    # Field names starting with an underscore do not survive the trip into the
    # processor, so the matcher's internal names travel with an ``ev_`` prefix.
    cols = [
        event_millis(time_col).alias("ev_tms"), F.unix_micros(time_col).alias("ev_t"),
        *[F.col(o).alias(f"ev_o{i}") for i, o in enumerate(order)], F.col(event_id).cast("long").alias("ev_id"),
        *[F.coalesce(c, F.lit(False)).alias(f"ev_c{i}") for i, c in enumerate(conds)],
        *[F.coalesce(u, F.lit(False)).alias(f"ev_u{i}") for i, u in enumerate(untils)],
        *[F.col(p) for p in payload],
    ]
    event_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in timed.select(*cols).schema.fields])
    names = [f.name for f in event_schema.fields]
    fold = _MatcherFold(nodes, skip_edges, within_us, skip, report_timeouts, payload, names, len(conds), len(untils))
    return ordered_fold(timed, keys, time_col, cols, event_schema, fold, output_schema(stream, keys))
