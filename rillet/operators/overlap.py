"""The items most similar to each item, by the share of members (users) they have in common.

Pairs of items that share a user are far more numerous than the input rows, so
they are never rows.  Items are dealt into blocks by hash; a task takes the
packed members of two blocks, counts the users that their items share with
numpy, and returns only the best partners of each item.  What is shuffled is
the input, once per block, and grows with it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import top_n_per_group

BLOCKS = 12
#: Rows packed together, and pairs of items counted together.
PACK_ROWS = 1 << 20
PAIRS = 1 << 21
_PARTNERS = "item_id long, similar_item_id long, common_users long, similarity double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members by block, sorted and stored as differences."""
    def packed(rows: pd.DataFrame) -> pa.RecordBatch:
        found = []
        for block, part in rows.sort_values(["block", "item_id", "user_id"]).groupby("block"):
            steps = pd.DataFrame({c: np.diff(part[c].to_numpy(), prepend=0) for c in ("item_id", "user_id")})
            sink = io.BytesIO()
            feather.write_feather(steps, sink, compression="zstd")
            found.append((block, sink.getvalue()))
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([m for _, m in found], pa.binary())], ["block", "members"])

    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch.to_pandas())
        n += batch.num_rows
        if n >= PACK_ROWS:
            yield packed(pd.concat(waiting))
            waiting, n = [], 0
    if n:
        yield packed(pd.concat(waiting))


def _best(row: np.ndarray, similarity: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest values of each row, the first of equal ones; ``row`` is sorted."""
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(begin, append=len(row))
    left = similarity.copy()
    for _ in range(n):
        least = np.repeat(np.maximum.reduceat(left, begin), size)
        left[left == least] = -1
    place = np.flatnonzero(similarity >= least)
    place = place[np.lexsort((place, -similarity[place], row[place]))]
    first = np.flatnonzero(np.diff(row[place], prepend=-1))
    return place[np.arange(len(place)) - np.repeat(first, np.diff(first, append=len(place))) < n]


def _partners(ids, fans, item, user, other_ids, other_fans, other, other_user, users: int, n: int) -> Iterator[pa.Table]:
    """The best partners among the other items; items are numbered by id, and the members sorted by item."""
    others = other[np.argsort(other_user, kind="stable")]
    liked = np.bincount(other_user, minlength=users)
    begin = np.cumsum(liked) - liked
    pairs = np.concatenate([[0], np.cumsum(liked[user])])
    ends = np.cumsum(fans)
    done = 0
    while done < len(ids):
        low = ends[done - 1] if done else 0
        # At least one item at a time; it has no more pairs than the other block has rows.
        upto = max(done + 1, int(np.searchsorted(pairs[ends], pairs[low] + PAIRS, side="right")))
        high = ends[upto - 1]
        size = liked[user[low:high]]
        place = np.repeat(begin[user[low:high]] - (pairs[low:high] - pairs[low]), size) + np.arange(pairs[high] - pairs[low])
        key = np.repeat(item[low:high] - done, size) * len(other_ids) + others[place]
        cells = (upto - done) * len(other_ids)
        if cells <= 4 * len(key):
            count = np.bincount(key, minlength=cells)
            key = np.flatnonzero(count)
            count = count[key]
        else:
            key.sort()
            first = np.flatnonzero(np.diff(key, prepend=-1))
            key, count = key[first], np.diff(first, append=len(key))
        row, column = np.divmod(key, len(other_ids))
        row += done
        different = ids[row] != other_ids[column]
        row, column, count = row[different], column[different], count[different]
        if len(row):
            similarity = count / (fans[row] + other_fans[column] - count)
            best = _best(row, similarity, n)
            yield pa.table([ids[row[best]], other_ids[column[best]], count[best], similarity[best]],
                           names=["item_id", "similar_item_id", "common_users", "similarity"])
        done = upto


def most_similar(members: DataFrame, n: int, blocks: int = BLOCKS) -> DataFrame:
    """For every item the ``n`` items with the highest share of common users (ties: smaller id), ranked from 1.

    ``members`` holds distinct pairs of ``user_id`` and ``item_id`` (longs).
    The share is the number of users of both items by the number of users of
    either.  A task holds the members of two of the ``blocks``.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sides = []
        for block in sorted({k.as_py() for k in key}):
            parts = [feather.read_feather(io.BytesIO(m.as_py())).cumsum() for b, m in zip(table["block"], table["members"]) if b.as_py() == block]
            if parts:
                rows = pd.concat(parts)
                ids, item, fans = np.unique(rows["item_id"].to_numpy(), return_inverse=True, return_counts=True)
                order = np.argsort(item, kind="stable")
                sides.append((ids, fans, item[order], rows["user_id"].to_numpy()[order]))
        numbers, user = np.unique(np.concatenate([side[3] for side in sides]), return_inverse=True)
        sides = [(*side[:3], part) for side, part in zip(sides, np.split(user, np.cumsum([len(side[3]) for side in sides])[:-1]))]
        same = key[0] == key[1]
        turns = [(sides[0], sides[0])] if same else [(sides[0], sides[1]), (sides[1], sides[0])] if len(sides) == 2 else []
        found = [part for one, other in turns for part in _partners(*one, *other, len(numbers), n)]
        empty = pa.table({"item_id": pa.array([], pa.int64()), "similar_item_id": pa.array([], pa.int64()),
                          "common_users": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *found])

    placed = members.select(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "item_id", "user_id")
    packed = placed.mapInArrow(_pack, "block long, members binary")
    every = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    met = packed.select("block", "members", F.explode(every).alias("with"))
    pairs = met.select(F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "block", "members")
    # One task for each pair of blocks: there is little to read and much to count.
    dealt = pairs.repartition(blocks * (blocks + 1) // 2, "a", "b")
    return top_n_per_group(dealt.groupBy("a", "b").applyInArrow(compare, _PARTNERS), ["item_id"],
                           [F.col("similarity").desc(), F.col("similar_item_id").asc()], n)
