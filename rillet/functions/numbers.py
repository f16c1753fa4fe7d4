"""Numeric helpers: truncating division and lenient reading of numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.times import col


def truncated_mean(total: str | Column, count: str | Column) -> Column:
    """Mean of integers as an integer (``sum div count``), null for an empty group.

    The quotient is taken in double precision and truncated toward zero, which
    is exact while the total stays below 2**53.  (Integer division inside a
    generated loop over exploded rows has crashed the JIT-compiled code of some
    JVM builds, so it is avoided here.)
    """
    count = col(count)
    return F.when(count != 0, (col(total).cast("double") / count.cast("double")).cast("long")).cast("int")
