"""Matching rows by time: the last value known before, and the next event within a span.

Neither pairs all rows of a key.  ``last_known`` needs one pass over each key's
rows in order.  ``with_next`` cuts time into stretches, so that a key with very
many events is spread over many tasks; the events just after a stretch are copied
into it, which turns "within so many seconds" into an equality of key and stretch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A stretch is this many times as long as the span searched, so that a sixth of the events is copied at most.
STRETCH = 6


def last_known(value: str | Column, keys: Sequence[str], order: str | Column) -> Column:
    """The latest non-null ``value`` of the same keys, up to the row's own place in ``order``."""
    rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(rows)


def with_next(events: DataFrame, time: str, seconds: int, like: Mapping[str, Sequence[str]]) -> DataFrame:
    """``events`` with, for each name in ``like``, the time of the next event that agrees in the listed columns.

    ``time`` counts whole seconds.  The next event is later than the row's own,
    by at most ``seconds``; the column is null if there is none.
    """
    width = STRETCH * seconds
    own = F.floor(F.col(time) / width)
    earlier = F.when(F.pmod(F.col(time), F.lit(width)) < seconds, own - 1)
    spread = events.withColumn("_own", own).withColumn("_stretch", F.explode(F.array_compact(F.array(own, earlier))))
    found = {}
    for name, columns in like.items():
        later = Window.partitionBy(*columns, "_stretch").orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, -1)
        after = F.min(time).over(later)
        found[name] = F.when(after - F.col(time) <= seconds, after)
    return spread.withColumns(found).filter("_own = _stretch").drop("_own", "_stretch")
