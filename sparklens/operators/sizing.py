"""Size checks that gate broadcasting: a side is shipped to every task only
when it is known to be small.

The planner's estimate costs nothing: it follows from the sizes of the files
read.  Where it is too high or missing, no hint is given, and adaptive execution
decides once the side's real size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides that the planner puts at no more than this many bytes are shipped to every task instead of shuffled.
BROADCAST_BYTES = 32 << 20


def planned_bytes(df: DataFrame) -> int:
    """The planner's estimate of the size of ``df``; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when the planner puts it within ``max_bytes``."""
    return F.broadcast(df) if planned_bytes(df) <= max_bytes else df


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows.  Runs ``df`` up to that row, so it suits short lists only."""
    return df.limit(bound + 1).count() <= bound
