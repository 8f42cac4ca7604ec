"""Dimension lookups with a size-checked broadcast.

A lookup joins the large staged side to a small dimension.  The dimension is broadcast only
when its row count is known to be within ``limit`` (the count comes from the load log or from a
count of the small table); beyond that the join is left to Spark's shuffle join and adaptive
execution, so a dimension that outgrows memory degrades to a shuffle instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every task.  Lookup sides are projected to a key and a few
# short match keys, so this stays well below typical executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows.

    ``rows`` is the known row count; when it is not given the table is counted first (only
    call this without ``rows`` on tables expected to be small).
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df
