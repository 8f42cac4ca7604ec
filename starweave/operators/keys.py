"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead:

1. range-partition the rows on the full sort order (Spark samples the sort keys, so a hot
   leading value is split by the following columns; callers add a row identity as the last
   tie-breaker, so even a group of identical copies is spread over many tasks),
2. sort within each partition and read each row's partition and position from
   ``monotonically_increasing_id`` (partition index in the upper bits, position below),
3. write those rows to a Parquet folder below the checkpoint directory, so the positions are fixed
   even if executors are lost and tasks rerun, and later steps read only the columns they need,
4. count rows per partition (one row per partition), take a running sum of those counts
   (a table whose size is bounded by the partition count, so it is broadcast), and
5. key = start + rows in earlier partitions + position + 1.

The result is the same as a global ``row_number`` in that order, continuing after ``start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.warehouse import scratch_folder

_POSITION_BITS = 33


def _order(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    start: int | Column = 0,
    key_type: str = "bigint",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = start+1, start+2, ... in ascending ``order`` (NULLs first for names).

    ``order`` lists column names (ascending, NULL first) or sort expressions.  Rows that tie on
    the whole order get consecutive keys in arbitrary order, so the order should either be
    unique or only tie on interchangeable rows.  ``start`` is the largest existing key (an int
    or a one-value Column expression).  The output keeps the input columns and adds ``key``
    last.
    """
    sort = _order(order)
    cols = df.columns
    start_col = start if isinstance(start, Column) else F.lit(start)
    parted = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    placed = parted.sortWithinPartitions(*sort).withColumn("_sk_rid", F.monotonically_increasing_id())
    folder = scratch_folder(df.sparkSession, "keys")
    placed.write.parquet(folder)
    positioned = df.sparkSession.read.schema(placed.schema).parquet(folder)

    part = F.shiftright(F.col("_sk_rid"), _POSITION_BITS)
    pos = F.col("_sk_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = positioned.groupBy(part.alias("_sk_part")).agg(F.count(F.lit(1)).alias("_sk_n"))
    # One row per partition: the running sum is over a table bounded by the partition count.
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_sk_part", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_off"))
    return (
        positioned.withColumn("_sk_part", part)
        .join(F.broadcast(offsets), "_sk_part")
        .select(*cols, (start_col + F.col("_sk_off") + pos + 1).cast(key_type).alias(key))
    )
