"""Table constraints as jobs: primary key, foreign key, not-null and width checks.

Parquet tables do not enforce keys or NOT NULL, so each constraint is a query that returns its
violations.  Every check is one aggregation (partial + final, so hot keys combine map-side) and,
for foreign keys, a broadcast anti join against the small dimension key set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.text import trimmed_length
from starweave.operators.lookups import small_side


def check_primary_key(df: DataFrame, key: str, row_cols: Sequence[str] | None = None) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Returns ``key``, ``occurrences`` (rows holding it) and, when ``row_cols`` is given,
    ``distinct_rows`` (distinct full rows among them, NULLs equal).  Rows are first reduced to
    distinct (key, row) pairs with their counts, so copies combine before the shuffle on key.
    """
    if row_cols is None:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        return counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    cols = [c for c in row_cols if c != key]
    per_row = df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_n"))
    counted = per_row.groupBy(key).agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))


def check_foreign_key(
    fact: DataFrame,
    references: Mapping[str, tuple[DataFrame, str]],
    sizes: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """One row per (fk_column, key_value) whose non-NULL value has no parent row.

    ``references`` maps a fact column to (dimension, dimension key).  All foreign key columns
    are stacked into (fk_column, value) pairs and reduced to distinct pairs with counts in one
    aggregation (one shuffle, combined map-side); the parents are the stacked key sets of the
    small dimensions, joined by a size-checked broadcast.
    """
    cols = list(references)
    stacked = fact.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("long").alias("key_value")) for c in cols])).alias("p")
    ).select("p.*")
    counted = stacked.where(F.col("key_value").isNotNull()).groupBy("fk_column", "key_value").agg(F.count(F.lit(1)).alias("fact_rows"))
    parents = None
    total = 0
    for c, (dim, key) in references.items():
        part = dim.select(F.lit(c).alias("fk_column"), F.col(key).cast("long").alias("key_value"))
        parents = part if parents is None else parents.unionByName(part)
        size = (sizes or {}).get(c)
        total = None if size is None or total is None else total + size
    return counted.join(small_side(parents, total), ["fk_column", "key_value"], "left_anti")


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (table_name, column_name) of ``required``: ``nulls`` counts NULL values
    (zero counts included).  One aggregation pass per table."""
    parts = []
    for table, cols in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
                ).alias("r")
            ).select("r.*")
        )
    return reduce(DataFrame.unionByName, parts)


def check_width(tables: Mapping[str, DataFrame], widths: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """One row per (table_name, column_name) text column: declared ``width``, ``max_length``
    (characters after trailing spaces go; NULL if all values are NULL) and ``violations``."""
    parts = []
    for table, cols in widths.items():
        aggs = []
        for c, w in cols.items():
            aggs.append(F.max(trimmed_length(c)).alias(f"{c}__max"))
            aggs.append(F.count_if(trimmed_length(c) > w).alias(f"{c}__bad"))
        counts = tables[table].agg(*aggs)
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.lit(w).cast("int").alias("width"),
                                F.col(f"{c}__max").cast("int").alias("max_length"),
                                F.col(f"{c}__bad").alias("violations"),
                            )
                            for c, w in cols.items()
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    return reduce(DataFrame.unionByName, parts)
