"""Dimension builders: keyed, junk and reference dimensions, and their delta extension.

All texts group by the match rule (:func:`starweave.functions.text.match_key`) and each group
stores its smallest spelling.  Grouping runs as a partial + final aggregate, so repeated or hot
values are combined map-side before any shuffle.  Dimensions are numbered with
:func:`starweave.operators.keys.assign_surrogate_keys` in the ascending order of their stored
values, NULL first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import encode_flag, match_key
from starweave.operators.keys import assign_surrogate_keys
from starweave.operators.lookups import small_side


def _keys(cols: Sequence[str], fold: bool) -> list[Column]:
    return [match_key(c, fold).alias(f"_k_{c}") for c in cols]


def group_members(df: DataFrame, cols: Sequence[str], fold: bool = True) -> DataFrame:
    """One row per group of rows whose ``cols`` all match; NULL is a value of its own.

    Returns the stored (smallest) spelling of each column plus its match key ``_k_<col>``.
    """
    keys = _keys(cols, fold)
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def build_dimension(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    fold: bool = True,
    start: int = 0,
) -> DataFrame:
    """A keyed dimension with one member per distinct group of ``cols``.

    Keys run start+1, start+2, ... in ascending order of the stored values, NULL first.
    """
    members = group_members(df, cols, fold)
    numbered = assign_surrogate_keys(members.select(*cols), key, list(cols), start, key_type="int")
    return numbered.select(key, *cols)


def new_members(
    dim: DataFrame,
    df: DataFrame,
    cols: Sequence[str],
    null_safe: Sequence[str] = (),
    fold: bool = True,
    rows: int | None = None,
) -> DataFrame:
    """Groups of ``df`` that no member of ``dim`` matches on every column.

    By default a NULL part never matches, so a group with a NULL part is always new; columns in
    ``null_safe`` let NULL match NULL.  The dimension side is broadcast while
    it is small; ``rows`` is its size, if known.
    """
    groups = group_members(df, cols, fold)
    existing = dim.select(*_keys(cols, fold)).distinct()
    cond = [
        groups[f"_k_{c}"].eqNullSafe(existing[f"_k_{c}"]) if c in null_safe else groups[f"_k_{c}"] == existing[f"_k_{c}"]
        for c in cols
    ]
    return groups.join(small_side(existing, rows), cond, "left_anti").select(*cols)


def extend_dimension(
    dim: DataFrame,
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    start: int,
    null_safe: Sequence[str] = (),
    fold: bool = True,
) -> DataFrame:
    """The members to append for a new batch, keyed from ``start`` + 1 (``start`` is the
    largest existing key).  Existing members and keys are never changed."""
    fresh = new_members(dim, df, cols, null_safe, fold, rows=start)
    return assign_surrogate_keys(fresh, key, list(cols), start, key_type="int").select(key, *cols)


def build_junk_dimension(
    df: DataFrame,
    cols: Sequence[str],
    flags: Sequence[str],
    key: str,
    names: dict[str, str] | None = None,
    fold: bool = True,
) -> DataFrame:
    """Every combination of the distinct values of ``cols``, observed together or not.

    Each column's domain holds its distinct values under the match rule (NULL is one value),
    stored by smallest spelling.  Columns in ``flags`` are encoded to booleans (matches 'Yes').
    Members are numbered in the ascending order of the stored source values, NULL first.

    Each domain is a small table of its own, so nothing is gathered into one row or task and no size
    is refused: the result has as many rows as there are combinations.
    """
    names = names or {}
    domains = [df.groupBy(match_key(c, fold).alias("_k")).agg(F.min(c).alias(c)).select(c) for c in cols]
    combos = reduce(DataFrame.crossJoin, domains)
    numbered = assign_surrogate_keys(combos, key, list(cols), 0, key_type="int")
    out = [F.col(key)]
    for c in cols:
        value = encode_flag(c, fold) if c in flags else F.col(c)
        out.append(value.alias(names.get(c, c)))
    return numbered.select(*out)


def unknown_members(
    spark: SparkSession,
    codes: Sequence[str],
    code_col: str,
    cols: Sequence[str],
    sentinel: str,
    key: str,
) -> DataFrame:
    """One placeholder member per code, keyed 1..n in list order; every other column holds the
    sentinel."""
    rows = [(i + 1, code) for i, code in enumerate(codes)]
    base = spark.createDataFrame(rows, T.StructType([T.StructField(key, T.IntegerType()), T.StructField(code_col, T.StringType())]))
    return base.select(key, *[F.col(code_col) if c == code_col else F.lit(sentinel).alias(c) for c in cols])


def remove_first_rows(
    df: DataFrame,
    where: Column,
    order: Sequence[str],
    n: int = 1,
    identity: Sequence[str] = ("_src_file", "_src_row"),
) -> DataFrame:
    """Delete at most ``n`` rows meeting ``where``: the smallest in ``order`` (NULL first).

    Identical copies are told apart by the ``identity`` columns (a stable row identity such as
    the source file and row index), so exactly the chosen copies go.  ``row_number() <= n``
    lets every task keep only its ``n`` smallest candidates before they meet in one place, so
    even a huge candidate group sends at most ``n`` rows per task; the chosen identities (at
    most ``n`` rows) are removed with a broadcast anti join.
    """
    ident = list(identity)
    sort = [F.col(c).asc_nulls_first() for c in [*order, *ident]]
    ranked = df.where(where).select(*[F.col(c) for c in {*order, *ident}]).withColumn("_rank", F.row_number().over(Window.orderBy(*sort)))
    victims = ranked.where(F.col("_rank") <= n).select(*ident)
    return df.join(F.broadcast(victims), ident, "left_anti")


def remove_one_row(
    df: DataFrame,
    where: Column,
    order: Sequence[str],
    identity: Sequence[str] = ("_src_file", "_src_row"),
) -> DataFrame:
    """Delete at most one row meeting ``where``: the smallest in ``order`` (NULL first).

    The candidate is found with one aggregate (the minimum of the rows as structs, identity
    last) and removed with a broadcast anti join of that single row.
    """
    ident = list(identity)
    victim = df.where(where).agg(F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in ident])).alias("r"))
    victim = victim.where(F.col("r").isNotNull()).select(*[F.col("r").getField(c).alias(c) for c in ident])
    return df.join(F.broadcast(victim), ident, "left_anti")


def build_reference_dimension(
    rows: DataFrame,
    placeholders: DataFrame,
    cols: Sequence[str],
    key: str,
    fold: bool = True,
) -> DataFrame:
    """Placeholder members first, then the distinct reference rows keyed after them.

    ``rows`` must already be filtered; distinct rows are taken over all ``cols`` under the
    match rule (NULLs equal) and numbered after the largest placeholder key, ascending over
    the stored values, NULL first.
    """
    start = placeholders.count()
    members = group_members(rows, cols, fold).select(*cols)
    numbered = assign_surrogate_keys(members, key, list(cols), start, key_type="int").select(key, *cols)
    return placeholders.select(key, *cols).unionByName(numbered)
