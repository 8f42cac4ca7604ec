"""Taking a wrongly loaded batch out of the warehouse again.

Surrogate keys are dense and never given twice, so the keys that a batch's loads gave are known from
the commit log.  They tell its rows apart from all others, also after a repair has rewritten the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.lookups import small_side
from starweave.plans.complaints import FACT_PARTITION, LoadRejected
from starweave.schemas import CORE_SCHEMAS, LOOKUP_FIELDS
from starweave.sources.warehouse import Pending, Warehouse


def _within(key: str, ranges: list[tuple[int, int]]) -> Column:
    return reduce(Column.__or__, [F.col(key).between(lo, hi) for lo, hi in ranges], F.lit(False))


def _keep(wh: Warehouse, table: str, rows: DataFrame, removed: int, pending: Pending, parts: list[int] | None = None) -> None:
    """Put ``rows`` in the place of a table, or of its partitions ``parts``."""
    wh.write("core", table, rows, pending)
    pending.added.pop(table)  # the rows are known ones
    pending.removed[table], pending.replaced[table] = removed, parts or []


def withdraw_batch(wh: Warehouse, batch_no: int) -> DataFrame:
    """Remove what a delta batch loaded: its facts, its quarantined rows, and the products and issues that
    it added and no remaining fact refers to.

    Only the year partitions that hold its facts are rewritten, and one commit publishes all changes.  All
    other rows keep their values and keys.  A batch that isn't loaded changes nothing; a withdrawn one
    can be loaded again.  Returns a row for each table of the star: table_name, removed and remaining.
    """
    if batch_no == 0:
        raise LoadRejected("the whole star rests on the first batch; reset the warehouse instead")
    pending = Pending()
    if batch_no in wh.completed_batches():
        keys = wh.keys_added(batch_no)
        facts = wh.table("fact_complaint", with_partitions=True, hidden=LOOKUP_FIELDS)
        gone = _within("complaint_id", keys.get("fact_complaint", []))
        years = {r[0]: r[1] for r in facts.where(gone).groupBy(FACT_PARTITION).count().collect()}
        if years:
            kept = facts.where(F.col(FACT_PARTITION).isin(*years) & ~gone)
            _keep(wh, "fact_complaint", kept.hint("rebalance", F.col(FACT_PARTITION)), sum(years.values()), pending, sorted(years))
        for dim, key in (("dim_product", "product_id"), ("dim_issue", "issue_id")):
            own = _within(key, keys.get(dim, []))
            used = facts.where(own & ~gone).select(key).distinct()
            unused = wh.write_work("unused_members", wh.table(dim).where(own).select(key).join(used, key, "left_anti"))
            if n := unused.count():
                _keep(wh, dim, wh.table(dim).join(small_side(unused, n), key, "left_anti"), n, pending)
        set_aside = F.col("batch_no") == batch_no
        if n := wh.table("quarantine").where(set_aside).count():
            _keep(wh, "quarantine", wh.table("quarantine").where(~set_aside), n, pending)
        wh.commit("withdrawal", pending, batch_no)
    counts = [(t, pending.removed.get(t, 0), wh.rows(t)) for t in CORE_SCHEMAS if t != "quarantine"]
    return wh.spark.createDataFrame(counts, "table_name string, removed long, remaining long")
