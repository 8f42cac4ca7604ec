"""Warehouse store: commits, interrupted loads, restarts and staging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import DELTA, land
from starweave import jobs
from starweave.plans import complaints as cp
from starweave.schemas import LOOKUP_FIELDS
from starweave.sources.warehouse import Warehouse
from starweave.schemas import FACT_COLUMNS
from starweave.sources.warehouse import scratch_folder

# Made-up delta rows spread over three batches (the third repeats an id of the first).
BATCHES = [1, 2, 3]


def _fresh(spark, folder):
    wh = cp.open_warehouse(spark, scratch_folder(spark, "storage"))
    cp.initial_load(wh, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder))
    return wh


def _fact(wh):
    return sorted(tuple(r) for r in wh.table("fact_complaint").select(*FACT_COLUMNS).collect())


@pytest.fixture()
def three_batches(spark, scratch):
    return land(spark, scratch, delta=DELTA, delta_batches=BATCHES)


class Stopped(Exception):
    """Stands for a crash inside a load."""


def test_interrupted_batch_leaves_core_unchanged_and_resumes(spark, three_batches, monkeypatch):
    reference = _fresh(spark, three_batches)
    cp.delta_load(reference, jobs.delta_rows(spark, three_batches))

    wh = _fresh(spark, three_batches)
    delta = jobs.delta_rows(spark, three_batches)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        cp.delta_load(wh, delta, [1])
        patch.setattr(cp, "_verify", stop)  # the facts of batch 2 are written, but not committed
        cp.delta_load(wh, delta)
    reopened = cp.open_warehouse(spark, wh.root)
    assert reopened.completed_batches() == {0, 1}
    assert reopened.table("fact_complaint").count() == 7  # batch 2 is invisible
    cp.delta_load(reopened, delta, [2])
    reopened.stage("stg_complaints", delta.where("batch_no = 3"))  # staged, then stopped
    again = cp.open_warehouse(spark, wh.root)
    cp.delta_load(again, delta)
    final = cp.open_warehouse(spark, wh.root)
    assert final.completed_batches() == {0, 1, 2, 3}
    assert _fact(final) == _fact(reference)
    assert cp.core_row_counts(final) == cp.core_row_counts(reference)


@pytest.mark.parametrize(
    ("problem", "change"),
    [
        ("is not unique", lambda df: df.withColumn("complaint_id", F.when(F.col("complaint_id") == 8, 7).otherwise(F.col("complaint_id")))),
        ("company holds NULL", lambda df: df.withColumn("company", F.lit(None).cast("string"))),
        ("is wider than", lambda df: df.withColumn("company", F.repeat(F.lit("x"), 500))),
        ("product_id has no parent", lambda df: df.withColumn("product_id", F.lit(99))),
    ],
)
def test_broken_facts_reject_a_load(spark, three_batches, monkeypatch, problem, change):
    wh = _fresh(spark, three_batches)
    before = _fact(wh)
    number = cp.number_facts
    monkeypatch.setattr(cp, "number_facts", lambda *a, **b: change(number(*a, **b)))
    delta = jobs.delta_rows(spark, three_batches).drop("batch_no")
    with pytest.raises(cp.LoadRejected, match=problem):
        cp.apply_delta_batch(wh, delta, 1)
    assert _fact(cp.open_warehouse(spark, wh.root)) == before


def test_batches_are_not_applied_twice(spark, three_batches):
    wh = _fresh(spark, three_batches)
    cp.delta_load(wh, jobs.delta_rows(spark, three_batches))
    counts = cp.core_row_counts(wh)
    assert cp.delta_load(wh, jobs.delta_rows(spark, three_batches)) == {}
    with pytest.raises(cp.LoadRejected):
        cp.apply_delta_batch(wh, jobs.delta_rows(spark, three_batches).drop("batch_no"), 2)
    assert cp.core_row_counts(cp.open_warehouse(spark, wh.root)) == counts


def test_staging_is_empty_after_a_load_and_keeps_its_schema(spark, three_batches):
    wh = _fresh(spark, three_batches)
    for table, columns in (("stg_complaints", 20), ("stg_zipcodes", 6)):
        staged = wh.staged(table, identity=False)
        assert staged.count() == 0 and len(staged.columns) == columns


def test_fact_partitions_read_back_unchanged(spark, three_batches):
    wh = _fresh(spark, three_batches)
    cp.delta_load(wh, jobs.delta_rows(spark, three_batches))
    parted = wh.table("fact_complaint", with_partitions=True)
    assert parted.where("received_year <> floor(received_date_key / 10000)").count() == 0
    plan = parted.where("received_year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(received_year" in plan


def test_large_loads_sort_codes_and_store_the_same_texts(spark, three_batches, monkeypatch):
    def stored(wh):
        return sorted(map(str, wh.table("fact_complaint", hidden=LOOKUP_FIELDS).collect()))

    plain, plans, write = stored(_fresh(spark, three_batches)), [], Warehouse.write

    def noted(self, area, table, df, pending, partition=None):
        if table == "fact_complaint":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, area, table, df, pending, partition)

    monkeypatch.setattr(cp, "GATHERED_ROWS", 0)
    monkeypatch.setattr(Warehouse, "write", noted)
    assert stored(_fresh(spark, three_batches)) == plain
    above = plans[0].split("row_number()", 1)[0]
    assert above.count("Join Inner, (_code") == 4  # each group of texts comes back after the numbering


def test_key_check_finds_copies_in_any_number(spark, three_batches, monkeypatch):
    wh, number = _fresh(spark, three_batches), cp.number_facts
    monkeypatch.setattr(cp, "number_facts", lambda *a, **b: number(*a, **b).withColumn("complaint_id", F.col("complaint_id") % 2 + 64))
    with pytest.raises(cp.LoadRejected, match="complaint_id is not unique"):
        cp.apply_delta_batch(wh, jobs.delta_rows(spark, three_batches).drop("batch_no"), 1)
