"""Streaming jobs, including delta batches that arrive split over several files."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import DELTA, land
from starweave import jobs
from starweave.functions.text import match_key
from starweave.operators.quality import valid_rows
from starweave.plans import complaints as cp
from starweave.schemas import FACT_COLUMNS
from starweave.sources.staging import BATCHED_SCHEMA
from starweave.sources.warehouse import scratch_folder
from starweave.streaming import jobs as stream_jobs


def _split_delta(spark, folder, target):
    """Copy the landed tables to ``target`` with the delta table written as one file per row,
    in batch order, so a stream reading one file per trigger sees every possible split."""
    spark.read.parquet(f"{folder}/complaints_initial.parquet").write.parquet(f"{target}/complaints_initial.parquet")
    spark.read.parquet(f"{folder}/zip_directory.parquet").write.parquet(f"{target}/zip_directory.parquet")
    rows = spark.read.schema(BATCHED_SCHEMA).parquet(f"{folder}/complaints_delta.parquet").orderBy("batch_no", "complaint_id").collect()
    for row in rows:
        spark.createDataFrame([row], BATCHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/complaints_delta.parquet")
    return target


def test_streamed_delta_load_equals_batch_load(spark, scratch):
    folder = land(spark, f"{scratch}/landed", delta=DELTA * 2, delta_batches=[1, 1, 2, 2, 3, 3])
    batch = cp.open_warehouse(spark, scratch_folder(spark, "batch"))
    cp.initial_load(batch, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder))
    cp.delta_load(batch, jobs.delta_rows(spark, folder))
    want = sorted(tuple(r) for r in batch.table("fact_complaint").select(*FACT_COLUMNS).collect())

    split = _split_delta(spark, folder, f"{scratch}/split")
    got = sorted(tuple(r) for r in stream_jobs.stream_delta_load(spark, split, max_files=1).collect())
    assert got == want


def test_rows_after_their_batch_was_applied_are_appended(spark, scratch):
    folder = land(spark, f"{scratch}/landed", delta=DELTA[:1])
    late = land(spark, f"{scratch}/late", delta=DELTA[1:])
    root = f"{scratch}/stream"
    more = spark.read.schema(BATCHED_SCHEMA).parquet(f"{late}/complaints_delta.parquet")
    assert stream_jobs.stream_delta_load(spark, folder, root=root).where("original_id > 5").count() == 0
    more.write.mode("append").parquet(f"{folder}/complaints_delta.parquet")
    once = stream_jobs.stream_delta_load(spark, folder, root=root)
    assert sorted(r.original_id for r in once.where("original_id > 5").collect()) == [6, 7]
    again = stream_jobs.stream_delta_load(spark, folder, root=root)  # nothing new: nothing is applied twice
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_stream_counts_match_batch_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    streamed = sorted(tuple(r) for r in stream_jobs.stream_daily_counts(spark, folder).collect())
    v = valid_rows(jobs.delta_rows(spark, folder))
    names = v.groupBy(match_key("product").alias("k")).agg(F.min("product").alias("product"))
    counts = v.groupBy(F.col("received").alias("day"), match_key("product").alias("k")).count()
    want = sorted(tuple(r) for r in counts.join(names, "k").select("day", "product", "count").collect())
    assert streamed == want
