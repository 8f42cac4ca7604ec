"""Forwarding delays of any range of batches, from a summary stored with each batch.

A delay is a whole number of days, so the count of each delay is a summary of small, fixed size: it
doesn't grow with the complaints, summaries of batches add up, and quantiles from it are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.text import match_key

SUMMARY = "product string, delay int, n long, batch_no int"


def store_summaries(valid: DataFrame, folder: str) -> None:
    """Store the summaries of all batches in ``valid`` (staged rows with received, sent and batch_no): the
    spellings of each product and how often each delay occurs."""
    delay = F.datediff("sent", "received").alias("delay")
    counted = valid.groupBy("product", delay, F.col("batch_no").cast("int").alias("batch_no")).agg(F.count("*").alias("n"))
    counted.repartition("batch_no").write.mode("append").partitionBy("batch_no").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def quantiles_by_period(summaries: DataFrame) -> DataFrame:
    """Number, median and 90th percentile of the delays of each product in every range of batches.

    Products group by the match rule and show their smallest spelling over all batches.  The quantile p
    of n delays is the one at position ceil(p * n) in ascending order.
    """
    named = summaries.withColumn("_k", match_key("product"))
    names = named.groupBy("_k").agg(F.min("product").alias("product"))
    batches = summaries.select("batch_no").distinct()
    ranges = batches.select(F.col("batch_no").alias("first_batch")).join(batches.select(F.col("batch_no").alias("last_batch")), F.expr("first_batch <= last_batch"))
    inside = named.where("delay IS NOT NULL").join(F.broadcast(ranges), F.expr("batch_no BETWEEN first_batch AND last_batch"))
    counts = inside.groupBy("first_batch", "last_batch", "_k", "delay").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("first_batch", "last_batch", "_k")
    placed = counts.withColumn("upto", F.sum("n").over(group.orderBy("delay"))).withColumn("total", F.sum("n").over(group))
    at = {"p50": "(total + 1) div 2", "p90": "(9 * total + 9) div 10"}
    found = placed.groupBy("first_batch", "last_batch", "_k").agg(
        F.sum("n").alias("n"), *[F.min(F.when(F.col("upto") >= F.expr(place), F.col("delay"))).alias(p) for p, place in at.items()]
    )
    return found.join(names, found["_k"].eqNullSafe(names["_k"])).select("first_batch", "last_batch", "product", "n", "p50", "p90")
