"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.warehouse import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of ``edges`` (a, b: long).

    Alternates two steps until the edges stay the same: each node links its larger neighbours to the
    smallest node it knows, then its smaller ones.  A hot node's neighbours are only joined with one
    row, so they can be split over tasks.  Loops, repeated edges and an empty table are fine.
    """
    spark, folder = edges.sparkSession, scratch_folder(edges.sparkSession, "components")
    edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().write.parquet(f"{folder}/edges")
    current = spark.read.schema("a long, b long").parquet(f"{folder}/edges")
    seen, step = None, 0
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        small.write.parquet(f"{folder}/{step}")
        current = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    return current.union(current.select("b", "b").distinct()).toDF("node", "root")
