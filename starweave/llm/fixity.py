"""Fixity audit of archive replicas with Merkle trees over ordered offset ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.sources.warehouse import scratch_folder

#: Bytes of an archive file that one lowest range covers, and ranges that one node above covers.
RANGE_BYTES, FANOUT = 1 << 18, 16


def _merged(children: str, order: str) -> Column:
    """One hash of a node's children in their order."""
    pairs = F.array_sort(F.collect_list(F.struct(order, children)))
    return F.sha2(F.concat_ws("|", F.transform(pairs, lambda p: F.concat_ws(":", p[order].cast("string"), p[children]))), 256)


def _digests(records: DataFrame) -> DataFrame:
    """Every record's hash and its range, without the payload.  Null parts hash as such."""
    payload = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("null"))
    place = F.coalesce(F.col("offset").cast("long"), F.lit(0))
    return records.select(
        F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"),
        F.col("record_id").cast("string").alias("record_id"),
        place.alias("offset"),
        F.sha2(F.concat_ws("|", F.coalesce(F.col("record_id").cast("string"), F.lit("null")), place.cast("string"), payload), 256).alias("hash"),
        F.floor(place / RANGE_BYTES).cast("long").alias("node"),
    )


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two replicas of an archive differ.

    Both tables hold file, record_id, offset (in the file) and payload; other columns are ignored.
    Each file gets a Merkle tree: record hashes, ranges of ``RANGE_BYTES``, then ``FANOUT`` ranges to
    a node up to one root.  Roots are compared first, and only the children of differing nodes are
    compared next, so equal files cost one comparison.

    Returns file, offset, record_id and status: ``altered``, ``missing`` (not in the replica) or
    ``extra`` (only there).  Records repeated at one place count as often as they occur.  Two empty
    tables give no rows.
    """
    spark, folder = primary.sparkSession, scratch_folder(primary.sparkSession, "fixity")
    sides = (("primary", primary), ("replica", replica))
    for side, records in sides:
        _digests(records).write.parquet(f"{folder}/{side}/0")
    leaves = {side: spark.read.parquet(f"{folder}/{side}/0") for side, _ in sides}
    last = reduce(lambda a, b: a.union(b), [x.select("node") for x in leaves.values()]).agg(F.max("node")).first()[0] or 0
    height = 1
    while last >= FANOUT ** (height - 1):
        height += 1
    levels = [leaves]
    for level in range(1, height + 1):
        for side, _ in sides:
            below = levels[-1][side]
            if level == 1:
                nodes = below.groupBy("file", "node").agg(_merged("hash", "offset").alias("hash"))
            else:
                up = below.select("file", F.floor(F.col("node") / FANOUT).alias("above"), "node", "hash")
                nodes = up.groupBy("file", "above").agg(_merged("hash", "node").alias("hash")).withColumnRenamed("above", "node")
            nodes.write.parquet(f"{folder}/{side}/{level}")
        levels.append({side: spark.read.parquet(f"{folder}/{side}/{level}") for side, _ in sides})

    differing = None
    for level in range(height, 0, -1):
        a, b = levels[level]["primary"], levels[level]["replica"]
        if differing is not None:
            parents = differing.select("file", F.col("node").alias("above"))
            a, b = (
                x.withColumn("above", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "above"], "left_semi").drop("above")
                for x in (a, b)
            )
        both = a.withColumnRenamed("hash", "own").join(b.withColumnRenamed("hash", "other"), ["file", "node"], "full")
        differing = both.where(~F.col("own").eqNullSafe(F.col("other"))).select("file", "node")

    def suspects(side: str, name: str) -> DataFrame:
        records = levels[0][side].join(differing, ["file", "node"], "left_semi")
        return records.groupBy("file", "offset", F.coalesce("record_id", F.lit("")).alias("id"), "record_id").agg(
            F.array_sort(F.collect_list("hash")).alias(name)
        ).drop("record_id")

    found = suspects("primary", "own").join(suspects("replica", "other"), ["file", "offset", "id"], "full")
    status = F.when(F.col("other").isNull(), "missing").when(F.col("own").isNull(), "extra").otherwise("altered")
    return found.where(~F.col("own").eqNullSafe(F.col("other"))).select("file", "offset", F.col("id").alias("record_id"), status.alias("status"))
