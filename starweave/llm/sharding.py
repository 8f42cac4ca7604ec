"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.warehouse import scratch_folder

#: Hash bits by which one pass can split a bucket further.
BITS_PER_PASS = 8


def _node(bits: str, depth: str) -> str:
    """The first ``depth`` bits of a 64-bit number; shifting by 64 would shift by nothing."""
    return f"if({depth} = 0, 0L, shiftrightunsigned({bits}, int(64 - {depth})))"


def assign_shards(docs: DataFrame, max_bytes: int, key_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` of text.

    A directory maps hash prefixes to shards.  It starts as one bucket, and only buckets over the
    limit split on another bit.  The first 32 bits come from ``key_cols``, so rows of one key stay
    together while they fit; the next 32 come from the row, so that even a key or a repeated row that
    fills many shards splits.  A shard over the limit holds a single text that is larger by itself.

    Returns id_col, n_bytes (0 for a null text), shard (its hash prefix as 0s and 1s, empty for the
    only one) and depth.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "shards")
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, bits long"
    key = F.xxhash64(*[F.col(f"`{c}`") for c in key_cols])
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.lit("row")), 32)
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    bits = F.shiftleft(F.shiftrightunsigned(key, 32), 32).bitwiseOR(row)
    docs.select(F.col(id_col), size.alias("n_bytes"), bits.alias("bits")).write.parquet(f"{folder}/rows")
    rows = active = spark.read.schema(schema).parquet(f"{folder}/rows")

    placed = []
    for depth in range(0, 64, BITS_PER_PASS):
        deepest = depth + BITS_PER_PASS
        cells = active.groupBy(F.expr(_node("bits", str(deepest))).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))).withColumn(
            "node", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)")
        )
        fits = paths.groupBy("depth", "node").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fits = fits.where((F.col("bytes") <= max_bytes) | (F.col("n") == 1)).select("depth", "node")
        paths.join(fits, ["depth", "node"]).groupBy("cell").agg(F.min("depth").alias("depth")).write.parquet(f"{folder}/directory{depth}")
        directory = spark.read.schema("cell long, depth int").parquet(f"{folder}/directory{depth}")
        routed = active.withColumn("cell", F.expr(_node("bits", str(deepest)))).join(directory, "cell", "left")
        placed.append(routed.where("depth is not null").drop("cell"))
        active = routed.where("depth is null").drop("cell", "depth")
        if active.isEmpty():
            break
    else:
        placed.append(active.withColumn("depth", F.lit(64)))
    shard = F.expr("substring(lpad(bin(bits), 64, '0'), 1, depth)")
    return reduce(DataFrame.unionByName, placed).select(id_col, "n_bytes", shard.alias("shard"), "depth")
