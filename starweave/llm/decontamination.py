"""Benchmark decontamination with SimHash fingerprints, in DataFrame operations only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.lookups import small_side

#: Words in a shingle, and the least weighted similarity of a leak.
SHINGLE_WORDS, SIMILARITY = 5, 0.75
#: Fingerprints have 128 bits in 8 blocks.  If at most 31 bits differ, some block differs in 3 or fewer
#: and the index finds the pair.  It also finds most pairs beyond; those over ``FARTHEST`` are dropped.
BLOCKS, BLOCK_BITS, FARTHEST = 8, 16, 40
#: Bits of a block flipped in the fingerprints of items and of windows; together they bridge 3.
_FLIPS = {n: [sum(1 << b for b in bits) for k in range(n + 1) for bits in combinations(range(BLOCK_BITS), k)] for n in (1, 2)}


def _shingles(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and the hash of every run of five words, in order; words are letters and digits in lower
    case.  Texts with fewer words have none."""
    words = F.array_remove(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), "")
    parts = ", ".join(f"get(words, i + {k})" for k in range(SHINGLE_WORDS))
    runs = f"transform(sequence(0, size(words) - {SHINGLE_WORDS}), i -> xxhash64({parts}))"
    split = df.select(F.col(id_col).alias("id"), words.alias("words"))
    return split.selectExpr("id", f"if(size(words) >= {SHINGLE_WORDS}, {runs}, array()) AS shingles")


def _fingerprint(shingles: str) -> Column:
    """SimHash as two 64-bit halves: bit b is set if it is set in more than half of the shingles, counted
    as often as they occur.  The second half hashes the shingles again.  Never null, so that Spark adds
    no null filter that would compute it twice."""

    def half(h: str) -> str:
        ones = f"aggregate({shingles}, 0, (n, h) -> n + int(shiftrightunsigned({h}, b) & 1L))"
        return f"coalesce(aggregate(sequence(0, 63), 0L, (f, b) -> f | shiftleft(if(2 * {ones} > size({shingles}), 1L, 0L), b)), 0L)"

    return F.expr(f"array({half('h')}, {half('xxhash64(h)')})")


def _keys(print_: str, flips: int) -> Column:
    """The index keys of a fingerprint, one row each: every block's number and value, with up to
    ``flips`` bits of it flipped."""
    per_half = BLOCKS // 2
    blocks = ", ".join(
        f"(shiftrightunsigned({print_}[{k // per_half}], {k % per_half * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L) | {k << BLOCK_BITS}L" for k in range(BLOCKS)
    )
    changes = ", ".join(f"{x}L" for x in _FLIPS[flips])
    return F.explode(F.expr(f"flatten(transform(array({blocks}), v -> transform(array({changes}), x -> v ^ x)))"))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of shingles; the weight is the number of occurrences."""
    common = f"aggregate(array_distinct({a}), 0, (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))"
    return F.expr(f"{common} / (size({a}) + size({b}) - {common})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, in whole or nearly so.

    Every window of a document that is as long as an item and shares a shingle with it in place gets a
    SimHash fingerprint.  An index over blocks of the items' fingerprints finds the items near it, of
    whatever length.  The weighted similarity of the shingles decides: it must reach ``SIMILARITY``.

    Returns id_col, item_col, similarity (of the best window) and first_word (where it starts).
    Null texts, texts and items of under five words, and empty tables give no pairs; repeated
    documents and items each give theirs.
    """
    items = _shingles(benchmark, item_col, text_col).withColumnsRenamed({"id": "item", "shingles": "item_shingles"})
    items = items.withColumn("item_hash", F.xxhash64("item_shingles")).withColumn("print", _fingerprint("item_shingles"))
    places = items.select(F.size("item_shingles").alias("length"), F.posexplode_outer("item_shingles").alias("offset", "shingle")).distinct()
    # The outer form keeps Spark from computing the shingles once more to filter empty lists.
    at = _shingles(docs, id_col, text_col).select("id", "shingles", F.posexplode_outer("shingles").alias("position", "shingle"))
    start = F.greatest(F.col("position") - F.col("offset"), F.lit(0))
    windows = (
        at.join(small_side(places), "shingle")
        .select("id", start.alias("start"), "length", F.slice("shingles", start + 1, F.col("length")).alias("window"))
        .groupBy("id", "start", "length", F.xxhash64("window").alias("window_hash"))  # rows of one id can differ
        .agg(F.first("window").alias("window"))
        .withColumn("print", _fingerprint("window"))
    )
    index = items.select("item", "item_hash", F.col("print").alias("item_print"), _keys("print", 1).alias("key"))
    pairs = (
        windows.select("id", "start", "length", "window_hash", "window", "print", _keys("print", 2).alias("key"))
        .join(small_side(index), "key")
        .where(F.expr(f"bit_count(print[0] ^ item_print[0]) + bit_count(print[1] ^ item_print[1]) <= {FARTHEST}"))
        .groupBy("id", "start", "length", "window_hash", "item", "item_hash")  # a pair can agree in several keys
        .agg(F.first("window").alias("window"))
        .join(small_side(items.select("item_hash", "item_shingles").dropDuplicates(["item_hash"])), "item_hash")
    )
    return (
        pairs.withColumn("similarity", _similarity("item_shingles", "window"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item.  Each row is judged by its own text, also where rows
    share an id or have none."""
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    leaks = find_leaks(keyed, benchmark, "_row", text_col=text_col).select("_row").distinct()
    return keyed.join(leaks, "_row", "left_anti").drop("_row")
