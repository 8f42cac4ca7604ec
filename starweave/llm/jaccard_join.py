"""Exact join of near-duplicate texts on word shingles, with signature trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import slices
from starweave.llm.components import connected_components
from starweave.operators.lookups import small_side
from starweave.sources.warehouse import scratch_folder

SHINGLE_WORDS = 5
_SETS = "doc long, place long, n_shingles long, set_id long, lead long"
#: Two sets link when 100 * common >= 75 * union, that is 7 * common >= 3 * (size + other size).
#: Shingles that one tree holds at most, but for a single larger text.
TREE_SHINGLES = 1 << 22
#: Nodes below one node of a tree, and pairs of nodes that are compared at once.
FANOUT, PAIRS = 8, 1 << 15
#: A signature hash that more sets have is common; the most common ones are listed, at most this many.
RARE_OWNERS, COMMON_HASHES = 8, 1 << 20
#: Sizes of linked sets are at most one class apart, as 4 / 3 < 1.34.
SIZE_CLASS = math.log(1.34)

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "u8")


#: Base of the word hashes and its inverse, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_NONE = np.zeros(0, "u4")


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the base and of its inverse."""
    steps = [np.full(1 << bits, x, "u8") for x in (_BASE, _INVERSE)]
    return tuple(np.cumprod(np.append(np.uint64(1), x[:-1]), dtype="u8") for x in steps)


def shingle_set(text: bytes | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are separated by white space and A-Z count as a-z.  A text with fewer words has one
    shingle, all of them; a text without words has none.  A word's hash is a polynomial of its
    bytes, taken from sums over the whole text.
    """
    letters = np.frombuffer((text or b"").lower(), "u1")
    space = np.concatenate([[True], _SPACE[letters], [True]])
    borders = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return np.zeros(0, "u8")
    powers, inverse = _powers(max(12, len(letters).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(1)) * powers[: len(letters)], dtype="u8"))
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h = (h ^ (h >> np.uint64(32))) * _ODD[4]
    h ^= h >> np.uint64(29)
    k = min(SHINGLE_WORDS, len(h))
    mixed = np.full(len(h) - k + 1, k, "u8")
    for i in range(k):
        mixed += h[i : i + len(mixed)] * _ODD[i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD[0]
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted sets share; a stable sort merges them."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def signature(own: np.ndarray, common: np.ndarray = _NONE) -> np.ndarray:
    """Hashes of which any two different linked sets have one in common.

    A signature is built from pairs of shingles that are neighbours in hash order.  With c common
    shingles, a single one of a set breaks two of its pairs, and one of the other set breaks one.  Of
    n - 1 pairs at least n - 1 - n / 2 remain in linked sets, so the smallest n / 2 + 1 of them hold a
    common one.  Pairs are much rarer than shingles, of which boilerplate gives many texts the same.
    This holds for any order of all hashes, so those listed in ``common`` come last: a passage that many
    texts quote only counts where it makes up half of a text.  The list changes the cost, not the links.
    Sets of one or two shingles only link with equal sets and need no signature.
    """
    n = len(own)
    return np.partition(_pairs(own, common), n // 2)[: n // 2 + 1] if n > 2 else own[:0]


def _pairs(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A hash of 63 bits for each pair of neighbours; the top bit is set where the 31 bits below it are
    listed in ``common``."""
    pairs = own[:-1] * _ODD[1] + own[1:]
    pairs ^= pairs >> np.uint64(31)
    pairs *= _ODD[2]
    pairs >>= np.uint64(1)
    if len(common):
        top = (pairs >> np.uint64(32)).astype("u4")
        pairs |= (common.take(np.searchsorted(common, top), mode="clip") == top).astype("u8") << np.uint64(63)
    return pairs


def _lead(own: np.ndarray, hashes: np.ndarray) -> int | None:
    """The smallest of a set's signature ``hashes``, with the set's class of size in the lowest 8 bits.  Sets
    with one lead belong together from the start, so the lead stands for all of them wherever the other
    hashes meet."""
    if len(own) < 3:
        return None
    least = int(hashes.min()) & ~0xFF | int(math.log(len(own)) / SIZE_CLASS)
    return int(np.uint64(least).astype("i8"))


def _set_id(own: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype("i8")) if len(own) else None


def _sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc, place, n_shingles, set_id and lead of every document; equal sets have one id, empty ones
    none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                own = [shingle_set(t) for t in texts]
                made = [pa.array(map(f, own), pa.int64()) for f in (len, _set_id, lambda s: _lead(s, _pairs(s, common) if len(s) else s))]
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("place"), *made], names=["doc", "place", "n_shingles", "set_id", "lead"])

    return docs.mapInArrow(run, _SETS)


def _signatures(docs: DataFrame, parts: int, common: np.ndarray = _NONE, owner_type: str = "i8") -> DataFrame:
    """The signatures of all sets, gathered by ``part`` of the hash range: 32 bits of each hash, and
    the lead of the set that owns it.  A task passes on each set once.  With ``owner_type`` "u2" the
    owners are only told apart by 16 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, owners = [np.zeros(0, "u8")], []
            for _, texts in slices(batch, "text"):
                for text in texts:
                    own = shingle_set(text)
                    set_id = _set_id(own)
                    if set_id is not None and set_id not in seen:
                        seen.add(set_id)
                        found.append(signature(own, common))
                        owners.append(_lead(own, found[-1]) or 0)
            hashes = np.concatenate(found)
            owner = np.array(owners, "i8")
            owner = np.repeat(owner if owner_type == "i8" else (owner >> 8).astype(owner_type), [len(s) for s in found[1:]])
            part = (hashes % np.uint64(parts)).astype("i8")
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(ends))
            top, owner = (hashes[order] >> np.uint64(32)).astype("u4"), owner[order]
            columns = [pa.array(full, pa.int32()), *(pa.array([x[ends[p] : ends[p + 1]].tobytes() for p in full], pa.binary()) for x in (top, owner))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "hashes", "owners"])

    return docs.select("text").mapInArrow(run, "part int, hashes binary, owners binary")


def _gathered(batches: Iterator[pa.RecordBatch], owner_type: str) -> tuple[np.ndarray, np.ndarray]:
    """The signature hashes (with their part) and owners that a task has received."""
    keys, owners = [np.zeros(0, "i8")], [np.zeros(0, owner_type)]
    for batch in batches:
        for row in batch.to_pylist():
            keys.append(np.frombuffer(row["hashes"], "u4").astype("i8") | row["part"] << 32)
            owners.append(np.frombuffer(row["owners"], owner_type))
    return np.concatenate(keys), np.concatenate(owners)


def _common_hashes(docs: DataFrame, partitions: int) -> np.ndarray:
    """The top bits of the most common signature hashes, sorted: at most ``COMMON_HASHES``."""
    most = max(1, COMMON_HASHES // partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, owner = _gathered(batches, "u2")
        both = key << 16 | owner
        both.sort()
        key = both[np.append(True, both[1:] != both[:-1])[: len(both)]] >> 16
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        owners = np.diff(np.append(first, len(key)))
        top = np.argsort(-owners, kind="stable")[:most]
        found = key[first[top[owners[top] > RARE_OWNERS]]].astype("u4")
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["hashes"])

    blocks = _signatures(docs, 4 * partitions, owner_type="u2").repartition(partitions, "part")
    return np.unique(np.concatenate([_NONE, *(np.frombuffer(r.hashes, "u4") for r in blocks.mapInArrow(run, "hashes binary").collect())]))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the owners of each signature hash whose sizes are alike: from every owner in a
    task to the smallest one that it is connected with there, so at most one edge for each owner."""
    key, owner = _gathered(batches, "i8")
    key = key << 8 | owner & 0xFF  # the owner's class of size
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    first = np.flatnonzero(np.append(True, np.diff(key) > 1)) if len(key) else np.zeros(0, "i8")
    sizes = np.diff(np.append(first, len(key)))
    least = np.repeat(np.minimum.reduceat(owner, first), sizes) if len(key) else owner
    edges = pd.DataFrame({"a": owner[least != owner], "b": least[least != owner]}).drop_duplicates()
    nodes, ends = np.unique(edges.to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[below], pa.int64()), pa.array(nodes[root[below]], pa.int64())], names=["a", "b"])


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype="i8")


def tree_links(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that link and connect all sets that links connect, from a signature tree.

    A leaf holds a set's size and a bitmap of its shingles; a node holds the OR of the bitmaps below
    it and their range of sizes.  Pairs of nodes are followed from the root as long as the most
    shingles that sets below them can share would be enough for a link.  Pairs of leaves left over
    are compared exactly, unless links found before connect them.  Where ``side`` has two values,
    only pairs from different sides are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) for s in sets], np.log2(sizes).astype(int), side))
    width = 1 << int(np.clip(2 * np.median(sizes), 256, 4096) - 1).bit_length()
    flags = np.zeros((len(sets), width), bool)
    for row, i in enumerate(order):
        flags[row, (sets[i] >> np.uint64(8)) % np.uint64(width)] = True
    bits = np.packbits(flags, axis=1).view("u8")
    del flags
    own = sizes[order]
    folded = own - _popcount(bits)  # shingles beyond the first of each bit
    levels = [(bits, own, own, folded, side[order], side[order])]
    while len(levels[-1][0]) > 1:
        b, low, high, f, s, t = levels[-1]
        at = np.arange(0, len(b), FANOUT)
        levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(f, at), np.minimum.reduceat(s, at), np.maximum.reduceat(t, at)))

    both_sides = side.min() != side.max()
    label, links = np.arange(len(sets)), []
    stack = [(len(levels) - 1, np.zeros(1, "i8"), np.zeros(1, "i8"))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        bits, low, high, folded, s, t = levels[level]
        keep = (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a])
        if both_sides:
            keep &= (s[a] != t[b]) | (t[a] != s[b])
        if not level:
            keep &= (a != b) & (label[a] != label[b])
        a, b = a[keep], b[keep]
        most = _popcount(bits[a] & bits[b]) + np.minimum(folded[a], folded[b])
        keep = 7 * np.minimum(most, np.minimum(high[a], high[b])) >= 3 * (low[a] + low[b])
        a, b = a[keep], b[keep]
        if level:
            offsets = np.arange(FANOUT)
            below = len(levels[level - 1][0])
            c = np.repeat(a[:, None] * FANOUT + offsets, FANOUT, axis=1).ravel()
            d = np.tile(b[:, None] * FANOUT + offsets, (1, FANOUT)).ravel()
            keep = (c < below) & (d < below) & (c <= d)
            stack.append((level - 1, c[keep], d[keep]))
            continue
        for x, y in zip(a.tolist(), b.tolist()):
            if label[x] == label[y]:
                continue
            i, j = int(order[x]), int(order[y])
            if 7 * _common(sets[i], sets[j]) >= 3 * (len(sets[i]) + len(sets[j])):
                links.append((i, j))
                label[label == label[y]] = label[x]
    return links


def _links(table: pa.Table) -> pa.Table:
    """The links of all trees in a group of rows (unit, side, set_id, text)."""
    found = []
    rows = table.select(["unit", "side", "set_id"]).to_pandas()
    texts = table.column("text").cast(pa.binary())
    for _, unit in rows.groupby("unit"):
        own = {i: shingle_set(texts[i].as_py()) for i in unit.index}
        unit = unit.loc[[i for i in own if _set_id(own[i]) == unit["set_id"][i]]]  # ids may repeat
        if len(unit) > 1:
            ids = unit["set_id"].to_numpy()
            found += [(ids[i], ids[j]) for i, j in tree_links([own[i] for i in unit.index], unit["side"].to_numpy())]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _trees(groups: DataFrame) -> DataFrame:
    """Divide candidate groups (root, set_id, place, n_shingles) into trees of bounded size.

    A group that fits is one tree.  A larger one is cut by size of set, then by hash, and each two
    parts whose sizes can link make a tree with two sides.  Returns unit, side, set_id, place
    and n_shingles.  The list of larger groups is broadcast: it has at most one row for each
    ``TREE_SHINGLES`` shingles of the input.
    """
    size = F.floor(F.log(F.col("n_shingles").cast("double")) / SIZE_CLASS).cast("long")  # linked: at most 1 apart
    total = groups.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    large = F.broadcast(total.where(F.col("total") > TREE_SHINGLES).select("root"))
    whole = groups.join(large, "root", "left_anti").select(F.xxhash64("root").alias("unit"), F.lit(0).alias("side"), "set_id", "place", "n_shingles")
    placed = groups.join(large, "root").withColumn("size", size)
    parts = placed.groupBy("root", "size").agg(F.ceil(F.sum("n_shingles") / TREE_SHINGLES).alias("parts"))
    placed = placed.join(F.broadcast(parts), ["root", "size"]).withColumn("part", F.expr("pmod(xxhash64(set_id), parts)"))
    each = parts.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).select("root", "size", "part")
    other = each.select("root", F.col("size").alias("size2"), F.col("part").alias("part2"))
    pairs = each.join(other, "root").where("(size2 = size AND part2 >= part) OR size2 = size + 1")
    pairs = pairs.withColumn("unit", F.xxhash64("root", "size", "part", "size2", "part2"))
    sides = pairs.select("unit", "root", "size", "part", F.lit(0).alias("side")).union(
        pairs.where("size != size2 OR part != part2").select("unit", "root", "size2", "part2", F.lit(1))
    )
    return whole.union(placed.join(sides, ["root", "size", "part"]).select("unit", "side", "set_id", "place", "n_shingles"))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group all texts that links connect; two link at a Jaccard similarity of 0.75 or more.

    Equal sets of shingles are one set from the start.  Sets of like size that share their smallest signature
    hash, and then those that share any, form candidate groups, which hold every link.  Passages that many
    texts quote come last in the signatures, so that they don't join most texts to one group as the input
    grows.  Each group becomes signature trees of bounded size,
    which find its links exactly (up to equal 64-bit hashes of different shingles or sets).

    Returns id_col, n_shingles and component_id, the smallest id that links reach from the document.
    Null and empty texts have no shingles and only their own id.  Ids may repeat.  Documents without an
    id link like others; a group in which none has an id has no component_id.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "near_duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    source = source.withColumn("place", F.coalesce("doc", F.xxhash64("text")))  # finds a set's text again
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = _common_hashes(source, partitions)
    _sets(source, common).write.parquet(f"{folder}/sets")
    rows = spark.read.schema(_SETS).parquet(f"{folder}/sets")
    blocks = _signatures(source, 4 * partitions, common)
    meetings = blocks.repartition(partitions, "part").mapInArrow(_meetings, "a long, b long")
    met = connected_components(meetings)

    sets = rows.where("lead IS NOT NULL").groupBy("set_id").agg(
        F.coalesce(F.min("doc"), F.min("place")).alias("place"), F.first("n_shingles").alias("n_shingles"), F.first("lead").alias("lead")
    )
    sets.write.parquet(f"{folder}/distinct")
    sets = spark.read.schema(sets.schema).parquet(f"{folder}/distinct")
    shared = sets.groupBy("lead").agg(F.count("*").alias("n")).where("n > 1").join(met, F.col("lead") == F.col("node"), "full")
    leads = shared.select(F.coalesce("node", "lead").alias("lead"), F.coalesce("root", "lead").alias("root"))
    sets.join(small_side(leads), "lead").drop("lead").write.parquet(f"{folder}/groups")
    trees = _trees(spark.read.schema("set_id long, place long, n_shingles long, root long").parquet(f"{folder}/groups"))
    trees.write.parquet(f"{folder}/trees")
    trees = spark.read.schema(trees.schema).parquet(f"{folder}/trees")
    weight, n = trees.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    bundles = max(partitions, -(-weight // TREE_SHINGLES))
    work = source.join(small_side(trees, n), "place").select("doc", F.expr(f"pmod(unit, {bundles}L)").alias("bundle"), "unit", "side", "set_id", "text")
    copies = work.where("doc IS NULL").dropDuplicates(["unit", "side", "set_id"])  # equal texts without an id share a place
    links = work.where("doc IS NOT NULL").union(copies).drop("doc").groupBy("bundle").applyInArrow(_links, "a long, b long")
    roots = connected_components(links)

    grouped = rows.join(roots, rows["set_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc").alias("least"))
    return grouped.join(least, "root", "left").select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("least", "doc").alias("component_id"))
