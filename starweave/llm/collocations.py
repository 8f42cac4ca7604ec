"""Phrase collocations from streams of phrase counts in prefix and in suffix order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import slices
from starweave.sources.warehouse import scratch_folder

#: Bits of the filter of frequent phrases that every task gets (16 MB).
FILTER_BITS = 27
#: A-Z become a-z, a tab becomes a blank, and what ends a piece becomes a line feed.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "u8")


def _tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of many texts in a row, a line feed between pieces, and the hash of each."""
    joined = b"\n".join(texts).translate(_LETTERS).replace(b"\n", b" \n ")
    words = [w for w in joined.split(b" ") if w]
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words)).view("i8")


def _bit(words: list[np.ndarray]) -> np.ndarray:
    """A phrase's place in the filter; ``_bit_column`` is the same for columns."""
    return reduce(np.bitwise_xor, [w >> np.int64(11 * k) for k, w in enumerate(words)]) & np.int64((1 << FILTER_BITS) - 1)


def _bit_column(names: list[str]) -> Column:
    mixed = " ^ ".join(f"shiftright({name}, {11 * k})" for k, name in enumerate(names))
    return F.expr(f"({mixed}) & {(1 << FILTER_BITS) - 1}L")


def _filter(phrases: DataFrame, names: list[str]) -> np.ndarray:
    """A bit set of fixed size that holds all phrases of a table, and some others by chance."""
    bits = phrases.select(_bit_column(names).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
    found = bits.agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63L))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), "i8")
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out


def _count(docs: DataFrame, size: int, min_count: int, shorter: np.ndarray | None) -> DataFrame:
    """Phrases of ``size`` words in (lang, text) that occur ``min_count`` times: lang, the hashes w1, w2, ...,
    n, and for single words the word.  ``shorter`` is the filter of frequent phrases with one word
    less: a frequent phrase starts and ends with one.  Single words all count."""
    names = [f"w{k + 1}" for k in range(size)]
    shared = None if shorter is None else docs.sparkSession.sparkContext.broadcast(shorter)
    border = np.uint64(xxhash.xxh3_64_intdigest(b"\n")).astype("i8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                langs = part.column("lang").to_pylist()
                for lang in set(langs):
                    tokens, hashes = _tokens([t for t, own in zip(texts, langs) if own == lang])
                    if size > 1:
                        tokens = []  # only their hashes count from here on
                    count = max(0, len(hashes) - size + 1)
                    words = [hashes[k : k + count] for k in range(size)]
                    keep = np.logical_and.reduce([w != border for w in words])
                    if shared is not None:
                        for sub in (words[:-1], words[1:]):
                            bit = _bit(sub)
                            keep &= (shared.value[bit >> 6] >> (bit & 63)) & 1 > 0
                    at = np.flatnonzero(keep)
                    key = sum((w[at].view("u8") * _MIX[k % 3] ^ np.uint64(k) for k, w in enumerate(words)), np.uint64(0)) if size > 1 else words[0][at]
                    _, first, n = np.unique(key, return_index=True, return_counts=True)
                    at = at[first]
                    made = {"lang": pa.array([lang] * len(at), pa.string()), **{name: w[at] for name, w in zip(names, words)}, "n": n.astype("i8")}
                    if size == 1:
                        made["word"] = pa.array([tokens[i] for i in at.tolist()], pa.binary())
                    yield pa.RecordBatch.from_pydict(made)

    schema = ["lang string", *(f"{name} long" for name in names), "n long", *(["word binary"] if size == 1 else [])]
    keys = ["lang", *names, *(["word"] if size == 1 else [])]
    return docs.mapInArrow(run, ", ".join(schema)).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _stream(phrases: DataFrame, names: list[str], side: str) -> DataFrame:
    """Phrases in the order of ``names``, so that each follows those that it extends.

    Adds ``<side>``, the counts of its first 1, 2, ... words in that order, and ``<side>_longer``, the
    largest count of a phrase with one more word.
    """
    order = [F.col(c).asc_nulls_first() for c in names]
    levels = [Window.partitionBy("lang", *names[:k]) for k in range(1, len(names))]
    starts = [F.first("n").over(w.orderBy(*order[k:])) for k, w in enumerate(levels, 1)]
    longer = [F.max(F.when(F.col("size") == k + 1, F.col("n"))).over(w) for k, w in enumerate(levels, 1)]
    own = F.coalesce(*[F.when(F.col("size") == k, x) for k, x in enumerate(longer, 1)])
    return phrases.select("*", F.array(*starts).alias(side), own.alias(f"{side}_longer"))


def mine_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, absorb_percent: int = 50, limit: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The phrases of each language whose words belong together most, the first ``limit`` of them.

    Texts count with A-Z as a-z.  Punctuation and line ends cut them into pieces, blanks and tabs a
    piece into words.  A phrase has 2 to ``max_words`` words of one piece and occurs a >= ``min_count``
    times, overlaps included.  Cut into two parts that occur l and r times, it scores
    ``floor(1000000 * a * a / (l * r))``; the cut with the lowest score counts.  A phrase is left out if a
    longer one that holds it occurs at least ``absorb_percent`` percent as often.

    Phrases are counted word by word longer, each length only where both shorter parts are frequent.
    The counts are then one stream in prefix order, where the left parts and extensions to the right
    lie next to a phrase, and one in suffix order for right parts and extensions to the left; a merge
    join puts the two together.

    Returns lang (``und`` for null), rank, phrase, a, l, r, n (all words of the language) and score.  Ties
    go to the larger a, then to the smaller phrase.  Null and empty texts have no words; an empty table
    gives no rows.  Repeated rows count each.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "collocations")
    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = [f"w{k + 1}" for k in range(max_words)]
    tables, shorter = [], None
    for size in range(1, max_words + 1):
        counted = _count(source, size, 1 if size == 1 else min_count, shorter)
        counted.write.parquet(f"{folder}/{size}")
        tables.append(spark.read.schema(counted.schema).parquet(f"{folder}/{size}"))
        shorter = _filter(tables[-1].where(F.col("n") >= min_count), names[:size])

    frequent = [t.where(F.col("n") >= min_count).drop("word").withColumn("size", F.lit(k)) for k, t in enumerate(tables, 1)]
    phrases = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frequent)
    backwards = [f"v{k + 1}" for k in range(max_words)]
    turned = phrases.select("*", *[F.expr(f"get(array({', '.join(names)}), size - {k + 1})").alias(v) for k, v in enumerate(backwards)])
    left = _stream(phrases, names, "left").where("size > 1")
    right = _stream(turned, backwards, "right").where("size > 1").select(*[F.col(c).alias(f"{c}_") for c in ["lang", *names]], "right", "right_longer")
    same = " AND ".join([f"{c} = {c}_" for c in ["lang", *names[:2]]] + [f"{c} <=> {c}_" for c in names[2:]])
    both = left.join(right.hint("merge"), F.expr(same))

    scores = "transform(sequence(1, size - 1), k -> struct((1000000BD * a * a) div (left[k - 1] * right[size - k - 1]) AS score, k AS k))"
    exact = both.withColumns({"a": F.col("n").cast("decimal(15,0)"), "left": F.col("left").cast("array<decimal(15,0)>"), "right": F.col("right").cast("array<decimal(15,0)>")})
    scored = exact.withColumn("cut", F.array_min(F.expr(scores))).where(F.expr(f"coalesce(100 * greatest(left_longer, right_longer) < {absorb_percent} * n, true)"))
    scored = scored.select("lang", *names, "n", F.expr("cast(left[cut.k - 1] AS long) AS l"), F.expr("cast(right[size - cut.k - 1] AS long) AS r"), "cut.score")
    # rank() keeps all phrases that tie with the last one; their texts decide below.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    first = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= limit)
    for name in names:
        word = tables[0].where(F.col("n") >= min_count).select("lang", F.col("w1").alias(name), F.col("word").cast("string").alias(f"{name}_text"))
        first = first.join(word, ["lang", name], "left")
    total = tables[0].groupBy("lang").agg(F.sum("n").alias("total"))
    named = first.withColumn("phrase", F.concat_ws(" ", *[f"{name}_text" for name in names])).join(total, "lang")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
