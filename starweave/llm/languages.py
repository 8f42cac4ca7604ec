"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import map_texts, slices

#: Bytes of the longest context.
ORDER = 4
#: A model learns from so many texts and bytes of text for each language at most, whatever the table's
#: size; strings of more than two bytes must occur twice in them.
SAMPLE_TEXTS, SAMPLE_BYTES = 2000, 8 << 20
#: A text starts after line breaks, so that its first bytes have contexts too.
_START = b"\n" * ORDER
#: Language of a text without letters.
UNKNOWN = "und"


def _strings(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The string of ``ORDER`` + 1 bytes that ends at each byte of the texts, as a number, and where each
    text starts among them."""
    joined = np.frombuffer(b"".join([_START + t for t in texts]), "u1")
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + ORDER)
    own = np.ones(len(joined), bool)
    for k in range(ORDER):
        own[ends - sizes - ORDER + k] = False
    value = joined[ORDER:].astype("i8")
    for k in range(1, ORDER + 1):
        value |= joined[ORDER - k : len(joined) - k].astype("i8") << (8 * k)
    return value[own[ORDER:]], np.cumsum(sizes) - sizes


@dataclass
class Level:
    """Strings of one length, the bits that each language needs for their last byte after the others,
    and the bits to give up each context of that length less one.  The last entry stands for the rest."""

    strings: pd.Index
    bits: np.ndarray
    contexts: pd.Index
    escape: np.ndarray


class ContextTrees:
    """Frozen context trees of several languages.

    A byte seen c times after a context with t bytes, d of them different, has the probability
    c / (t + d).  An unseen one costs an escape, d / (t + d), and is looked for after the context
    without its first byte; in the end all 256 bytes are equally likely.
    """

    def __init__(self, languages: list[str], counts: pd.DataFrame) -> None:
        """``counts``: lang, size, string and n of the strings of 1 to ``ORDER`` + 1 bytes."""
        self.languages = languages
        self.levels: list[Level] = []
        number = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy("i8")
        for size in range(1, ORDER + 2):
            here = (counts["size"] == size).to_numpy()
            strings, at = np.unique(counts["string"].to_numpy()[here], return_inverse=True)
            seen = np.zeros((len(languages), len(strings)))
            seen[number[here], at] = counts["n"].to_numpy()[here]
            contexts, parent = np.unique(strings >> 8, return_inverse=True)
            total, different = (np.stack([np.bincount(parent, row, len(contexts)) for row in x]) if len(languages) else np.zeros((0, len(contexts))) for x in (seen, seen > 0))
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + different) / different), 0)
                direct = np.log2((total + different)[:, parent] / seen)
            shorter = np.full(seen.shape, 8.0)
            if size > 1:
                last = self.levels[-1]
                shorter = last.bits[:, last.strings.get_indexer(strings & ((1 << 8 * (size - 1)) - 1))]
            bits = np.where(seen > 0, direct, escape[:, parent] + shorter)
            rest = np.zeros((len(languages), 1))
            self.levels.append(Level(pd.Index(strings), np.hstack([bits, rest]), pd.Index(contexts), np.hstack([escape, rest])))

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """The bits that each language (row) needs for each text (column)."""
        value, starts = _strings(texts)
        owner = None
        out = np.zeros((len(self.languages), len(texts)))
        for size in range(ORDER + 1, 0, -1):
            level = self.levels[size - 1]
            at = level.strings.get_indexer(value)
            if owner is None:
                full = np.flatnonzero(np.diff(np.append(starts, len(value))))
                for row, bits in zip(out, level.bits):
                    row[full] = np.add.reduceat(bits[at], starts[full]) if len(full) else 0
            left = np.flatnonzero(at < 0)
            if owner is None:
                owner = np.searchsorted(starts, left, "right") - 1
            else:
                for row, bits in zip(out, level.bits):
                    row += np.bincount(owner, bits[at], len(texts))
                owner = owner[left]
            value = value[left]
            given_up = level.contexts.get_indexer(value >> 8)
            for row, escape in zip(out, level.escape):
                row += np.bincount(owner, escape[given_up], len(texts))
            value = value & ((1 << 8 * (size - 1)) - 1)
        return out + 8 * np.bincount(owner, minlength=len(texts))


def fit(docs: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> ContextTrees:
    """Learn the context trees of all languages in ``label_col`` from a bounded sample.

    The sample takes each language's texts in the order of a hash of their ids, up to
    ``SAMPLE_TEXTS`` and ``SAMPLE_BYTES``; texts are taken whole.  Rows without a label or text take
    no part, and without any the trees know no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    first = rows.select("id", "lang", F.octet_length("text").cast("long").alias("size")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_TEXTS)
    within = first.withColumn("bytes", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("bytes") <= SAMPLE_BYTES)
    sample = rows.join(F.broadcast(within.select("id", "lang").distinct()), ["id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                names = part.column("lang").to_pylist()
                for lang in set(names):
                    value, _ = _strings([t for t, name in zip(texts, names) if name == lang])
                    for size in range(1, ORDER + 2):
                        strings, n = np.unique(value & ((1 << 8 * size) - 1), return_counts=True)
                        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "size": np.full(len(n), size, "i4"), "string": strings, "n": n.astype("i8")})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, size int, string long, n long")
    counts = counts.groupBy("lang", "size", "string").agg(F.sum("n").alias("n")).where("n > 1 OR size <= 2").toPandas()
    return ContextTrees(sorted(counts["lang"].unique()), counts)


def predict(docs: DataFrame, trees: ContextTrees, out: str = "language", keep: Sequence[str] | None = None, text_col: str = "text") -> DataFrame:
    """Add the struct ``out`` with ``lang``, the language that needs the fewest bits for the text, and
    ``score``, its probability if all languages are equally likely beforehand.

    A text that is null or has no letter gets ``UNKNOWN`` and 0, and so does every text if the trees know
    no language.  ``keep`` names the columns to return besides ``out`` (default: all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(texts: list[bytes | None]) -> list[list]:
        known = [i for i, t in enumerate(texts) if t is not None] if shared.value.languages else []
        lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            bits = shared.value.code_lengths([texts[i] for i in known])
            best = bits.argmin(axis=0)
            share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            for i, at, p in zip(known, best.tolist(), share.tolist()):
                lang[i], score[i] = shared.value.languages[at], p
        return [lang, score]

    keep = [c for c in (docs.columns if keep is None else keep) if c != out]
    lettered = docs.select(*[F.col(f"`{c}`") for c in keep], F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("_lettered"))
    return map_texts(lettered, "_lettered", out, "lang string, score double", judge, keep)
