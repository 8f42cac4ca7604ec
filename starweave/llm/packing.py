"""Packing documents into training sequences of even attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import slices
from starweave.llm.encoding import ID_TYPE, encoder

#: Tokens that a task gathers before it packs them; bounds its memory.
POOL_TOKENS = 1 << 20


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Pack pieces into the fewest sequences; returns (piece, start in piece, length, sequence).

    A piece of n tokens costs ``linear * n + quadratic * n * n``.  Pieces go in descending order to
    the cheapest sequence with room for them.  A piece that fits nowhere is cut and fills the
    sequence with the most room first.  As many sequences open as the tokens need, so less than one
    sequence of padding is left in all.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.flatnonzero(room >= left)
            at = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            n = min(left, int(room[at]))
            placed.append((piece, start, n, at))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start, left = start + n, left - n
    return placed


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, start (its place among the document's tokens), doc_tokens,
    sequence_id, offset (its place in the sequence) and ids (little-endian unsigned 32-bit).  Every
    document is closed by ``end_id``; a null or empty text is just that.  Full-length pieces of long
    documents are sequences of their own, and the rests are balanced by ``balance``.  Each task packs
    the documents it reads, without a shuffle, and leaves less than ``capacity`` tokens of padding
    per ``POOL_TOKENS``.  Repeated rows and ids are packed each; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype=ID_TYPE).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
        rests: list[tuple[int | None, int, int, bytes]] = []

        def rows(made: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in made], t) for k, t in enumerate(types)], names=names)

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            if rests:
                placed = balance(np.array([len(r[3]) // 4 for r in rests]), capacity, linear, quadratic)
                filled: dict[int, int] = {}
                made = []
                for piece, start, n, at in placed:
                    doc, first, total, ids = rests[piece]
                    made.append((doc, first + start, total, sequence + at, filled.get(at, 0), ids[4 * start : 4 * (start + n)]))
                    filled[at] = filled.get(at, 0) + n
                sequence += len(filled)
                rests.clear()
                yield rows(made)

        waiting = 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                full = []
                for doc, ids in zip(part.column("id").to_pylist(), encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total - capacity + 1, capacity):
                        full.append((doc, start, total, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                        sequence += 1
                    if rest := total % capacity:
                        rests.append((doc, total - rest, total, ids[4 * (total - rest) :]))
                        waiting += rest
                    if waiting >= POOL_TOKENS:
                        yield from flush()
                        waiting = 0
                if full:
                    yield rows(full)
        yield from flush()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
