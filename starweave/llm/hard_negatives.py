"""Hard negatives for contrastive training, by threshold joins with norm bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.warehouse import scratch_folder

#: Components count in steps of 1 / SCALE, so that inner products are exact.
SCALE = 256
#: Anchors that are searched for at once; rows and anchors that are compared at once in a task.
BLOCK, ROWS, ANCHORS = 16384, 2048, 256
#: Components that are added between two rounds of pruning.
STEP = 8
_FOUND = "win long, id long, score long"


@dataclass
class Windows:
    """What to look for: the first ``k`` rows of every window in order of score, then id.

    A window belongs to an anchor (a row of ``vectors``) and takes scores from ``low`` to ``high`` of
    rows with the anchor's label (``same``) or with other labels.  Windows of one anchor stand together.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """The norms of each vector's components from 0, 1, ... on; 0 after the last."""
    squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


def reach(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a row whose inner product is at least the query's ``least``, with it.

    The last components stay out of the index as long as their norms alone can't reach the threshold.
    The indexed ones give partial scores.  A pair goes on while its partial score and the norms of the
    rest could still reach the threshold, and gets the rest step by step.
    """
    a, b = _rest_norms(queries), _rest_norms(rows)
    dims = queries.shape[1]
    outside = (a * b.max(axis=0) < np.maximum(least, 0)[:, None]).all(axis=0)  # from which component on nothing is missed
    indexed = min(dims, -(-int(np.argmax(outside)) // STEP) * STEP) if outside.any() else dims
    score = queries[:, :indexed] @ rows[:, :indexed].T
    # Norms are rounded, so a pair may fall short of its bound by less than 1.
    q, r = np.nonzero(score + np.outer(a[:, indexed], b[:, indexed]) + 1 > least[:, None])
    score = score[q, r]
    for first in range(indexed, dims, STEP):
        last = min(dims, first + STEP)
        score = score + np.einsum("ij,ij->i", queries[q, first:last], rows[r, first:last])
        alive = score + a[q, last] * b[r, last] + 1 > least[q]
        q, r, score = q[alive], r[alive], score[alive]
    alive = score >= least[q]
    return q[alive], r[alive], score[alive]


def _first(found: list[np.ndarray], k: int) -> np.ndarray:
    """The first k (score, then id) of each window among rows of (window, id, score)."""
    rows = np.concatenate([np.zeros((0, 3), "i8"), *found])
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])) if len(rows) else np.zeros(0, "i8")
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    return rows[place < k]


def _search(rows: DataFrame, windows: Windows, least: np.ndarray) -> DataFrame:
    """The first k rows of each window among those that score ``least`` or more."""
    shared = rows.sparkSession.sparkContext.broadcast((windows, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, least = shared.value
        at = np.maximum(least, w.low)
        found: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                vectors = part.column("vector").flatten().to_numpy().reshape(len(ids), w.vectors.shape[1])
                for first in range(0, len(w.anchor), ANCHORS):
                    own = slice(first, first + ANCHORS)
                    anchors, start = np.unique(w.anchor[own], return_index=True)
                    q, r, score = reach(w.vectors[anchors], vectors, np.minimum.reduceat(at[own], start))
                    fits = ((labels[r] == w.labels[anchors[q]]) == w.same) & (ids[r] != w.ids[anchors[q]])
                    q, r, score = q[fits], r[fits], score[fits].astype("i8")
                    sizes = np.diff(np.append(start, len(w.anchor[own])))
                    for nth in range(sizes.max()):  # the anchor's first, second, ... window
                        has = nth < sizes[q]
                        window = first + start[q[has]] + nth
                        inside = (score[has] >= at[window]) & (score[has] <= w.high[window])
                        found.append(np.stack([window[inside], ids[r[has][inside]], score[has][inside]], axis=1))
                        waiting += int(inside.sum())
                    if waiting > 1 << 20:
                        found = [_first(found, w.k)]
                        waiting = 0
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.ascontiguousarray(_first(found, w.k).T)], names=["win", "id", "score"])

    best = Window.partitionBy("win").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= windows.k)


def _fill(rows: DataFrame, windows: Windows, least: np.ndarray, drop: np.ndarray, folder: str) -> np.ndarray:
    """Search from the thresholds ``least`` up and lower them for windows that don't fill, by ``drop`` and
    then twice as much each time, until every window has k rows or its threshold has reached ``low``.
    Returns (window, id, score, rank)."""
    open_, done, step = np.arange(len(windows.anchor)), [np.zeros((0, 4), "i8")], 0
    while len(open_):
        asked = replace(windows, anchor=windows.anchor[open_], low=windows.low[open_], high=windows.high[open_])
        _search(rows, asked, least[open_]).write.parquet(f"{folder}/{step}")
        got = rows.sparkSession.read.schema(f"{_FOUND}, rank int").parquet(f"{folder}/{step}").toArrow()
        got = np.stack([got.column(c).to_numpy() for c in ("win", "id", "score", "rank")], axis=1).astype("i8")
        full = (np.bincount(got[:, 0], minlength=len(open_)) >= windows.k) | (least[open_] <= windows.low[open_])
        got = got[full[got[:, 0]]]
        got[:, 0] = open_[got[:, 0]]
        done.append(got)
        open_ = open_[~full]
        least, drop, step = least - drop, 2 * drop, step + 1
    return np.concatenate(done)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the rows of other labels that are most like the anchor but less than
    the positive is.

    A score is the inner product of two vectors in whole steps of 1 / ``SCALE``; higher ones come first,
    ties by id.  An anchor's positives are the first ``positives`` other rows of its label.  Negatives
    score ``low_percent`` to ``high_percent`` percent of the positive; the first ``negatives`` count.

    ``anchors`` has the columns of ``rows``.  They are searched for in blocks of ``BLOCK``, which are all
    that the driver and a broadcast hold.  Rows without an id, label or vector, or with a component that
    is null or not finite, take no part; a shorter vector counts as ending in zeros.  A row with the
    anchor's id is the anchor itself.  Each repeated anchor row gives its own results.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark, folder = rows.sparkSession, scratch_folder(rows.sparkSession, "hard_negatives")
    dims = max(df.agg(F.coalesce(F.max(F.size(vector_col)), F.lit(0))).first()[0] for df in (rows, anchors))

    def prepared(df: DataFrame, name: str) -> DataFrame:
        steps = F.expr(f"concat(transform(`{vector_col}`, x -> double(floor({SCALE}D * x))), array_repeat(0D, greatest(0, {dims} - size(`{vector_col}`))))")
        usable = F.expr(f"forall(`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        kept = df.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), steps.alias("vector"))
        kept.write.parquet(f"{folder}/{name}")
        return spark.read.schema("id long, label long, vector array<double>").parquet(f"{folder}/{name}")

    table, asked = prepared(rows, "rows"), prepared(anchors, "anchors")
    blocks = -(-asked.count() // BLOCK)
    largest = table.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()[0] or 0.0
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        ids, labels = (own.column(c).to_numpy() for c in ("id", "label"))
        vectors = own.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), dims)
        own_score = (vectors**2).sum(axis=1)
        most = np.ceil(np.sqrt(own_score) * largest).astype("i8") + 1
        near = Windows(vectors, ids, labels, np.arange(len(ids)), -most, most, True, positives)
        half = own_score.astype("i8") // 2
        found = _fill(table, near, half, half // 2 + 1, f"{folder}/{block}/positives")
        found = found[np.lexsort((found[:, 3], found[:, 0]))]
        score = found[:, 2]
        low, high = -((-low_percent * score) // 100), (high_percent * score) // 100
        hard = Windows(vectors, ids, labels, found[:, 0], low, high, False, negatives)
        eighth = np.maximum(high - low, 0) // 8 + 1
        got = _fill(table, hard, high - eighth, 2 * eighth, f"{folder}/{block}/negatives")
        pair = found[got[:, 0]]
        made = [ids[pair[:, 0]], pair[:, 1], got[:, 3].astype("i4"), got[:, 1], pair[:, 2], got[:, 2]]
        table_made = pa.table(dict(zip([f.split()[0] for f in schema.split(", ")], made)))
        spark.createDataFrame(table_made, schema=schema).write.parquet(f"{folder}/result/{block}")
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/result") if blocks else empty
