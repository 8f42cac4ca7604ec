"""Stream sources and an idempotent, per-epoch sink.

Every micro-batch is written to a fresh folder and then committed with a log record naming
its epoch (see :class:`starweave.sources.warehouse.Warehouse`).  When Spark replays an epoch
after a failure, the replay writes and commits again; readers keep only the last commit per
epoch, and an epoch always covers the same input offsets, so results are exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.sources.staging import BATCHED_SCHEMA
from starweave.sources.warehouse import Pending, Warehouse


def complaint_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed complaint files (staging columns plus ``batch_no``) as a stream.

    ``path`` may be a glob (files or folders of files); ``max_files`` caps the files per
    micro-batch."""
    reader = spark.readStream.schema(BATCHED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def store_once(df: DataFrame, root: str) -> DataFrame:
    """``df`` as stored under ``root``; written only if no earlier run has committed it there, so a
    stream and its restarts read one fixed table instead of computing ``df`` in every micro-batch."""
    sink = EpochSink(df.sparkSession, root, df.schema)
    if not sink.epochs():
        sink.write(df, 0)
    return sink.read()


class EpochSink:
    """Micro-batch outputs of one stream, committed per epoch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.store = Warehouse(spark, root, {"out": schema})

    def write(self, df: DataFrame, epoch_id: int, extra: dict[str, int] | None = None) -> int:
        pending = Pending()
        rows = self.store.write("core", "out", df.select(*self.schema.fieldNames()), pending)
        pending.added.update(extra or {})
        self.store.commit("epoch", pending, batch_no=int(epoch_id))
        return rows

    def epochs(self) -> list[dict]:
        """The last committed record of every epoch, in epoch order."""
        last: dict[int, dict] = {}
        for r in self.store.records():
            last[r["batch_no"]] = r
        return [last[e] for e in sorted(last)]

    def read(self, with_epoch: bool = False, after: int = -1) -> DataFrame:
        """The committed outputs of epochs later than ``after``; with ``with_epoch`` each row carries
        its ``epoch``."""
        recs = [r for r in self.epochs() if r["batch_no"] > after and (r["folders"] or {}).get("out")]
        df = self.store._read_folders("out", [r["folders"]["out"] for r in recs], with_load=with_epoch)
        if not with_epoch:
            return df
        mapping = self.spark.createDataFrame(
            [(r["folders"]["out"].rsplit("=", 1)[1], r["batch_no"]) for r in recs], "load string, epoch long"
        )
        return df.join(F.broadcast(mapping), "load").drop("load")  # one row per epoch

    def latest(self, keys: list[str]) -> DataFrame:
        """For update-mode outputs: the row of each key from its latest epoch."""
        df = self.read(with_epoch=True)
        values = [c for c in self.schema.fieldNames() if c not in keys]
        best = F.max_by(F.struct(*values), "epoch").alias("r")
        return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])
