"""Streaming jobs over the landed delta batches.

Each job reads ``complaints_delta.parquet`` of a data folder as a file stream, runs until all
available input is processed (``availableNow``), and returns the final result read back from
its sink.  Running state (aggregates, seen ids), outputs and the streaming checkpoint live in the
folder ``root``.  Called again with the same ``root``, a job goes on where it stopped and reads only
new input; without one it starts afresh below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import match_key
from starweave.operators.quality import valid_rows
from starweave.plans import complaints as cp
from starweave.schemas import FACT_SCHEMA, STAGING_COLUMNS
from starweave.sources import staging as stg
from starweave.sources.staging import BATCHED_SCHEMA
from starweave.sources.warehouse import scratch_folder
from starweave.streaming.sink import EpochSink, complaint_stream, store_once

# A stream reads a folder or a glob; this one matches the table alone, be it a file or a folder.
DELTA_GLOB = "complaints_delta.parque[t]"


def _delta_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The delta table of ``data_dir`` (one file, or a folder of files) as a stream."""
    return complaint_stream(spark, f"{data_dir.rstrip('/')}/{DELTA_GLOB}", max_files=max_files)


def run_available(stream: DataFrame, sink_fn, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ daily counts
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("_k_product", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("complaints", T.LongType()),
    ]
)


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Running complaint counts per received day and product group (valid rows only); late rows
    update their own day, as no watermark drops state."""
    valid = valid_rows(stream)
    return valid.groupBy(F.col("received").alias("day"), match_key("product").alias("_k_product")).agg(
        F.min("product").alias("product"), F.count(F.lit(1)).alias("complaints")
    )


def stream_daily_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    root = root or scratch_folder(spark, "stream_daily_counts")
    sink = EpochSink(spark, f"{root}/out", DAILY_SCHEMA)
    run_available(daily_counts_stream(_delta_stream(spark, data_dir, max_files)), lambda df, e: sink.write(df, e), f"{root}/checkpoint")
    latest = sink.latest(["day", "_k_product"])
    # Show each product group by its smallest spelling over the whole stream.
    names = latest.groupBy("_k_product").agg(F.min("product").alias("_name"))
    return latest.join(names, "_k_product", "left").select("day", F.col("_name").alias("product"), "complaints")


# ------------------------------------------------------------------ dedupe
DEDUPE_SCHEMA = T.StructType(
    [T.StructField("complaint_id", T.LongType()), T.StructField("first_batch", T.IntegerType()), T.StructField("copies", T.LongType())]
)


def stream_dedupe_complaints(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """Each streamed complaint id once, unless the initial batch already loaded it.

    The history is a static anti-join side (ids of valid initial rows, stored once); seen ids are the keys of
    the streaming aggregation state, kept in the checkpoint."""
    root = root or scratch_folder(spark, "stream_dedupe")
    initial = valid_rows(stg.read_complaints(spark, f"{data_dir.rstrip('/')}/complaints_initial.parquet"))
    history = store_once(initial.select("complaint_id").distinct(), f"{root}/history")
    valid = valid_rows(_delta_stream(spark, data_dir, max_files))
    fresh = valid.join(history, "complaint_id", "left_anti")
    agg = fresh.groupBy("complaint_id").agg(F.min("batch_no").cast("int").alias("first_batch"), F.count(F.lit(1)).alias("copies"))
    sink = EpochSink(spark, f"{root}/out", DEDUPE_SCHEMA)
    run_available(agg, lambda df, e: sink.write(df, e), f"{root}/checkpoint")
    return sink.latest(["complaint_id"])


# ------------------------------------------------------------------ new members
NEW_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("_k_p", T.StringType()),
        T.StructField("_k_sp", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("sub_product", T.StringType()),
        T.StructField("first_batch", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def stream_new_members(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """Product pairs the stream shows that the initial batch never had (NULL sub-products
    match each other here), with their first batch and row count."""
    root = root or scratch_folder(spark, "stream_new_members")
    initial = valid_rows(stg.read_complaints(spark, f"{data_dir.rstrip('/')}/complaints_initial.parquet"))
    history = store_once(initial.select(match_key("product").alias("_h_p"), match_key("sub_product").alias("_h_sp")).distinct(), f"{root}/history")
    valid = valid_rows(_delta_stream(spark, data_dir, max_files)).select(
        "batch_no", "product", "sub_product", match_key("product").alias("_k_p"), match_key("sub_product").alias("_k_sp")
    )
    cond = (valid["_k_p"] == history["_h_p"]) & valid["_k_sp"].eqNullSafe(history["_h_sp"])
    fresh = valid.join(history, cond, "left_anti")
    agg = fresh.groupBy("_k_p", "_k_sp").agg(
        F.min("product").alias("product"),
        F.min("sub_product").alias("sub_product"),
        F.min("batch_no").cast("int").alias("first_batch"),
        F.count(F.lit(1)).alias("rows"),
    )
    sink = EpochSink(spark, f"{root}/out", NEW_MEMBER_SCHEMA)
    run_available(agg, lambda df, e: sink.write(df, e), f"{root}/checkpoint")
    return sink.latest(["_k_p", "_k_sp"]).select("product", "sub_product", "first_batch", "rows")


# ------------------------------------------------------------------ delta load
LANDING_SCHEMA = BATCHED_SCHEMA


class StreamingDeltaLoad:
    """Applies delta batches to a warehouse as their rows stream in.

    Every micro-batch is first landed (committed per epoch).  A batch is complete once a later
    batch number has been seen; complete batches are then applied, in order, exactly as the batch
    delta load applies them.  When the stream has no more input, :meth:`finish` applies the remaining
    batches.  Rows that arrive after their batch was applied are appended by a further load of that
    batch, so none is lost.

    Progress is the streaming checkpoint plus the warehouse's own commit log: each load's record
    holds the last landed epoch it covers, so a restart applies no row twice.
    """

    def __init__(self, wh, landing_root: str, options: cp.LoadOptions = cp.LoadOptions()) -> None:
        self.wh = wh
        self.options = options
        self.landing = EpochSink(wh.spark, landing_root, LANDING_SCHEMA)

    def _landed(self) -> dict[int, int]:
        """The last landed epoch with rows of each batch."""
        return {int(k[4:]): r["batch_no"] for r in self.landing.epochs() for k in (r["added"] or {}) if k.startswith("has_")}

    def _covered(self) -> dict[int, int]:
        """The last landed epoch that each batch's loads cover."""
        return {r["batch_no"]: int((r["added"] or {}).get("landed_epoch", -1)) for r in self.wh.loads()}

    def _apply_upto(self, last: int) -> None:
        """Apply the landed rows of every batch up to ``last`` that no load covers yet."""
        landed, covered = self._landed(), self._covered()
        for b in sorted(b for b in landed if b <= last and landed[b] > covered.get(b, -1)):
            rows = self.landing.read(after=covered.get(b, -1)).where(F.col("batch_no") == b).select(*STAGING_COLUMNS)
            cp.apply_delta_batch(self.wh, rows, b, self.options, late=b in covered, notes={"landed_epoch": landed[b]})
            self.wh = cp.open_warehouse(self.wh.spark, self.wh.root)

    def on_batch(self, df: DataFrame, epoch_id: int) -> None:
        batches = [r[0] for r in df.select("batch_no").distinct().collect()]
        self.landing.write(df, epoch_id, {f"has_{b}": 1 for b in batches})
        self._apply_upto(max(self._landed(), default=0) - 1)

    def finish(self) -> None:
        self._apply_upto(max(self._landed(), default=0))


def stream_delta_load(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """Initial load, then the delta batches applied from a stream; returns the whole fact."""
    base = data_dir.rstrip("/")
    root = root or scratch_folder(spark, "stream_delta_load")
    wh = cp.open_warehouse(spark, f"{root}/warehouse")
    if not wh.loads():
        cp.initial_load(wh, stg.read_complaints(spark, f"{base}/complaints_initial.parquet"), stg.read_zip_list(spark, f"{base}/zip_directory.parquet"))
    loader = StreamingDeltaLoad(cp.open_warehouse(spark, wh.root), f"{root}/landing")
    run_available(_delta_stream(spark, data_dir, max_files), loader.on_batch, f"{root}/checkpoint", mode="append")
    loader.finish()
    return cp.open_warehouse(spark, wh.root).table("fact_complaint").select(*FACT_SCHEMA.fieldNames())


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _sql_key(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def _sql_delta_and_history() -> str:
    from starweave.operators.quality import sql_valid

    return f"WITH d AS ({sql_valid('complaints_delta')}), h AS ({sql_valid('complaints_initial')}) "


STREAM_DAILY_COUNTS_SQL = (
    _sql_delta_and_history()
    + f"SELECT a.day, s.product, a.n FROM (SELECT received AS day, {_sql_key('product')} AS _k, count(*) AS n FROM d GROUP BY 1, 2) a "
    f"LEFT JOIN (SELECT {_sql_key('product')} AS _k, min(product) AS product FROM d GROUP BY 1) s ON a._k = s._k"
)
STREAM_DEDUPE_COMPLAINTS_SQL = (
    _sql_delta_and_history()
    + "SELECT complaint_id, CAST(min(batch_no) AS INT), count(*) FROM d WHERE complaint_id NOT IN (SELECT complaint_id FROM h) GROUP BY 1"
)
STREAM_NEW_MEMBERS_SQL = (
    _sql_delta_and_history()
    + f"SELECT min(product), min(sub_product), CAST(min(batch_no) AS INT), count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM h WHERE "
    f"{_sql_key('h.product')} = {_sql_key('d.product')} AND {_sql_key('h.sub_product')} IS NOT DISTINCT FROM {_sql_key('d.sub_product')}) "
    f"GROUP BY {_sql_key('product')}, {_sql_key('sub_product')}"
)
