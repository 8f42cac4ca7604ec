"""A transactional, append-only warehouse store on plain Parquet folders.

Parquet tables have no multi-table transactions, and a lazily evaluated frame that reads a
table while rows are appended to it can see either version.  The store avoids both problems:

* Every write goes to a **new folder**: ``core/<table>/load=<seq>-<token>/`` for core rows and
  ``staging/<table>/v=<seq>-<token>/`` for staging versions.  Nothing is overwritten.
* A write becomes visible only when a **log record** naming its folders is committed under
  ``_log/``.  Records are tiny JSON datasets written by Spark, so a record appears whole or not
  at all on any Hadoop-compatible file system, and no file-system API is called directly.
* Readers resolve a table from the committed records only, so a load that stopped half way
  is invisible, and a restarted load writes fresh folders under a new token.
* A load record also stores how many rows each table gained, so surrogate keys continue from
  the logged totals without scanning the tables.
* A change to stored rows is a commit too.  It names the partitions that its folder replaces, and
  all other partitions keep their files.
* Tables can have names in Spark's catalog.  These are views over the committed folders, renewed
  by every commit, so plain SQL sees the last completed load.

The store assumes a single writer at a time.  Old staging versions and folders of abandoned
attempts are left in place (the store never deletes files); a retention job can remove folders
that no committed record names.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("folders", T.MapType(T.StringType(), T.StringType())),
        T.StructField("added", T.MapType(T.StringType(), T.LongType())),
        T.StructField("created", T.StringType()),
        T.StructField("removed", T.MapType(T.StringType(), T.LongType())),
        T.StructField("replaced", T.MapType(T.StringType(), T.ArrayType(T.IntegerType()))),
    ]
)


@dataclass
class Pending:
    """What a load wrote that is not yet committed: a folder and its rows for each table.

    A change of stored rows also says how many it ``removed`` and which partitions of earlier
    folders its own folder has ``replaced`` (an empty list: the whole table).
    """

    folders: dict[str, str] = field(default_factory=dict)
    added: dict[str, int] = field(default_factory=dict)
    removed: dict[str, int] = field(default_factory=dict)
    replaced: dict[str, list[int]] = field(default_factory=dict)


class Warehouse:
    """Staging and core tables under one root folder, with a commit log.

    ``schemas`` maps every table name (staging and core) to its declared schema;
    ``partitions`` maps a table to the column it is partitioned by on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType],
        partitions: dict[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.partitions = partitions or {}
        self._records: list[dict] | None = None
        self._frames: dict[tuple, DataFrame] = {}
        self._database: str | None = None
        self._lock = threading.Lock()

    # ------------------------------------------------------------------ log
    def records(self) -> list[dict]:
        """Committed log records in commit order (small metadata, one row per commit)."""
        if self._records is None:
            try:
                rows = (
                    self.spark.read.schema(LOG_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_log")
                    .collect()
                )
                self._records = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # an unreadable log is no empty core
                    raise
                self._records = []
        return self._records

    def active(self) -> list[dict]:
        """Records after the last reset: the ones that define the current tables."""
        recs = self.records()
        last = max((i for i, r in enumerate(recs) if r["kind"] == "reset"), default=-1)
        return recs[last + 1 :]

    def reset(self) -> None:
        """Empty every staging and core table, keeping their schemas (one commit).  Running it
        twice leaves the same empty tables; no file is deleted."""
        self.commit("reset", Pending())

    def _next_seq(self) -> int:
        recs = self.records()
        return (recs[-1]["seq"] + 1) if recs else 1

    def commit(self, kind: str, pending: Pending, batch_no: int | None = None) -> dict:
        """Publish the pending folders of one step atomically."""
        seq = self._next_seq()
        record = {
            "seq": seq,
            "kind": kind,
            "batch_no": batch_no,
            "folders": dict(pending.folders),
            "added": {k: int(v) for k, v in pending.added.items()},
            "created": _dt.datetime.now(_dt.timezone.utc).isoformat(),
            "removed": dict(pending.removed),
            "replaced": dict(pending.replaced),
        }
        path = f"{self.root}/_log/{seq:010d}-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)
        # Single writer: the committed record is appended to the cached log instead of
        # listing the log folder again.
        self._records = self.records() + [{k: record[k] for k in LOG_SCHEMA.fieldNames()}]
        if self._database:
            self.name_tables(self._database, self.schemas if kind == "reset" else [*pending.folders, *pending.replaced])
        return record

    def clone(self, root: str) -> Warehouse:
        """A store of its own under ``root`` that starts from this one's committed files, uncopied.
        Later commits of either are not seen by the other."""
        log = self.spark.createDataFrame(self.active(), LOG_SCHEMA)
        log.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_log/{0:010d}-{uuid.uuid4().hex[:12]}")
        return Warehouse(self.spark, root, self.schemas, self.partitions)

    # ---------------------------------------------------------------- names
    def name_tables(self, database: str = "default", tables: Iterable[str] | None = None) -> None:
        """Name the staging and core tables in a database of Spark's catalog.  From then on every
        commit of this store renews the names of the tables it changed."""
        self._database = database
        for table in dict.fromkeys(self.schemas if tables is None else tables):
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS {self._select(table)}")

    def _select(self, table: str) -> str:
        """SQL for the rows of a table, over its committed folders."""
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schemas[table])
        parts = []
        for root, gone, folders in self._segments(table):
            where = f" WHERE `{self.partitions[table]}` NOT IN ({', '.join(map(str, gone))})" if gone else ""
            # Folders with partitions of their own can't be read as one.
            for names in folders if table in self.partitions else [f"{{{','.join(folders)}}}"]:
                parts.append(f"SELECT {columns} FROM parquet.`{root}/{names}`{where}")
        none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schemas[table])
        return " UNION ALL ".join(parts) or f"SELECT {none} WHERE false"

    # --------------------------------------------------------------- writes
    def write(self, area: str, table: str, df: DataFrame, pending: Pending, partition: str | None = None) -> int:
        """Write ``df`` into a new folder of ``table`` and note it in ``pending``.

        Returns the number of rows written (observed during the write, no extra pass).  A write
        of zero rows is not recorded, so readers never list empty folders.  Writes of different
        tables may run from several threads at once (independent Spark jobs).
        """
        seq = self._next_seq()
        prefix = "v" if area == "staging" else "load"
        folder = f"{self.root}/{area}/{table}/{prefix}={seq:06d}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        partition = partition or self.partitions.get(table)
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(folder)
        rows = int(obs.get["rows"])
        with self._lock:
            if rows:
                pending.folders[table] = folder
            pending.added[table] = pending.added.get(table, 0) + rows
        return rows

    def write_work(self, name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Materialise an intermediate result in the working area and read it back.

        Used to cut lineage (a stable, re-readable input for the following steps).  With
        ``partition`` the folder is partitioned by that column, so readers can take one value.
        """
        folder = f"{self.root}/work/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    # ---------------------------------------------------------------- reads
    def _schema(self, table: str, extra: Sequence[T.StructField] = ()) -> T.StructType:
        return T.StructType(list(self.schemas[table].fields) + list(extra))

    def _read_folders(
        self, table: str, folders: Sequence[str], with_partitions: bool = False, hidden: Sequence[T.StructField] = (), with_load: bool = False
    ) -> DataFrame:
        """Rows of ``table`` stored in ``folders``.  ``with_partitions`` keeps the on-disk
        partition column; ``hidden`` names stored columns beyond the declared ones to read too;
        ``with_load`` keeps ``load``, the token of the load folder.

        Folders are immutable once written, so the frame for a folder list is built (and its
        files listed) once per store object."""
        memo = (table, tuple(folders), with_partitions, tuple(f.name for f in hidden), with_load)
        if memo not in self._frames:
            self._frames[memo] = self._build_frame(table, folders, with_partitions, hidden, with_load)
        return self._frames[memo]

    def _build_frame(self, table: str, folders: Sequence[str], with_partitions: bool, hidden: Sequence[T.StructField], with_load: bool) -> DataFrame:
        schema = self._schema(table, hidden)
        if not folders:
            empty = self.spark.createDataFrame([], schema)
            if with_partitions and table in self.partitions:
                empty = empty.withColumn(self.partitions[table], F.lit(None).cast("int"))
            return empty.withColumn("load", F.lit(None).cast("string")) if with_load else empty
        area_root = folders[0].rsplit("/", 1)[0]
        fields = [T.StructField("load" if "/core/" in folders[0] else "v", T.StringType())]
        if table in self.partitions:
            fields.append(T.StructField(self.partitions[table], T.IntegerType()))
        df = self.spark.read.schema(self._schema(table, [*hidden, *fields])).option("basePath", area_root).parquet(*folders)
        keep = list(schema.fieldNames())
        if with_partitions and table in self.partitions:
            keep.append(self.partitions[table])
        return df.select(*keep, *([fields[0].name] if with_load else []))

    def _segments(self, table: str) -> list[tuple[str, tuple[int, ...], list[str]]]:
        """Where the committed rows of a table lie, in commit order: a root, the partitions of its
        folders that later commits replaced, and the folders' names.  Staging keeps its last folder."""
        found: list[tuple[str, frozenset[int]]] = []
        for r in self.active():
            folder = (r["folders"] or {}).get(table)
            parts = (r["replaced"] or {}).get(table)
            if parts == [] or (r["kind"] == "staging" or folder == "") and table in (r["folders"] or {}):
                found = []
            elif parts:
                found = [(f, gone | set(parts)) for f, gone in found]
            if folder:
                found.append((folder, frozenset()))
        groups: dict[tuple, list[str]] = {}
        for folder, gone in found:
            root, name = folder.rsplit("/", 1)
            groups.setdefault((root, tuple(sorted(gone))), []).append(name)
        return [(root, gone, names) for (root, gone), names in groups.items()]

    def table(
        self, table: str, pending: Pending | None = None, with_partitions: bool = False, hidden: Sequence[T.StructField] = ()
    ) -> DataFrame:
        """A core table as of the last commit, plus ``pending`` folders if given.  ``hidden`` names
        stored columns beyond the declared ones to read too."""
        segments = self._segments(table)
        if pending and pending.folders.get(table):
            root, name = pending.folders[table].rsplit("/", 1)
            if segments and segments[-1][:2] == (root, ()):
                segments[-1][2].append(name)
            else:
                segments.append((root, (), [name]))
        frames = []
        for root, gone, names in segments:
            df = self._read_folders(table, [f"{root}/{n}" for n in names], with_partitions or bool(gone), hidden)
            if gone:
                df = df.where(~F.col(self.partitions[table]).isin(*gone))
                df = df if with_partitions else df.drop(self.partitions[table])
            frames.append(df)
        return reduce(DataFrame.unionByName, frames) if frames else self._read_folders(table, [], with_partitions, hidden)

    def rows(self, table: str, pending: Pending | None = None) -> int:
        """Committed row count of a core table (from the log), plus pending rows if given."""
        return self.last_key(table, pending) - sum(int((r["removed"] or {}).get(table, 0)) for r in self.active())

    def last_key(self, table: str, pending: Pending | None = None) -> int:
        """The largest surrogate key given so far: rows ever added, as keys are dense and never reused."""
        n = sum(int((r["added"] or {}).get(table, 0)) for r in self.active() if r["kind"] != "staging")
        return n + (int(pending.added.get(table, 0)) if pending else 0)

    def loads(self) -> list[dict]:
        """Committed load records."""
        return [r for r in self.active() if r["kind"] == "load"]

    def completed_batches(self) -> set[int]:
        """Batches that were loaded and not withdrawn since."""
        done: set[int] = set()
        for r in self.active():
            if r["kind"] == "load" and r["batch_no"] is not None:
                done.add(r["batch_no"])
            elif r["kind"] == "withdrawal":
                done.discard(r["batch_no"])
        return done

    def keys_added(self, batch_no: int) -> dict[str, list[tuple[int, int]]]:
        """The first and last surrogate key that each load of a batch gave, for each table."""
        last: dict[str, int] = {}
        ranges: dict[str, list[tuple[int, int]]] = {}
        for r in self.active():
            for table, n in (r["added"] or {}).items() if r["kind"] != "staging" else ():
                if n and r["kind"] == "load" and r["batch_no"] == batch_no:
                    ranges.setdefault(table, []).append((last.get(table, 0) + 1, last.get(table, 0) + n))
                last[table] = last.get(table, 0) + n
        return ranges

    # -------------------------------------------------------------- staging
    def stage(self, table: str, df: DataFrame) -> int:
        """Replace the rows of a staging table with ``df`` (a new version, then a commit).

        A landed file that Spark cannot split (one row group) would make every later step a
        single task; such input is spread over the cluster's default parallelism here, once.
        """
        pending = Pending()
        df = df.select(*self.schemas[table].fieldNames())
        target = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
        rows = self.write("staging", table, df, pending)
        pending.folders.setdefault(table, "")
        self.commit("staging", pending)
        return rows

    def truncate(self, tables: Sequence[str]) -> None:
        """Empty staging tables, keeping their schemas (one commit for all of them)."""
        self.commit("staging", Pending(folders={t: "" for t in tables}, added={t: 0 for t in tables}))

    def staged(self, table: str, identity: bool = True) -> DataFrame:
        """The current rows of a staging table.

        With ``identity`` the rows carry ``_src_file`` and ``_src_row``, a stable identity
        (hash of the file path and row index within the file) that tells identical copies
        apart.
        """
        current = ""
        for r in self.active():
            if table in (r["folders"] or {}):
                current = r["folders"][table]
        schema = self.schemas[table]
        if not current:
            df = self.spark.createDataFrame([], schema)
            if identity:
                df = df.withColumn("_src_file", F.lit(None).cast("long")).withColumn("_src_row", F.lit(None).cast("long"))
            return df
        df = self.spark.read.schema(schema).parquet(current)
        if identity:
            df = with_identity(df)
        return df


def with_identity(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` / ``_src_row``: a stable identity of each row of a file scan."""
    return df.select(
        *df.columns,
        F.xxhash64(F.col("_metadata.file_path")).alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (falling back to the context's
    checkpoint directory).  Jobs that need scratch tables write below it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starweave/{name}-{uuid.uuid4().hex[:12]}"
