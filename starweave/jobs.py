"""Runnable jobs over a folder of landed tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  ``data_dir`` holds
``complaints_initial.parquet`` (the first batch), ``complaints_delta.parquet`` (later batches,
with ``batch_no``) and ``zip_directory.parquet`` (the ZIP list).

Jobs that need the loaded star build it once per input folder and Spark application in a
scratch warehouse below ``spark.checkpoint.dir`` (initial load, then every delta batch); the
state after the initial load is read from the same warehouse through its commit log.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import fill_unknown, match_key
from starweave.operators import calendar as cal
from starweave.operators.constraints import check_foreign_key as _check_foreign_key
from starweave.operators.constraints import check_not_null as _check_not_null
from starweave.operators.constraints import check_primary_key as _check_primary_key
from starweave.operators.constraints import check_width as _check_width
from starweave.operators.dimensions import extend_dimension
from starweave.operators.facts import Dimensions, number_facts, resolve_facts
from starweave.operators.facts import fact_multiplicity as _fact_multiplicity
from starweave.operators.keys import assign_surrogate_keys
from starweave.operators.quality import quarantined_rows, rule_violations, valid_rows
from starweave.plans import complaints as cp
from starweave.plans import approx, changes, comparison, delays, landings, members, places, profiling, repairs, reports, withdrawals
from starweave.plans.current import current_complaints as _current_complaints
from starweave.schemas import (
    CORE_WIDTHS,
    FOREIGN_KEYS,
    NOT_NULL_COLUMNS,
    STAGING_COLUMNS,
    STAGING_TEXT_COLUMNS,
    ZIP_COLUMNS,
)
from starweave.sources import staging as stg
from starweave.sources.warehouse import Warehouse, scratch_folder

REPORT_TABLES = ["dim_product", "dim_issue", "dim_response", "dim_date", "dim_address", "fact_complaint", "quarantine"]


# --------------------------------------------------------------------- inputs
def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def initial_rows(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return stg.read_complaints(spark, _path(data_dir, "complaints_initial"), identity=identity)


def delta_rows(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return stg.read_complaints(spark, _path(data_dir, "complaints_delta"), batched=True, identity=identity)


def zip_rows(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return stg.read_zip_list(spark, _path(data_dir, "zip_directory"), identity=identity)


def all_batches(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    """Both complaint tables with ``batch_no`` (0 for the initial table)."""
    extra = ["_src_file", "_src_row"] if identity else []
    first = initial_rows(spark, data_dir, identity).select(*STAGING_COLUMNS, F.lit(0).alias("batch_no"), *extra)
    return first.unionByName(delta_rows(spark, data_dir, identity).select(*STAGING_COLUMNS, "batch_no", *extra))


def report_input(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    """Valid rows of every batch, with parsed ``received`` / ``sent`` days and ``batch_no``."""
    return valid_rows(all_batches(spark, data_dir, identity))


def valid_initial(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return valid_rows(initial_rows(spark, data_dir, identity))


def delta_batch_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return delta_rows(spark, data_dir).select(F.col("batch_no").cast("int")).distinct()


# ------------------------------------------------------------------ warehouse
_BUILT: dict = {}
_LOCK = threading.Lock()


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever an input file is written, added or removed; reads no file's content."""
    paths = [_path(data_dir, t) for t in ("complaints_initial", "complaints_delta", "zip_directory")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", F.col("modificationTime").cast("double"))
    return tuple(files.agg(F.count("*"), F.bit_xor(state)).first())


def loaded_warehouse(
    spark: SparkSession, data_dir: str, options: cp.LoadOptions = cp.LoadOptions(), deltas: bool = True
) -> Warehouse:
    """The star of ``data_dir`` after the initial load, and after every delta batch unless
    ``deltas`` is False.

    Built once per Spark application, state of the input files and options, in a scratch warehouse below
    the checkpoint directory.  A later call that needs the delta batches continues the same
    warehouse (the delta load skips batches already committed).
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _input_state(spark, data_dir), options)
    with _LOCK:
        root = _BUILT.get(key)
        if root is None:
            root = scratch_folder(spark, "warehouse")
            wh = cp.open_warehouse(spark, root)
            cp.initial_load(wh, initial_rows(spark, data_dir), zip_rows(spark, data_dir), options)
            _BUILT[key] = root
        wh = cp.open_warehouse(spark, root)
        if deltas and (key, "deltas") not in _BUILT:
            cp.delta_load(wh, delta_rows(spark, data_dir), options=options)
            _BUILT[(key, "deltas")] = root
            wh = cp.open_warehouse(spark, root)
    return wh


def as_of(wh: Warehouse, table: str, batch_no: int) -> DataFrame:
    """A core table as it stood after batch ``batch_no`` was committed."""
    folders = []
    for r in wh.loads():
        if r["batch_no"] is not None and r["batch_no"] <= batch_no and (r["folders"] or {}).get(table):
            folders.append(r["folders"][table])
    return wh._read_folders(table, folders)


def _initial_dims(wh: Warehouse) -> Dimensions:
    tables = {t: as_of(wh, t, 0) for t in cp.DIMENSION_TABLES}
    return Dimensions(
        product=tables["dim_product"],
        issue=tables["dim_issue"],
        response=tables["dim_response"],
        calendar=tables["dim_date"],
        address=tables["dim_address"],
    )


def _row_counts(wh: Warehouse, tables: list[str], batch_no: int | None = None) -> DataFrame:
    """One row per table with its row count, counted by Spark from the stored tables."""
    parts = []
    for t in tables:
        df = wh.table(t) if batch_no is None else as_of(wh, t, batch_no)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ staging
def stage_complaints(spark: SparkSession, data_dir: str, batch_no: int = 0) -> DataFrame:
    """Stage one landed batch (0 = the initial file) with the declared schema."""
    wh = cp.open_warehouse(spark, scratch_folder(spark, "staging"))
    source = initial_rows(spark, data_dir) if batch_no == 0 else stg.batch_rows(delta_rows(spark, data_dir), batch_no)
    wh.stage("stg_complaints", source)
    return wh.staged("stg_complaints", identity=False)


def stage_zip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = cp.open_warehouse(spark, scratch_folder(spark, "staging"))
    wh.stage("stg_zipcodes", zip_rows(spark, data_dir))
    return wh.staged("stg_zipcodes", identity=False)


def truncate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill both staging tables, empty them, and report their schemas and row counts."""
    wh = cp.open_warehouse(spark, scratch_folder(spark, "staging"))
    wh.stage("stg_complaints", initial_rows(spark, data_dir))
    wh.stage("stg_zipcodes", zip_rows(spark, data_dir))
    wh.truncate(list(cp.STAGING_TABLES))
    parts = []
    for t in cp.STAGING_TABLES:
        df = wh.staged(t, identity=False)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


def quarantine_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the initial batch that the loads set aside, with the first rule each breaks."""
    return quarantined_rows(initial_rows(spark, data_dir)).select(*STAGING_COLUMNS, "reason")


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_violations(initial_rows(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quarantine_summary(all_batches(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged complaint ids that are NULL or repeated, over both tables (all rows)."""
    first = initial_rows(spark, data_dir).select(*STAGING_COLUMNS, F.lit(None).cast("int").alias("batch_no"))
    rows = first.unionByName(delta_rows(spark, data_dir).select(*STAGING_COLUMNS, "batch_no"))
    return _check_primary_key(rows, "complaint_id", STAGING_COLUMNS + ["batch_no"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raws = None
    for df in (initial_rows(spark, data_dir), delta_rows(spark, data_dir)):
        for c in ("date_received", "date_sent_to_company"):
            part = df.select(F.col(c).alias("raw"))
            raws = part if raws is None else raws.unionByName(part)
    return profiling.parse_dates(raws)


def fill_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = initial_rows(spark, data_dir)
    return df.select("complaint_id", fill_unknown("state").alias("state"), fill_unknown("zip_code").alias("zip_code"))


def zip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.zip_enrich(valid_initial(spark, data_dir), zip_rows(spark, data_dir))


def remove_sentinel_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.remove_sentinel_row(zip_rows(spark, data_dir, identity=True)).select(*ZIP_COLUMNS)


def duplicate_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(all_batches(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["product", "sub_product", "issue", "sub_issue", "company", "company_response"]
    return profiling.spelling_variants(all_batches(spark, data_dir), cols)


def state_code_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.state_code_status(all_batches(spark, data_dir).select("state"))


def zip_format_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zip_format_status(all_batches(spark, data_dir).select("zip_code"), zip_rows(spark, data_dir))


def zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zip_conflicts(zip_rows(spark, data_dir))


# ------------------------------------------------------------------ initial star
def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.dim_product(valid_initial(spark, data_dir))


def dim_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.dim_issue(valid_initial(spark, data_dir))


def dim_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.dim_response(valid_initial(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.dim_date(valid_initial(spark, data_dir))


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.dim_address(zip_rows(spark, data_dir, identity=True))


def fact_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_of(loaded_warehouse(spark, data_dir, deltas=False), "fact_complaint", 0)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.date_bounds(valid_initial(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.date_spine(cal.date_bounds(valid_initial(spark, data_dir)))


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the core after the initial load."""
    return _row_counts(loaded_warehouse(spark, data_dir, deltas=False), REPORT_TABLES, batch_no=0)


def fact_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial fact when every lookup takes only its lowest matching key."""
    wh = loaded_warehouse(spark, data_dir, deltas=False)
    dims = _initial_dims(wh)
    return number_facts(valid_initial(spark, data_dir), lambda rows: resolve_facts(rows, dims, unique_keys=True, extra=["_range"]))


def fact_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir, deltas=False)
    return _fact_multiplicity(valid_initial(spark, data_dir), _initial_dims(wh))


def complaints_per_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir, deltas=False)
    return reports.complaints_per_product_year(as_of(wh, "fact_complaint", 0), as_of(wh, "dim_product", 0), as_of(wh, "dim_date", 0))


def address_resolution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.address_resolution_by_state(valid_initial(spark, data_dir), dim_address(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sequence numbers over valid rows: batch by batch, then by complaint id and the
    other staging columns."""
    valid = report_input(spark, data_dir, identity=True)
    order = ["batch_no"] + STAGING_COLUMNS + ["_src_file", "_src_row"]
    numbered = assign_surrogate_keys(valid.select("batch_no", *STAGING_COLUMNS, "_src_file", "_src_row"), "seq", order)
    return numbered.select(F.col("batch_no").cast("int"), "seq", "complaint_id")


# ------------------------------------------------------------------ full load
def delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_counts(loaded_warehouse(spark, data_dir), REPORT_TABLES)


def _grown(
    spark: SparkSession,
    data_dir: str,
    cols: list[str],
    build: Callable[[DataFrame], DataFrame],
    extend: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """A dimension grown batch by batch from the complaint tables alone.

    ``build`` makes it from the first batch; ``extend`` gives the rows to append for a later batch,
    from the dimension so far, the batch's values and the dimension's size.  Each batch's rows are
    stored before the next one is compared with them.  Returns the dimension and the distinct
    values of ``cols`` in valid rows, both with ``batch_no``.
    """
    folder = scratch_folder(spark, "dimension")
    values = report_input(spark, data_dir).select(*cols, F.col("batch_no").cast("int")).distinct()
    values.write.partitionBy("batch_no").parquet(f"{folder}/values")
    values = spark.read.schema(values.schema).parquet(f"{folder}/values")
    later = sorted(r[0] for r in values.select("batch_no").distinct().collect() if r[0] != 0)
    first = build(values.where("batch_no = 0"))
    schema = T.StructType([*first.schema, T.StructField("batch_no", T.IntegerType())])
    first.write.parquet(f"{folder}/members/batch_no=0")
    for b in later:
        stored = spark.read.schema(schema).parquet(f"{folder}/members")
        added = extend(stored, values.where(F.col("batch_no") == b), stored.count())
        added.write.parquet(f"{folder}/members/batch_no={b}")
    return spark.read.schema(schema).parquet(f"{folder}/members"), values


def _grown_pairs(spark: SparkSession, data_dir: str, name: str, null_safe: tuple[str, ...] = ()) -> DataFrame:
    """The product or issue dimension after every batch, with ``batch_no``."""
    cols, key = [name, f"sub_{name}"], f"{name}_id"
    build = {"product": cp.dim_product, "issue": cp.dim_issue}[name]
    return _grown(spark, data_dir, cols, build, lambda dim, rows, size: extend_dimension(dim, rows, cols, key, size, null_safe))[0]


def _grown_calendar(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The calendar after every batch, and the days that each batch's rows name."""
    return _grown(spark, data_dir, ["received", "sent"], cp.dim_date, lambda dim, rows, size: cal.extend_calendar(dim, rows))


def dim_product_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grown_pairs(spark, data_dir, "product").drop("batch_no")


def dim_issue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grown_pairs(spark, data_dir, "issue").drop("batch_no")


def dim_date_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grown_calendar(spark, data_dir)[0].drop("batch_no")


def fact_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    folders = [r["folders"]["fact_complaint"] for r in wh.loads() if (r["batch_no"] or 0) >= 1 and (r["folders"] or {}).get("fact_complaint")]
    return wh._read_folders("fact_complaint", folders)


def _all_batch_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers of all batches; 0 is the first."""
    return delta_batch_numbers(spark, data_dir).union(spark.range(1).select(F.col("id").cast("int"))).distinct()


def new_members_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each batch added to the product, issue and calendar dimensions."""
    grown = {
        "product": _grown_pairs(spark, data_dir, "product"),
        "issue": _grown_pairs(spark, data_dir, "issue"),
        "date": _grown_calendar(spark, data_dir)[0],
    }
    parts = [d.groupBy("batch_no").agg(F.count("*").alias("added")).withColumn("dimension", F.lit(name)) for name, d in grown.items()]
    names = F.explode(F.array(*[F.lit(name) for name in grown])).alias("dimension")
    every = _all_batch_numbers(spark, data_dir).select("batch_no", names)
    return every.join(reduce(DataFrame.unionByName, parts), ["batch_no", "dimension"], "left").fillna(0, ["added"])


def calendar_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the days it added to the calendar and the days of its rows that the calendar still
    lacked afterwards, so that its facts got no date key."""
    calendar, values = _grown_calendar(spark, data_dir)
    added = calendar.groupBy("batch_no").agg(F.count("*").alias("days_added"))
    days = values.select("batch_no", F.explode(F.array("received", "sent")).alias("date")).where("date IS NOT NULL").distinct()
    known = calendar.select("date", F.col("batch_no").alias("since"))
    missing = days.join(known, "date", "left").where("since IS NULL OR since > batch_no").groupBy("batch_no").agg(F.count("*").alias("days_missing"))
    every = _all_batch_numbers(spark, data_dir)
    return every.join(added, "batch_no", "left").join(missing, "batch_no", "left").fillna(0, ["days_added", "days_missing"])


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_gaps(dim_date_delta(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    refs = {c: (wh.table(d), k) for c, (d, k) in FOREIGN_KEYS.items()}
    sizes = {c: wh.rows(d) for c, (d, _) in FOREIGN_KEYS.items()}
    return _check_foreign_key(wh.table("fact_complaint"), refs, sizes)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return _check_not_null({t: wh.table(t) for t in NOT_NULL_COLUMNS}, NOT_NULL_COLUMNS)


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return _check_width({t: wh.table(t) for t in CORE_WIDTHS}, CORE_WIDTHS)


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unresolved_fact_keys(loaded_warehouse(spark, data_dir).table("fact_complaint"))


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return reports.star_report(wh.table("fact_complaint"), wh.table("dim_product"), wh.table("dim_response"))


def report_by_attributes(spark: SparkSession, data_dir: str, by: Sequence[str] = ("sent_year", "issue", "state", "submitted_via")) -> DataFrame:
    """Facts counted by any attributes of the star (see :func:`reports.count_by`)."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.count_by(wh.table("fact_complaint"), {t: wh.table(t) for t in cp.DIMENSION_TABLES}, by)


def publish_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star as one table, each fact with the attributes behind its keys, and read it back."""
    wh = loaded_warehouse(spark, data_dir)
    folder = scratch_folder(spark, "wide_complaints")
    reports.wide_table(wh.table("fact_complaint"), {t: wh.table(t) for t in cp.DIMENSION_TABLES}).write.parquet(folder)
    return spark.read.parquet(folder)


def partition_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per stored year partition (the fact is written partitioned by received year)."""
    fact = loaded_warehouse(spark, data_dir).table("fact_complaint", with_partitions=True)
    return fact.groupBy(F.col(cp.FACT_PARTITION).cast("int").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def refresh_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star report kept up to date batch by batch: the report after the initial load, then
    each batch's appended facts folded in, the report being stored after every batch."""
    wh = loaded_warehouse(spark, data_dir)
    root = scratch_folder(spark, "star_report")
    product, response = wh.table("dim_product"), wh.table("dim_response")
    report = None
    for r in wh.loads():
        folder = (r["folders"] or {}).get("fact_complaint")
        increment = reports.star_report(wh._read_folders("fact_complaint", [folder] if folder else []), product, response)
        merged = increment if report is None else reports.merge_report(report, increment)
        path = f"{root}/after_batch={r['batch_no']}"
        merged.write.mode("errorifexists").parquet(path)
        report = spark.read.parquet(path)
    return report


def resume_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A delta load that ended early, with one batch staged but not committed, and was started again;
    reports the final core and the last completed batch."""
    wh = cp.open_warehouse(spark, scratch_folder(spark, "resume"))
    cp.initial_load(wh, initial_rows(spark, data_dir), zip_rows(spark, data_dir))
    delta = delta_rows(spark, data_dir)
    batches = sorted(r[0] for r in delta_batch_numbers(spark, data_dir).collect())
    half = len(batches) // 2
    cp.delta_load(wh, delta, batches[:half])
    for b in batches[half : half + 1]:
        wh.stage("stg_complaints", stg.batch_rows(delta, b))
    wh = cp.open_warehouse(spark, wh.root)
    cp.delta_load(wh, delta)
    last = max(wh.completed_batches())
    return _row_counts(wh, REPORT_TABLES).withColumn("last_batch", F.lit(last).cast("int"))


def skip_loaded_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta load that does not append complaints already in the fact: per batch, valid rows
    skipped and fact rows appended."""
    wh = loaded_warehouse(spark, data_dir, cp.LoadOptions(skip_loaded=True))
    rows = [(r["batch_no"], int((r["added"] or {}).get("skipped", 0)), int((r["added"] or {}).get("fact_complaint", 0))) for r in wh.loads() if r["batch_no"]]
    return spark.createDataFrame(rows, "batch_no int, skipped_rows long, appended_rows long")


def null_safe_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after all batches when NULL sub-products match each other."""
    return _grown_pairs(spark, data_dir, "product", ("sub_product",)).drop("batch_no")


# ------------------------------------------------------------------ staged reports
def complaints_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complaints_by_state_month(report_input(spark, data_dir))


def company_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_timeliness(report_input(spark, data_dir))


def dispute_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dispute_rate_by_product(report_input(spark, data_dir))


def dispute_rate_by_company_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dispute_rate_by_company_response(report_input(spark, data_dir))


def complaints_by_channel_and_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complaints_by_channel_and_response(report_input(spark, data_dir))


def response_mix_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_mix_by_company(report_input(spark, data_dir))


def top_companies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies_by_year(report_input(spark, data_dir))


def forward_delay_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forward_delay_by_product(report_input(spark, data_dir))


def monthly_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend_yoy(report_input(spark, data_dir))


def rolling_30day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_30day_volume(report_input(spark, data_dir))


def product_rank_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_rank_within_state(report_input(spark, data_dir))


def channel_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_share_by_year(report_input(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(report_input(spark, data_dir), delta_batch_numbers(spark, data_dir))


def resent_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resent_complaints(report_input(spark, data_dir))


def unseen_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unseen_responses(valid_rows(delta_rows(spark, data_dir)), dim_response(spark, data_dir))


def unlisted_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unlisted_addresses(report_input(spark, data_dir), dim_address(spark, data_dir))


def issue_excess_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_excess_by_company(report_input(spark, data_dir))


def current_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_complaints(spark, report_input(spark, data_dir), scratch_folder(spark, "current"))


# ------------------------------------------------------------------ approximate
def approx_distinct_complaints_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_ids_by_company(report_input(spark, data_dir))


def approx_distinct_zips_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_zips_by_state(report_input(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles(report_input(spark, data_dir))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_companies(report_input(spark, data_dir))


def sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_by_state(report_input(spark, data_dir, identity=True))


def valid_rows_of_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the delta batches (with ``batch_no`` and parsed days)."""
    return valid_rows(delta_rows(spark, data_dir))


def ingest_complaint_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the complaint staging table from landed CSV lines and set malformed records aside in a
    quarantine table with their original text; returns the rows of both."""
    folder = scratch_folder(spark, "csv")
    parsed = stg.parse_lines(spark.read.parquet(_path(data_dir, "complaint_lines")))
    parsed.where("malformed IS NULL").drop("malformed").write.parquet(f"{folder}/staging_complaints")
    parsed.where("malformed IS NOT NULL").select("line_id", "malformed").write.parquet(f"{folder}/quarantined_lines")
    staged, broken = (spark.read.parquet(f"{folder}/{t}") for t in ("staging_complaints", "quarantined_lines"))
    return staged.unionByName(broken, allowMissingColumns=True)


# ------------------------------------------------------------------ repairs, changes and names
def repair_response_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the responses that only later batches brought and give their facts the key."""
    return repairs.repair_response_keys(loaded_warehouse(spark, data_dir).clone(scratch_folder(spark, "repaired")))


def repair_product_and_issue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give facts without a sub-product or sub-issue the key of their product or issue."""
    return repairs.repair_product_and_issue_keys(loaded_warehouse(spark, data_dir).clone(scratch_folder(spark, "repaired")))


def address_fallback_to_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without an address that could take the placeholder of their state."""
    return repairs.placeholder_fallbacks(loaded_warehouse(spark, data_dir))


def withdraw_batch(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """Take a delta batch out of a copy of the loaded star."""
    return withdrawals.withdraw_batch(loaded_warehouse(spark, data_dir).clone(scratch_folder(spark, "withdrawn")), batch_no)


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files day by day on top of the delta batches."""
    wh = loaded_warehouse(spark, data_dir).clone(scratch_folder(spark, "landed"))
    return landings.load_landed_files(wh, spark.read.parquet(_path(data_dir, "complaint_lines")))


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the star loaded batch by batch with one that got all complaints in a single batch."""
    batched = loaded_warehouse(spark, data_dir)
    rebuilt = cp.open_warehouse(spark, scratch_folder(spark, "rebuilt"))
    cp.initial_load(rebuilt, all_batches(spark, data_dir).drop("batch_no"), zip_rows(spark, data_dir))
    first, second = ({t: wh.table(t) for t in [*cp.DIMENSION_TABLES, "fact_complaint"]} for wh in (batched, rebuilt))
    return comparison.compare_stars(first, second, scratch_folder(spark, "differences"))


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the star's tables for plain SQL and describe each of their columns through these names."""
    wh = loaded_warehouse(spark, data_dir)
    wh.name_tables()
    parts = []
    for table in [*cp.DIMENSION_TABLES, "fact_complaint"]:
        fields = spark.table(table).schema.fields
        columns = ", ".join(
            f"struct({i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, count(`{f.name}`) AS filled)"
            for i, f in enumerate(fields, 1)
        )
        parts.append(spark.sql(f"SELECT '{table}' AS table_name, inline(found) FROM (SELECT array({columns}) AS found FROM {table})"))
    return reduce(DataFrame.unionByName, parts)


def drilldown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by time and product with all subtotals."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.drilldown(wh.table("fact_complaint"), wh.table("dim_date"), wh.table("dim_product"))


def complaint_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log what each landed record changes about a known complaint, and return the log."""
    folder = scratch_folder(spark, "changes")
    parsed = stg.parse_lines(spark.read.parquet(_path(data_dir, "complaint_lines")), ["line_id", "landed_at"])
    parsed.where("malformed IS NULL").drop("malformed").write.parquet(f"{folder}/staging_complaints")
    landed = valid_rows(spark.read.parquet(f"{folder}/staging_complaints"))
    return changes.log_changes(changes.find_changes(landed, current_complaints(spark, data_dir)), f"{folder}/log")


def locate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest listed place for complaints of the feed whose ZIP isn't listed."""
    feed = valid_rows(spark.read.parquet(_path(data_dir, "complaint_feed")))
    return places.locate(feed, dim_address(spark, data_dir))


def propose_member_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, issues and companies that look like misspellings of one another."""
    cols = ["product", "sub_product", "issue", "sub_issue", "company"]
    feed = valid_rows(spark.read.parquet(_path(data_dir, "complaint_feed")))
    return members.propose_merges(report_input(spark, data_dir).select(*cols).unionByName(feed.select(*cols)), cols)


def delay_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of forwarding delays for every range of batches, from stored summaries."""
    folder = scratch_folder(spark, "delays")
    delays.store_summaries(report_input(spark, data_dir), folder)
    return delays.quantiles_by_period(delays.read_summaries(spark, folder))
