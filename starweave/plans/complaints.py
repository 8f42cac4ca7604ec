"""The consumer-complaints star: staging, initial load and batch-by-batch delta loads.

Core tables: ``dim_product``, ``dim_issue``, ``dim_response`` (junk), ``dim_date`` (calendar,
used for the received and sent roles), ``dim_address`` (ZIP list plus one placeholder per state)
and ``fact_complaint``; rejected staged rows go to ``quarantine``.

A load runs as:

1. stage the batch (and the ZIP list for the initial load) with the declared schemas;
2. tell quarantined from valid rows, and materialise them once (so every
   following step scans only the columns it needs);
3. build (initial) or extend (delta) the dimensions;
4. resolve the fact rows against the dimensions of this load, number them after the largest
   existing fact key (with a single shuffle, of the staged rows), and write the fact partitioned by received year;
5. check keys, foreign keys, NOT NULL and widths of the new rows;
6. commit all new folders in one log record, then empty staging.

Nothing becomes visible before step 6, so a failed or interrupted load leaves the core as it
was, and a restart reapplies exactly the batches without a commit.

Options reproduce or tighten the classic SQL behaviour:

* ``fold``       compare texts case- and trailing-blank-insensitively (default) or exactly;
* ``null_safe``  let NULL sub-products / sub-issues match each other (no re-added members);
* ``unique_keys`` take only the lowest key when several members match (no doubled facts);
* ``skip_loaded`` do not append complaints whose id the fact already holds.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.text import match_key
from starweave.operators import calendar as cal
from starweave.operators.constraints import check_foreign_key
from starweave.operators.dimensions import (
    build_dimension,
    build_junk_dimension,
    build_reference_dimension,
    extend_dimension,
    remove_one_row,
    unknown_members,
)
from starweave.operators.facts import Dimensions, code_texts, number_facts, resolve_facts
from starweave.operators.lookups import small_side
from starweave.operators.quality import SQL_ALL_BATCHES, SQL_REPORT_INPUT, SQL_VALID_INITIAL, check_staging, sql_checked
from starweave.schemas import (
    CORE_SCHEMAS,
    CORE_WIDTHS,
    DIM_ADDRESS_SCHEMA,
    FOREIGN_KEYS,
    LANDING_SCHEMAS,
    LOOKUP_FIELDS,
    LOOKUP_TEXTS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    SENTINEL,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    STATE_CODES,
    ZIP_COLUMNS,
    ZIP_SCHEMA,
)
from starweave.sources.warehouse import Pending, Warehouse

log = logging.getLogger(__name__)

STAGING_TABLES = {"stg_complaints": STAGING_SCHEMA, "stg_zipcodes": ZIP_SCHEMA}
FACT_PARTITION = "received_year"
# Larger loads write their facts without another shuffle, as every task has enough rows of each year.
GATHERED_ROWS = 2_000_000
DIMENSION_TABLES = ["dim_product", "dim_issue", "dim_response", "dim_date", "dim_address"]
ADDRESS_COLUMNS = [c for c in DIM_ADDRESS_SCHEMA.fieldNames() if c != "zip_code_id"]


class LoadRejected(RuntimeError):
    """A load broke a constraint or its preconditions; nothing was committed."""


@dataclass(frozen=True)
class LoadOptions:
    fold: bool = True
    null_safe: tuple[str, ...] = ()
    unique_keys: bool = False
    skip_loaded: bool = False


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The complaints warehouse stored under ``root`` (created on first write)."""
    schemas = {**STAGING_TABLES, **CORE_SCHEMAS, **LANDING_SCHEMAS}
    return Warehouse(spark, root, schemas, partitions={"fact_complaint": FACT_PARTITION})


# ---------------------------------------------------------------------- dimensions
def dim_product(valid: DataFrame, fold: bool = True) -> DataFrame:
    return build_dimension(valid, ["product", "sub_product"], "product_id", fold)


def dim_issue(valid: DataFrame, fold: bool = True) -> DataFrame:
    return build_dimension(valid, ["issue", "sub_issue"], "issue_id", fold)


def dim_response(valid: DataFrame, fold: bool = True) -> DataFrame:
    """Every combination of company response, public response, on-time and disputed values."""
    return build_junk_dimension(
        valid,
        ["company_response", "public_response", "on_time", "consumer_disputed"],
        flags=["public_response", "on_time"],
        key="response_id",
        names={"company_response": "response"},
        fold=fold,
    )


def dim_date(valid: DataFrame) -> DataFrame:
    return cal.build_calendar(cal.date_spine(cal.date_bounds(valid)))


def sentinel_pair(fold: bool = True):
    s = match_key(F.lit(SENTINEL), fold)
    return (match_key("zip", fold) == s) & (match_key("state", fold) == s)


def remove_sentinel_row(zips: DataFrame, fold: bool = True) -> DataFrame:
    """The ZIP list without one row whose zip and state are both the sentinel (the smallest
    such row in column order, NULL first)."""
    return remove_one_row(zips, sentinel_pair(fold), ZIP_COLUMNS)


def dim_address(zips: DataFrame, fold: bool = True, codes: Sequence[str] = STATE_CODES) -> DataFrame:
    """53 placeholders, then the distinct ZIP rows of allowed states (``zips`` must carry the
    row identity, see :func:`starweave.sources.warehouse.with_identity`)."""
    spark = zips.sparkSession
    placeholders = unknown_members(spark, codes, "state", ADDRESS_COLUMNS, SENTINEL, "zip_code_id")
    allowed = [c.lower() if fold else c for c in codes]
    kept = remove_sentinel_row(zips, fold).where(
        match_key("state", fold).isin(allowed)
        & F.col("city").isNotNull()
        & F.col("county").isNotNull()
        & F.col("state").isNotNull()
    )
    rows = kept.select(F.col("zip").alias("zip_code"), *ZIP_COLUMNS[1:])
    return build_reference_dimension(rows, placeholders, ADDRESS_COLUMNS, "zip_code_id", fold)


# ---------------------------------------------------------------------- load steps
def _write_concurrently(wh: Warehouse, pending: Pending, batch_no: int, builders: dict[str, Callable[[], DataFrame]]) -> None:
    """Build and write independent tables of one load as concurrent Spark jobs.

    Each builder returns the rows to append to its table; the jobs share the cluster, so small
    dimension jobs overlap instead of queueing one after another."""

    def run(table: str) -> None:
        with _step(batch_no, table):
            wh.write("core", table, builders[table](), pending)

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        for future in [pool.submit(run, t) for t in builders]:
            future.result()


@contextmanager
def _step(batch_no: int, name: str) -> Iterator[None]:
    """Log the wall time of one load step."""
    t0 = time.perf_counter()
    yield
    log.info("batch %s: %s took %.2fs", batch_no, name, time.perf_counter() - t0)


def _write_valid(wh: Warehouse, staged: DataFrame, batch_no: int, pending: Pending) -> DataFrame:
    """Check the staged batch once, quarantine the invalid rows into ``pending`` and return the
    materialised valid rows: parsed days and the columns that the star is made of.

    Both kinds share their files, as a split by validity would sort each task's rows."""
    checked = check_staging(staged)
    bad = F.col("reason").isNotNull()
    used = {"complaint_id", "company", "submitted_via", "consumer_consent_status", *LOOKUP_TEXTS}
    unused = {c: F.when(bad, F.col(c)) for c in STAGING_COLUMNS if c not in used}
    stored = wh.write_work("checked", checked.withColumns(unused))
    wh.write("core", "quarantine", stored.where(bad).select(*STAGING_COLUMNS, "reason", F.lit(batch_no).cast("int").alias("batch_no")), pending)
    return stored.where(~bad).drop("reason", *unused)


def _dimensions(wh: Warehouse, pending: Pending) -> Dimensions:
    return Dimensions(
        product=wh.table("dim_product", pending),
        issue=wh.table("dim_issue", pending),
        response=wh.table("dim_response", pending),
        calendar=wh.table("dim_date", pending),
        address=wh.table("dim_address", pending),
        rows={t: wh.rows(t, pending) for t in DIMENSION_TABLES},
    )


def _write_facts(wh: Warehouse, valid: DataFrame, pending: Pending, options: LoadOptions) -> None:
    """Resolve, number and store the facts of valid rows, with the texts that their keys were looked up by.

    A large load numbers its facts with codes in the place of these texts, and puts the texts back after that."""
    dims = _dimensions(wh, pending)
    rows = valid.count()
    large = rows > GATHERED_ROWS
    coded, restore = code_texts(valid) if large else (valid, lambda df: df)
    carried = [c for c in coded.columns if c.startswith("_code") or c in LOOKUP_TEXTS]

    def resolve(part: DataFrame) -> DataFrame:
        return resolve_facts(
            restore(part.withColumns({f"_kept{c}": F.col(c) for c in carried})),
            dims,
            fold=options.fold,
            null_safe=options.null_safe,
            unique_keys=options.unique_keys,
            extra=["_range", *[f"_kept{c}" for c in carried]],
        )

    numbered = number_facts(coded, resolve, start=wh.last_key("fact_complaint"), keep=[f"_kept{c}" for c in carried], rows=rows)
    stored = numbered.withColumn(FACT_PARTITION, F.floor(F.col("received_date_key") / 10000).cast("int"))
    if not large:  # each year's rows meet, so a year gets few files, not one from every task
        stored = stored.hint("rebalance", F.col(FACT_PARTITION))
    facts = [F.col(c).alias(f"_fact_{c}") for c in CORE_SCHEMAS["fact_complaint"].names]
    texts = restore(stored.select(*facts, FACT_PARTITION, *[F.col(f"_kept{c}").alias(c) for c in carried]))
    named = [F.col(f"_fact_{c}").alias(c) for c in CORE_SCHEMAS["fact_complaint"].names]
    lookups = [F.col(c).alias(f.name) for c, f in zip(LOOKUP_TEXTS, LOOKUP_FIELDS)]
    wh.write("core", "fact_complaint", texts.select(*named, *lookups, FACT_PARTITION), pending)


def _verify(wh: Warehouse, pending: Pending) -> None:
    """Check the rows this load adds before they are committed; raise on any violation.

    Per new table, one aggregate computes the key range, NULL counts of required columns and
    width violations; the foreign keys of the new facts are checked with one anti join per key
    against the (small) dimension key sets.  All of it runs as one job over the new rows, never
    rescanning the existing fact:

    * surrogate keys of new rows are unique and lie right after the existing ones (so distinct
      from every existing key), and no day of the whole calendar appears twice;
    * required columns hold no NULL, and no text exceeds its declared width (trailing spaces
      not counted);
    * every non-NULL foreign key of the new facts has a parent.
    """
    checks: list[DataFrame] = []
    keys: list[DataFrame] = []
    for t, key in PRIMARY_KEYS.items():
        if not pending.folders.get(t):
            continue
        rows = wh._read_folders(t, [pending.folders[t]])
        aggs = [F.min(key).alias("_lo"), F.max(key).alias("_hi"), F.count(F.lit(1)).alias("_n")]
        tests: list[tuple[str, F.Column]] = []
        if t != "dim_date":
            start, n = wh.last_key(t), int(pending.added.get(t, 0))
            dense = (F.col("_lo") == start + 1) & (F.col("_hi") == start + n) & (F.col("_n") == n)
            tests.append((f"{t}.{key} is not dense after {start}", ~dense))
        stored = wh.table(t, pending) if t == "dim_date" else rows
        keys.append(stored.select(F.lit(f"{t}.{key} is not unique").alias("problem"), F.col(key).cast("long").alias("key")))
        for c in NOT_NULL_COLUMNS.get(t, []):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
            tests.append((f"{t}.{c} holds NULL", F.col(f"_null_{c}") > 0))
        for c, w in CORE_WIDTHS.get(t, {}).items():
            aggs.append(F.count_if(F.char_length(F.rtrim(c)) > w).alias(f"_wide_{c}"))
            tests.append((f"{t}.{c} is wider than {w}", F.col(f"_wide_{c}") > 0))
        summary = rows.agg(*aggs)
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for msg, cond in tests]))
        checks.append(summary.select(F.explode(failed).alias("problem")))
    if keys:  # one shuffle for the keys of all tables; 64 neighbouring keys are the bits of one number
        words = reduce(DataFrame.unionByName, keys).groupBy("problem", F.shiftright("key", 6).alias("word"))
        found = words.agg(F.count("*").alias("n"), F.expr("bit_count(bit_or(shiftleft(1L, CAST(key & 63 AS INT))))").alias("different"))
        checks.append(found.where("n > greatest(different, 1)").select("problem"))
    if pending.folders.get("fact_complaint"):
        facts = wh._read_folders("fact_complaint", [pending.folders["fact_complaint"]])
        refs = {c: (wh.table(d, pending), k) for c, (d, k) in FOREIGN_KEYS.items()}
        sizes = {c: wh.rows(d, pending) for c, (d, _) in FOREIGN_KEYS.items()}
        orphans = check_foreign_key(facts, refs, sizes)
        checks.append(orphans.select(F.concat(F.lit("fact_complaint."), "fk_column", F.lit(" has no parent")).alias("problem")))
    if not checks:
        return
    problems = sorted(r.problem for r in reduce(DataFrame.unionByName, checks).distinct().collect())  # at most one per check
    if problems:
        raise LoadRejected("; ".join(problems))


# ---------------------------------------------------------------------- loads
def initial_load(
    wh: Warehouse,
    complaints: DataFrame,
    zips: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> dict[str, int]:
    """Load the first batch and the ZIP list into an empty core.

    Refuses (``LoadRejected``) when the core already holds a load.  Returns the row count of
    every core table.
    """
    if wh.loads():
        raise LoadRejected("the core already holds rows; an initial load needs an empty core")
    with _step(0, "stage"):
        wh.stage("stg_complaints", complaints)
        wh.stage("stg_zipcodes", zips)
    pending = Pending()
    with _step(0, "quarantine"):
        valid = _write_valid(wh, wh.staged("stg_complaints", identity=False), 0, pending)
    zips = wh.staged("stg_zipcodes")
    with _step(0, "dimensions"):
        _write_concurrently(
            wh,
            pending,
            0,
            {
                "dim_product": lambda: dim_product(valid, options.fold),
                "dim_issue": lambda: dim_issue(valid, options.fold),
                "dim_response": lambda: dim_response(valid, options.fold),
                "dim_date": lambda: dim_date(valid),
                "dim_address": lambda: dim_address(zips, options.fold),
            },
        )
    with _step(0, "facts"):
        _write_facts(wh, valid, pending, options)
    with _step(0, "verify"):
        _verify(wh, pending)
    with _step(0, "commit"):
        # Staging is emptied by the same commit that publishes the load.
        pending.folders.update({t: "" for t in STAGING_TABLES})
        wh.commit("load", pending, batch_no=0)
    return {t: wh.rows(t) for t in CORE_SCHEMAS}


def apply_delta_batch(
    wh: Warehouse,
    batch: DataFrame,
    batch_no: int,
    options: LoadOptions = LoadOptions(),
    late: bool = False,
    notes: dict[str, int] | None = None,
    also: dict[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Stage one delta batch and append it to the core (all tables in one commit).

    A batch is loaded once; ``late`` appends rows that arrived after their batch was loaded.
    ``notes`` are numbers to keep in the commit's record, ``also`` rows to append to further tables in the
    same commit.  Returns per-batch statistics: rows added
    per table, plus ``skipped_rows`` when ``options.skip_loaded`` is set.
    """
    if not late and batch_no in wh.completed_batches():
        raise LoadRejected(f"batch {batch_no} is already loaded")
    with _step(batch_no, "stage"):
        wh.stage("stg_complaints", batch)
    pending = Pending(added=dict(notes or {}))
    for table, rows in (also or {}).items():
        wh.write("core", table, rows, pending)
    with _step(batch_no, "quarantine"):
        valid = _write_valid(wh, wh.staged("stg_complaints", identity=False), batch_no, pending)

    product_ns = [c for c in options.null_safe if c == "sub_product"]
    issue_ns = [c for c in options.null_safe if c == "sub_issue"]
    product, issue, calendar = wh.table("dim_product"), wh.table("dim_issue"), wh.table("dim_date")
    n_product, n_issue = wh.last_key("dim_product"), wh.last_key("dim_issue")
    with _step(batch_no, "dimensions"):
        _write_concurrently(
            wh,
            pending,
            batch_no,
            {
                "dim_product": lambda: extend_dimension(product, valid, ["product", "sub_product"], "product_id", n_product, product_ns, options.fold),
                "dim_issue": lambda: extend_dimension(issue, valid, ["issue", "sub_issue"], "issue_id", n_issue, issue_ns, options.fold),
                "dim_date": lambda: cal.extend_calendar(calendar, valid),
            },
        )

    stats: dict[str, int] = {}
    to_load = valid
    if options.skip_loaded:
        # The stored fact is cut down to the batch's ids before anything is shuffled by id.
        ids = small_side(valid.select(F.col("complaint_id").alias("original_id")).distinct())
        loaded = wh.table("fact_complaint").join(ids, "original_id", "left_semi").select(F.col("original_id").alias("complaint_id")).distinct()
        to_load = wh.write_work("unloaded", valid.join(loaded, "complaint_id", "left_anti"))
        stats["skipped_rows"] = valid.count() - to_load.count()
        pending.added["skipped"] = stats["skipped_rows"]
    with _step(batch_no, "facts"):
        _write_facts(wh, to_load, pending, options)
    with _step(batch_no, "verify"):
        _verify(wh, pending)
    with _step(batch_no, "commit"):
        # Staging is emptied by the same commit that publishes the batch.
        pending.folders["stg_complaints"] = ""
        wh.commit("load", pending, batch_no=batch_no)
    stats.update({t: int(pending.added.get(t, 0)) for t in CORE_SCHEMAS})
    return stats


def delta_load(
    wh: Warehouse,
    delta: DataFrame,
    batches: Sequence[int] | None = None,
    options: LoadOptions = LoadOptions(),
) -> dict[int, dict[str, int]]:
    """Apply the delta batches in ``batch_no`` order, skipping batches already committed.

    ``delta`` holds the staging columns plus ``batch_no``.  Running it again after an
    interruption applies exactly the batches without a commit.  ``batches`` lists the batch
    numbers (read from the data when omitted: a distinct over one small column).
    """
    if not wh.loads():
        raise LoadRejected("a delta load needs the initial load first")
    if batches is None:
        batches = [r[0] for r in delta.select("batch_no").distinct().orderBy("batch_no").collect()]
    done = wh.completed_batches()
    out = {}
    for b in sorted(batches):
        if b in done:
            continue
        rows = delta.where(F.col("batch_no") == b).drop("batch_no")
        out[b] = apply_delta_batch(wh, rows, b, options)
    return out


def core_row_counts(wh: Warehouse) -> dict[str, int]:
    """Row count of every core table, from the commit log."""
    return {t: wh.rows(t) for t in CORE_SCHEMAS}


# ---------------------------------------------------------------------- reference SQL (DuckDB)
# The load's results stated as SQL over the landed tables (views complaints_initial,
# complaints_delta, zip_directory); the tests compare the jobs with them.


def sql_key(col: str) -> str:
    """SQL form of the match rule."""
    return f"lower(rtrim({col}, ' '))"


def _numbered(key: str, order: Sequence[str], source: str, cols: Sequence[str], offset: int = 0, cast: str = "INT") -> str:
    over = ", ".join(f"{c} NULLS FIRST" for c in order)
    return f"SELECT CAST(row_number() OVER (ORDER BY {over}) + {offset} AS {cast}) AS {key}, {', '.join(cols)} FROM {source}"


def _two_level_members(a: str, b: str, source: str = "v") -> str:
    return f"(SELECT min({a}) AS {a}, min({b}) AS {b} FROM {source} GROUP BY {sql_key(a)}, {sql_key(b)})"


def _with_valid(body: str) -> str:
    return f"WITH v AS ({SQL_VALID_INITIAL}) {body}"


DIM_PRODUCT_SQL = _with_valid(_numbered("product_id", ["product", "sub_product"], _two_level_members("product", "sub_product"), ["product", "sub_product"]))
DIM_ISSUE_SQL = _with_valid(_numbered("issue_id", ["issue", "sub_issue"], _two_level_members("issue", "sub_issue"), ["issue", "sub_issue"]))


def _domain(col: str) -> str:
    return f"(SELECT min({col}) AS x FROM v GROUP BY {sql_key(col)})"


DIM_RESPONSE_SQL = _with_valid(
    "SELECT CAST(row_number() OVER (ORDER BY r NULLS FIRST, p NULLS FIRST, o NULLS FIRST, d NULLS FIRST) AS INT) AS response_id, "
    f"r AS response, coalesce({sql_key('p')} = 'yes', false) AS public_response, coalesce({sql_key('o')} = 'yes', false) AS on_time, "
    f"d AS consumer_disputed FROM (SELECT c1.x AS r, c2.x AS p, c3.x AS o, c4.x AS d FROM {_domain('company_response')} c1, "
    f"{_domain('public_response')} c2, {_domain('on_time')} c3, {_domain('consumer_disputed')} c4)"
)

_BOUNDS = "SELECT min(received) AS lo, CASE WHEN max(sent) > max(received) THEN max(sent) ELSE max(received) END AS hi FROM v"
DATE_BOUNDS_SQL = _with_valid(_BOUNDS)
DATE_SPINE_SQL = _with_valid(f"SELECT CAST(d AS DATE) AS day FROM ({_BOUNDS}) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)")


def sql_calendar(days: str) -> str:
    """SQL: calendar rows for a relation of distinct days in column ``day``."""
    return (
        "SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INT) AS date_key, day AS date, dayname(day) AS day_of_week, "
        "monthname(day) AS month, CAST(month(day) AS TINYINT) AS month_num, CAST(quarter(day) AS VARCHAR) AS quarter, "
        f"CAST(year(day) AS SMALLINT) AS year FROM ({days})"
    )


DIM_DATE_SQL = _with_valid(sql_calendar(f"SELECT CAST(d AS DATE) AS day FROM ({_BOUNDS}) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)"))

_SENTINEL_PAIR = f"({sql_key('zip')} = {sql_key(repr(SENTINEL))} AND {sql_key('state')} = {sql_key(repr(SENTINEL))})"
_ZIP_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ZIP_COLUMNS)
REMOVE_SENTINEL_ROW_SQL = (
    f"SELECT {', '.join(ZIP_COLUMNS)} FROM (SELECT *, CASE WHEN {_SENTINEL_PAIR} THEN row_number() OVER "
    f"(PARTITION BY {_SENTINEL_PAIR} ORDER BY {_ZIP_ORDER}) END AS _rank FROM zip_directory) WHERE _rank IS DISTINCT FROM 1"
)
_CODES_LIST = "[" + ", ".join(repr(c) for c in STATE_CODES) + "]"
_PLACEHOLDERS = (
    f"SELECT CAST(i AS INT) AS zip_code_id, {SENTINEL!r} AS zip_code, {SENTINEL!r} AS city, {SENTINEL!r} AS county, "
    f"{_CODES_LIST}[i] AS state, {SENTINEL!r} AS longitude, {SENTINEL!r} AS latitude FROM generate_series(1, {len(STATE_CODES)}) t(i)"
)
_ALLOWED = "(" + ", ".join(repr(c.lower()) for c in STATE_CODES) + ")"
_ADDRESS_MEMBERS = (
    f"(SELECT min(zip) AS zip_code, min(city) AS city, min(county) AS county, min(state) AS state, min(longitude) AS longitude, "
    f"min(latitude) AS latitude FROM ({REMOVE_SENTINEL_ROW_SQL}) WHERE {sql_key('state')} IN {_ALLOWED} AND city IS NOT NULL "
    f"AND county IS NOT NULL AND state IS NOT NULL GROUP BY {', '.join(sql_key(c) for c in ZIP_COLUMNS)})"
)
DIM_ADDRESS_SQL = (
    f"{_PLACEHOLDERS} UNION ALL "
    + _numbered("zip_code_id", ADDRESS_COLUMNS, _ADDRESS_MEMBERS, ADDRESS_COLUMNS, offset=len(STATE_CODES))
)


def _members_by_batch(a: str, b: str, null_safe: bool) -> str:
    """SQL: members of a two-level dimension after all batches, with the batch that added
    them (``_from``): per batch the groups of its valid rows; a group joins in the first batch
    holding it, and a group with a NULL second part joins again in every batch unless
    ``null_safe``."""
    again = "" if null_safe else "g._kb IS NULL OR "
    return (
        f"(SELECT g.batch_no AS _from, g.{a}, g.{b} FROM (SELECT batch_no, {sql_key(a)} AS _ka, {sql_key(b)} AS _kb, "
        f"min({a}) AS {a}, min({b}) AS {b} FROM r GROUP BY ALL) g JOIN (SELECT {sql_key(a)} AS _ka, {sql_key(b)} AS _kb, "
        f"min(batch_no) AS _first FROM r GROUP BY ALL) f ON g._ka = f._ka AND g._kb IS NOT DISTINCT FROM f._kb "
        f"WHERE {again}g.batch_no = f._first)"
    )


def _dimension_after_all(key: str, a: str, b: str, null_safe: bool = False) -> str:
    return _numbered(key, ["_from", a, b], _members_by_batch(a, b, null_safe), [a, b, "_from"])


_RANGES = (
    "(SELECT batch_no, min(received) AS lo, CASE WHEN max(sent) > max(received) THEN max(sent) ELSE max(received) END AS hi "
    "FROM r GROUP BY batch_no)"
)
_DAYS_AFTER_ALL = f"SELECT CAST(d AS DATE) AS day, min(batch_no) AS _from FROM {_RANGES} g, generate_series(g.lo, g.hi, INTERVAL 1 DAY) t(d) GROUP BY 1"


def _with_report_input(body: str) -> str:
    return f"WITH r AS ({SQL_REPORT_INPUT}) {body}"


DIM_PRODUCT_DELTA_SQL = _with_report_input(f"SELECT product_id, product, sub_product FROM ({_dimension_after_all('product_id', 'product', 'sub_product')})")
DIM_ISSUE_DELTA_SQL = _with_report_input(f"SELECT issue_id, issue, sub_issue FROM ({_dimension_after_all('issue_id', 'issue', 'sub_issue')})")
NULL_SAFE_PRODUCT_DIMENSION_SQL = _with_report_input(
    f"SELECT product_id, product, sub_product FROM ({_dimension_after_all('product_id', 'product', 'sub_product', null_safe=True)})"
)
_CALENDAR_AFTER_ALL = (
    "SELECT c.*, d._from FROM ("
    + sql_calendar(f"SELECT day FROM ({_DAYS_AFTER_ALL})")
    + f") c JOIN ({_DAYS_AFTER_ALL}) d ON c.date = d.day"
)
DIM_DATE_DELTA_SQL = _with_report_input(f"SELECT * EXCLUDE (_from) FROM ({_CALENDAR_AFTER_ALL})")


STAGE_COMPLAINTS_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM complaints_initial"
STAGE_ZIP_LIST_SQL = f"SELECT {', '.join(ZIP_COLUMNS)} FROM zip_directory"
FILL_UNKNOWN_SQL = (
    f"SELECT complaint_id, CASE WHEN state IS NULL OR trim(state, ' ') = '' THEN '{SENTINEL}' ELSE state END, "
    f"CASE WHEN zip_code IS NULL OR trim(zip_code, ' ') = '' THEN '{SENTINEL}' ELSE zip_code END FROM complaints_initial"
)
_ZIP_REDUCED = (
    f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {sql_key('zip')}, {sql_key('state')} ORDER BY city NULLS FIRST, "
    "county NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST) AS _rank FROM zip_directory) WHERE _rank = 1)"
)
ZIP_ENRICH_SQL = _with_valid(
    "SELECT v.complaint_id, v.zip_code, v.state, "
    + ", ".join(f"CASE WHEN z.zip IS NULL THEN '{SENTINEL}' ELSE z.{c} END" for c in ["city", "county", "longitude", "latitude"])
    + f" FROM v LEFT JOIN {_ZIP_REDUCED} z ON {sql_key('v.zip_code')} = {sql_key('z.zip')} AND {sql_key('v.state')} = {sql_key('z.state')}"
)
SURROGATE_KEYS_SQL = (
    f"WITH r AS ({SQL_REPORT_INPUT}) SELECT CAST(batch_no AS INT), row_number() OVER (ORDER BY batch_no, "
    + ", ".join(f"{c} NULLS FIRST" for c in STAGING_COLUMNS)
    + ") AS seq, complaint_id FROM r"
)
CURRENT_COMPLAINTS_SQL = (
    f"WITH r AS ({SQL_REPORT_INPUT}) SELECT {', '.join(STAGING_COLUMNS)}, CAST(batch_no AS INT), CAST(versions AS INT) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY batch_no DESC, "
    + ", ".join(f"{c} NULLS FIRST" for c in STAGING_COLUMNS[1:])
    + ") AS _rank, count(DISTINCT batch_no) OVER (PARTITION BY complaint_id) AS versions FROM r WHERE complaint_id IS NOT NULL) WHERE _rank = 1"
)
ADDRESS_RESOLUTION_BY_STATE_SQL = _with_valid(
    f"SELECT s.state, a.n, a.l, a.p, a.u FROM (SELECT {sql_key('v.state')} AS _k, count(*) AS n, count(*) FILTER (WHERE m.listed) AS l, "
    "count(*) FILTER (WHERE NOT m.listed) AS p, count(*) FILTER (WHERE m.listed IS NULL) AS u FROM v LEFT JOIN "
    f"(SELECT {sql_key('zip_code')} AS _z, {sql_key('state')} AS _s, bool_or(zip_code_id > 53) AS listed FROM ({DIM_ADDRESS_SQL}) GROUP BY 1, 2) m "
    f"ON {sql_key('v.zip_code')} = m._z AND {sql_key('v.state')} = m._s GROUP BY 1) a LEFT JOIN "
    f"(SELECT {sql_key('state')} AS _k, min(state) AS state FROM v WHERE state IS NOT NULL GROUP BY 1) s ON a._k = s._k"
)

