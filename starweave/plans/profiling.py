"""Data-quality profiles of the landed complaint and ZIP tables.

Each profile aggregates first (per distinct value or per distinct row, so copies and hot values
combine map-side) and classifies the aggregated values afterwards, so per-row work is one
projection and the classification runs over distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.dates import date_form, parse_day
from starweave.functions.text import is_blank, match_key
from starweave.operators.lookups import small_side
from starweave.operators.quality import check_staging
from starweave.schemas import SENTINEL, STAGING_COLUMNS, STATE_CODES, ZIP_COLUMNS


def parse_dates(raw_dates: DataFrame) -> DataFrame:
    """Every distinct raw date text (column ``raw``) with its day, form and occurrences."""
    counted = raw_dates.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("raw", parse_day("raw").alias("day"), date_form("raw").alias("form"), "occurrences")


def duplicate_rows(batched: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Per batch: rows, distinct full rows and extra copies."""
    per_row = batched.groupBy("batch_no", *cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("batch_no").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(
        F.col("batch_no").cast("int"),
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"),
    )


def spelling_variants(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` that arrive in several spellings differing only by case or trailing
    spaces: stored (smallest) spelling, number of spellings and rows."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("e")
    ).select("e.*").where(F.col("v").isNotNull())
    per_spelling = long.groupBy("column_name", match_key("v").alias("_k"), "v").agg(F.count(F.lit(1)).alias("_n"))
    out = per_spelling.groupBy("column_name", "_k").agg(
        F.min("v").alias("stored"), F.count(F.lit(1)).cast("int").alias("spellings"), F.sum("_n").cast("long").alias("rows")
    )
    return out.where(F.col("spellings") >= 2).select("column_name", "stored", "spellings", "rows")


def state_code_status(states: DataFrame, codes: Sequence[str] = STATE_CODES) -> DataFrame:
    """Classify state texts (column ``state``) against the allowed codes."""
    per_value = states.groupBy("state").agg(F.count(F.lit(1)).alias("_n"))
    lowered = [c.lower() for c in codes]
    status = (
        F.when(F.col("state").isin(list(codes)), "allowed")
        .when(is_blank("state"), "missing")
        .when(match_key("state").isin(lowered), "case_variant")
        .otherwise("outside")
    )
    return (
        per_value.withColumn("status", status)
        .groupBy("status")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count("state").cast("long").alias("distinct_values"))
    )


def zip_form(c: str) -> F.Column:
    t = F.trim(F.col(c))
    return (
        F.when(F.col(c).isNull() | (t == ""), "missing")
        .when(F.lower(t) == SENTINEL.lower(), "sentinel")
        .when(t.rlike(r"^[0-9]{5}\z"), "five_digit")
        .when(t.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "zip_plus4")
        .when(t.rlike(r"^[0-9]{1,4}[Xx]{1,4}\z") & (F.length(t) == 5), "masked")
        .otherwise("other")
    )


def zip_format_status(zip_codes: DataFrame, zip_list: DataFrame) -> DataFrame:
    """Classify ZIP texts (column ``zip_code``) by form and count those whose trimmed text is a
    listed ZIP.  Work runs per distinct text; the listed ZIPs are a small reference set."""
    per_value = zip_codes.groupBy("zip_code").agg(F.count(F.lit(1)).alias("_n"))
    listed = small_side(zip_list.select(F.col("zip").alias("_t")).where(F.col("_t").isNotNull()).distinct().withColumn("_listed", F.lit(True)))
    j = per_value.withColumn("_t", F.trim("zip_code")).join(listed, "_t", "left")
    return (
        j.withColumn("status", zip_form("zip_code"))
        .groupBy("status")
        .agg(F.sum("_n").cast("long").alias("rows"), F.sum(F.when(F.col("_listed"), F.col("_n")).otherwise(0)).cast("long").alias("listed_rows"))
    )


def zip_conflicts(zips: DataFrame) -> DataFrame:
    """ZIPs listed with more than one distinct place row for the same state."""
    keys = [match_key(c).alias(f"_k_{c}") for c in ZIP_COLUMNS]
    rows = zips.groupBy(*keys).agg(*[F.min(c).alias(c) for c in ZIP_COLUMNS])
    out = rows.groupBy("_k_zip", "_k_state").agg(
        F.min("zip").alias("zip"),
        F.min("state").alias("state"),
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_set("city")).alias("cities"),
    )
    return out.where(F.col("variants") >= 2).select("zip", "state", "variants", "cities")


def quarantine_summary(batched: DataFrame) -> DataFrame:
    """Per (batch, reason), how many staged rows are set aside."""
    checked = check_staging(batched)
    return (
        checked.where(F.col("reason").isNotNull())
        .groupBy(F.col("batch_no").cast("int").alias("batch_no"), "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
def _sk(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def _all_batches() -> str:
    from starweave.operators.quality import SQL_ALL_BATCHES

    return f"({SQL_ALL_BATCHES})"


def _parse_dates_sql() -> str:
    from starweave.operators.quality import sql_date_form, sql_parse_day

    raws = " UNION ALL ".join(
        f"SELECT {c} AS raw FROM {t}" for t in ("complaints_initial", "complaints_delta") for c in ("date_received", "date_sent_to_company")
    )
    return f"SELECT raw, {sql_parse_day('raw')} AS day, {sql_date_form('raw')} AS form, count(*) AS occurrences FROM ({raws}) GROUP BY raw"


PARSE_DATES_SQL = _parse_dates_sql()
DUPLICATE_STAGED_ROWS_SQL = (
    f"SELECT batch_no, sum(n), count(*), sum(n) - count(*) FROM (SELECT batch_no, {', '.join(STAGING_COLUMNS)}, count(*) AS n "
    f"FROM {_all_batches()} GROUP BY ALL) GROUP BY 1"
)
SPELLING_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}', min(v), count(*), sum(n) FROM (SELECT {c} AS v, count(*) AS n FROM {_all_batches()} WHERE {c} IS NOT NULL GROUP BY 1) "
    f"GROUP BY {_sk('v')} HAVING count(*) >= 2"
    for c in ["product", "sub_product", "issue", "sub_issue", "company", "company_response"]
)
_CODES = "(" + ", ".join(repr(c) for c in STATE_CODES) + ")"
_LOWER_CODES = "(" + ", ".join(repr(c.lower()) for c in STATE_CODES) + ")"
STATE_CODE_STATUS_SQL = (
    f"SELECT status, count(*), count(DISTINCT state) FROM (SELECT state, CASE WHEN state IN {_CODES} THEN 'allowed' "
    f"WHEN state IS NULL OR trim(state, ' ') = '' THEN 'missing' WHEN {_sk('state')} IN {_LOWER_CODES} THEN 'case_variant' "
    f"ELSE 'outside' END AS status FROM {_all_batches()}) GROUP BY 1"
)
ZIP_FORMAT_STATUS_SQL = (
    "SELECT status, count(*), count(*) FILTER (WHERE trim(zip_code, ' ') IN (SELECT zip FROM zip_directory WHERE zip IS NOT NULL)) "
    "FROM (SELECT zip_code, CASE WHEN zip_code IS NULL OR trim(zip_code, ' ') = '' THEN 'missing' "
    f"WHEN lower(trim(zip_code, ' ')) = lower('{SENTINEL}') THEN 'sentinel' "
    "WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{5}') THEN 'five_digit' "
    "WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4' "
    "WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{1,4}[Xx]{1,4}') AND length(trim(zip_code, ' ')) = 5 THEN 'masked' "
    f"ELSE 'other' END AS status FROM {_all_batches()}) GROUP BY 1"
)
ZIP_CONFLICTS_SQL = (
    "SELECT min(zip), min(state), count(*), list_sort(list_distinct(list(city))) FROM (SELECT "
    + ", ".join(f"min({c}) AS {c}" for c in ZIP_COLUMNS)
    + f" FROM zip_directory GROUP BY {', '.join(_sk(c) for c in ZIP_COLUMNS)}) GROUP BY {_sk('zip')}, {_sk('state')} HAVING count(*) >= 2"
)
CHECK_PRIMARY_KEY_SQL = (
    "SELECT complaint_id, sum(n), count(*) FROM (SELECT complaint_id, "
    + ", ".join(STAGING_COLUMNS[1:])
    + ", batch_no, count(*) AS n FROM (SELECT *, CAST(NULL AS INT) AS batch_no FROM complaints_initial UNION ALL "
    + f"SELECT {', '.join(STAGING_COLUMNS)}, batch_no FROM complaints_delta) GROUP BY ALL) GROUP BY 1 HAVING complaint_id IS NULL OR sum(n) > 1"
)
