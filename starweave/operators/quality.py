"""Staging quality rules: quarantine invalid rows and count rule violations.

A staged complaint is loadable when, in this order of checks, it has

1. ``missing_id``        a complaint_id,
2. ``bad_received_date`` a date_received that parses (see :mod:`starweave.functions.dates`),
3. ``bad_sent_date``     a date_sent_to_company that is absent or parses,
4. ``missing_required``  non-blank company, product, issue and company_response,
5. ``too_wide``          every text within its declared width (trailing spaces not counted).

Each quarantined row carries the first rule it breaks.  The checks are row-local expressions,
so splitting a batch needs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.dates import date_form, parse_day
from starweave.functions.text import is_blank, trimmed_length
from starweave.schemas import REQUIRED_TEXT, STAGING_COLUMNS, STAGING_WIDTHS

REASONS = ["missing_id", "bad_received_date", "bad_sent_date", "missing_required", "too_wide"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def too_wide(c: str, width: int) -> Column:
    """True when the text is longer than ``width`` characters after trailing spaces go."""
    return F.coalesce(trimmed_length(c) > width, F.lit(False))


def quarantine_reason(widths: dict[str, int] = STAGING_WIDTHS) -> Column:
    """The first rule a staged row breaks, or NULL for a loadable row."""
    received = parse_day("date_received")
    # One comparison for all widths: Java doesn't compile methods of over 8000 bytes, and a comparison
    # for each column would make the generated one longer.
    excess = F.greatest(F.lit(0), *[trimmed_length(c) - w for c, w in widths.items()])
    return (
        F.when(F.col("complaint_id").isNull(), F.lit("missing_id"))
        .when(received.isNull(), F.lit("bad_received_date"))
        .when(~is_blank("date_sent_to_company") & parse_day("date_sent_to_company").isNull(), F.lit("bad_sent_date"))
        .when(_any([is_blank(c) for c in REQUIRED_TEXT]), F.lit("missing_required"))
        .when(excess > 0, F.lit("too_wide"))
    )


def check_staging(staged: DataFrame) -> DataFrame:
    """Staged rows plus ``reason`` (NULL when valid) and the parsed ``received`` and ``sent``
    days.  Extra input columns (batch number, row identity) are kept."""
    return staged.select(
        "*",
        quarantine_reason().alias("reason"),
        parse_day("date_received").alias("received"),
        parse_day("date_sent_to_company").alias("sent"),
    )


def valid_rows(staged: DataFrame) -> DataFrame:
    """Loadable rows with their parsed ``received`` and ``sent`` days."""
    return check_staging(staged).where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(staged: DataFrame) -> DataFrame:
    """Rows set aside: the twenty staging columns unchanged plus ``reason``."""
    extra = [c for c in staged.columns if c not in STAGING_COLUMNS and not c.startswith("_")]
    return (
        check_staging(staged)
        .where(F.col("reason").isNotNull())
        .select(*STAGING_COLUMNS, "reason", *extra)
    )


def rule_violations(staged: DataFrame, widths: dict[str, int] = STAGING_WIDTHS) -> DataFrame:
    """Per (rule, column), how many rows break it; each rule counted on its own.

    Rules: ``not_null`` (NULL or blank-only in a required column), ``width`` (too wide) and
    ``date`` (present but unparsable date text).  One aggregation pass; rows with no violation
    are omitted.
    """
    checks: list[tuple[str, str, Column]] = [("not_null", "complaint_id", F.col("complaint_id").isNull())]
    for c in ["date_received", "company", "product", "issue", "company_response"]:
        checks.append(("not_null", c, is_blank(c)))
    for c, w in widths.items():
        checks.append(("width", c, too_wide(c, w)))
    for c in ["date_received", "date_sent_to_company"]:
        checks.append(("date", c, date_form(c) == "invalid"))
    counts = staged.agg(*[F.count_if(cond).alias(f"{rule}|{col}") for rule, col, cond in checks])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"`{rule}|{col}`").alias("violations"))
                    for rule, col, _ in checks
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked.where(F.col("violations") > 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same rules written as SQL over a table of staged rows; the jobs' reference queries are
# built from these fragments.


def sql_parse_day(col: str) -> str:
    """SQL for the day a staged date text stands for (NULL if absent or invalid)."""
    t = f"trim({col}, ' ')"
    mdy = r"'^(\d{1,2})/(\d{1,2})/(\d{4})$'"
    iso_of_mdy = (
        f"regexp_extract({t}, {mdy}, 3) || '-' || lpad(regexp_extract({t}, {mdy}, 1), 2, '0') || '-' "
        f"|| lpad(regexp_extract({t}, {mdy}, 2), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({t} AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_cast({iso_of_mdy} AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{8}}') THEN try_cast(substr({t}, 1, 4) || '-' || substr({t}, 5, 2) || '-' || substr({t}, 7, 2) AS DATE) END)"
    )


def sql_blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}, ' ') = '')"


def sql_date_form(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN {sql_blank(col)} THEN 'absent' WHEN {sql_parse_day(col)} IS NULL THEN 'invalid' "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN 'iso' "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN 'mdy' ELSE 'compact' END)"
    )


def sql_too_wide(col: str, width: int) -> str:
    return f"coalesce(length(rtrim({col}, ' ')) > {width}, false)"


SQL_QUARANTINE_REASON = (
    "(CASE WHEN complaint_id IS NULL THEN 'missing_id' "
    f"WHEN {sql_parse_day('date_received')} IS NULL THEN 'bad_received_date' "
    f"WHEN NOT {sql_blank('date_sent_to_company')} AND {sql_parse_day('date_sent_to_company')} IS NULL THEN 'bad_sent_date' "
    f"WHEN {' OR '.join(sql_blank(c) for c in REQUIRED_TEXT)} THEN 'missing_required' "
    f"WHEN {' OR '.join(sql_too_wide(c, w) for c, w in STAGING_WIDTHS.items())} THEN 'too_wide' END)"
)


def sql_checked(source: str) -> str:
    """SQL: staged rows of ``source`` with reason, received and sent."""
    return (
        f"SELECT *, {SQL_QUARANTINE_REASON} AS reason, {sql_parse_day('date_received')} AS received, "
        f"{sql_parse_day('date_sent_to_company')} AS sent FROM {source}"
    )


def sql_valid(source: str) -> str:
    """SQL: loadable rows of ``source`` with parsed received and sent days."""
    return f"SELECT * EXCLUDE (reason) FROM ({sql_checked(source)}) WHERE reason IS NULL"


# Both landed tables with batch_no (0 for the initial table).
SQL_ALL_BATCHES = (
    f"SELECT {', '.join(STAGING_COLUMNS)}, 0 AS batch_no FROM complaints_initial "
    f"UNION ALL SELECT {', '.join(STAGING_COLUMNS)}, batch_no FROM complaints_delta"
)
# Valid rows of every batch: the input of the staged-complaint reports.
SQL_REPORT_INPUT = sql_valid(f"({SQL_ALL_BATCHES})")
SQL_VALID_INITIAL = sql_valid("complaints_initial")

QUARANTINE_STAGING_SQL = f"SELECT {', '.join(STAGING_COLUMNS)}, reason FROM ({sql_checked('complaints_initial')}) WHERE reason IS NOT NULL"
QUARANTINE_SUMMARY_SQL = f"SELECT CAST(batch_no AS INT) AS batch_no, reason, count(*) AS rows FROM ({sql_checked(f'({SQL_ALL_BATCHES})')}) WHERE reason IS NOT NULL GROUP BY ALL"


def _validate_staging_sql() -> str:
    parts = ["SELECT 'not_null' AS rule, 'complaint_id' AS column_name, count_if(complaint_id IS NULL) AS violations FROM complaints_initial"]
    for c in ["date_received", "company", "product", "issue", "company_response"]:
        parts.append(f"SELECT 'not_null', '{c}', count_if({sql_blank(c)}) FROM complaints_initial")
    for c, w in STAGING_WIDTHS.items():
        parts.append(f"SELECT 'width', '{c}', count_if({sql_too_wide(c, w)}) FROM complaints_initial")
    for c in ["date_received", "date_sent_to_company"]:
        parts.append(f"SELECT 'date', '{c}', count_if({sql_date_form(c)} = 'invalid') FROM complaints_initial")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE violations > 0"


VALIDATE_STAGING_SQL = _validate_staging_sql()
