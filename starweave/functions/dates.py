"""Date expressions: parsing the staged date texts and the calendar attributes.

Staged dates are text in three forms, recognised after trimming blanks:

* ``iso``      ``yyyy-MM-dd``
* ``mdy``      ``M/d/yyyy`` (one or two digit month and day)
* ``compact``  ``yyyyMMdd``

The day must exist (2019-02-29 does not parse).  NULL, '' and blank-only texts are ``absent``;
anything else is ``invalid``.  Everything is a JVM-side expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """The calendar day a staged date text stands for, or NULL if absent or invalid.

    An anchored pattern recognises the form.  The other two forms are put in ISO order, as a cast
    reads dates much faster than a date pattern does; it gives NULL for days that do not exist."""
    t = F.trim(_col(c))
    mdy = F.concat_ws("-", F.substring_index(t, "/", -1), F.substring_index(t, "/", 2))
    compact = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return (
        F.when(t.rlike(ISO_PATTERN), t)
        .when(t.rlike(MDY_PATTERN), F.translate(mdy, "/", "-"))
        .when(t.rlike(COMPACT_PATTERN), compact)
        .try_cast("date")
    )


def date_form(c: str | Column) -> Column:
    """'absent', 'iso', 'mdy', 'compact' or 'invalid' for a staged date text."""
    c = _col(c)
    t = F.trim(c)
    day = parse_day(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit("absent"))
        .when(day.isNull(), F.lit("invalid"))
        .when(t.rlike(ISO_PATTERN), F.lit("iso"))
        .when(t.rlike(MDY_PATTERN), F.lit("mdy"))
        .otherwise(F.lit("compact"))
    )


def date_key(d: str | Column) -> Column:
    """The integer key yyyymmdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def later_of(a: str | Column, b: str | Column) -> Column:
    """``CASE WHEN a >= b THEN a ELSE b END``: the second value whenever either is NULL.

    Unlike ``greatest``, which skips NULLs, this keeps the strict two-valued form.
    """
    a, b = _col(a), _col(b)
    return F.when(a >= b, a).otherwise(b)


def calendar_columns(day: str | Column) -> list[Column]:
    """The seven calendar attributes of a day, with English names and the declared types."""
    d = _col(day)
    return [
        date_key(d).alias("date_key"),
        d.cast("date").alias("date"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month"),
        F.month(d).cast("tinyint").alias("month_num"),
        F.quarter(d).cast("string").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
    ]
