"""Calendar dimension: date bounds, day spine, calendar rows and delta extension.

The calendar has one row per day, keyed by ``yyyymmdd``.  A batch needs the days from its
earliest received day to the later of its latest received and latest sent day.  Bounds are one
aggregate over the batch; the spine is generated from that single row, so its size depends on
the length of the date range, never on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.dates import calendar_columns


def date_bounds(valid: DataFrame, received: str = "received", sent: str = "sent") -> DataFrame:
    """One row (lo, hi): lo is the earliest received day; hi the later of the latest received
    and the latest sent day, ignoring absent sent days.  Both NULL for an empty batch."""
    hi_received = F.max(received)
    hi_sent = F.max(sent)
    return valid.agg(F.min(received).alias("lo"), F.greatest(hi_received, hi_sent).alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from lo to hi, both included (no rows for NULL bounds)."""
    return bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def build_calendar(days: DataFrame, day: str = "day") -> DataFrame:
    """The calendar row of each day."""
    return days.select(*calendar_columns(day))


def missing_days(calendar: DataFrame, days: DataFrame, day: str = "day") -> DataFrame:
    """Days of ``days`` that the calendar lacks (the calendar side is broadcast; its size is the
    number of days covered)."""
    have = calendar.select(F.col("date").alias(day))
    return days.join(F.broadcast(have), day, "left_anti")


def extend_calendar(calendar: DataFrame, valid: DataFrame) -> DataFrame:
    """Calendar rows to append for a batch: the days in the batch's own range not yet present."""
    return build_calendar(missing_days(calendar, date_spine(date_bounds(valid))))


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Maximal runs of days missing between the calendar's first and last day.

    Each present day is compared with the next present day (a window over the calendar, whose
    size is the number of days); a jump of more than one day is a gap.
    """
    w = Window.orderBy("date")
    nxt = calendar.select("date", F.lead("date").over(w).alias("next"))
    return nxt.where(F.datediff("next", "date") > 1).select(
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "date") - 1).cast("int").alias("days"),
    )
