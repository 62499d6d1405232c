"""Calendar labels: seasons, months and time-of-day buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import as_col


def season(date: str | Column) -> Column:
    """Southern-hemisphere season of a date's month."""
    m = F.month(as_col(date))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Summer"))
        .when(m.isin(3, 4, 5), F.lit("Autumn"))
        .when(m.isin(6, 7, 8), F.lit("Winter"))
        .otherwise(F.lit("Spring"))
    )


def month_start(date: str | Column) -> Column:
    """First day of the date's month, as DATE."""
    return F.trunc(as_col(date), "month")


def clock_bucket(ts: str | Column, minutes: int = 30) -> Column:
    """Wall clock floored to a bucket of ``minutes``, written HH:MM."""
    t = as_col(ts)
    start = F.floor((F.hour(t) * 60 + F.minute(t)) / minutes).cast("int") * minutes
    return F.format_string("%02d:%02d", (start / 60).cast("int"), start % 60)
