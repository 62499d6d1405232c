"""Trading periods as instants and wall clocks.

A trading day starts at local midnight and is cut into fixed-length periods
of elapsed time, so it has 46 periods when clocks go forward and 50 when they
go back.  Every step names the zone; nothing depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import as_col

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS


def local_midnight(date: str | Column, zone: str) -> Column:
    """Instant (TIMESTAMP) at which the local date begins in ``zone``."""
    midnight_utc = F.timestamp_micros(F.unix_date(as_col(date)).cast("long") * DAY_MICROS)
    return F.to_utc_timestamp(midnight_utc, zone)


def period_start(date: str | Column, period: str | Column, zone: str, period_seconds: int) -> Column:
    """Instant at which the 1-based period of the local date starts."""
    offset = (as_col(period).cast("long") - 1) * (period_seconds * MICROS)
    return F.timestamp_micros(F.unix_micros(local_midnight(date, zone)) + offset)


def period_start_wall_clock(date: str | Column, period: str | Column, zone: str,
                            period_seconds: int) -> Column:
    """Local wall clock (TIMESTAMP_NTZ) at the start of the period.

    The start's clock reading in the zone is counted from a zone-free epoch.
    Unlike ``convert_timezone``, this looks the zone up once, not for every row.
    """
    clock = F.unix_micros(F.from_utc_timestamp(period_start(date, period, zone, period_seconds), zone))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr("INTERVAL '0.000001' SECOND") * clock


def day_periods(date: str | Column, zone: str, period_seconds: int) -> Column:
    """Number of periods in the local day: its length divided by the period."""
    d = as_col(date)
    start = F.unix_seconds(local_midnight(d, zone))
    end = F.unix_seconds(local_midnight(F.date_add(d, 1), zone))
    return ((end - start) / F.lit(period_seconds)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))
