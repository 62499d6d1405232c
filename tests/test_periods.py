"""Trading periods to instants and wall clocks, across daylight-saving changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.periods import day_periods, utc_date
from tidemark.operators.prices import add_interval_times

UTC = dt.timezone.utc


def _times(spark, rows):
    df = spark.createDataFrame(rows, "trading_date date, trading_period int")
    out = add_interval_times(df).select(
        "trading_date", "trading_period",
        F.unix_seconds("interval_start_utc").alias("utc_s"),
        F.date_format("interval_start_nz", "HH:mm").alias("local"))
    return {(r.trading_date.isoformat(), r.trading_period): (r.utc_s, r.local) for r in out.collect()}


CASES = [
    ("2025-07-01", 1, "00:00"), ("2025-07-01", 48, "23:30"),
    ("2025-09-28", 4, "01:30"), ("2025-09-28", 5, "03:00"), ("2025-09-28", 46, "23:30"),
    ("2025-04-06", 5, "02:00"), ("2025-04-06", 7, "02:00"), ("2025-04-06", 50, "23:30"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Auckland"])
def test_wall_clock_and_instant_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _times(spark, [(dt.date.fromisoformat(d), p) for d, p, _ in CASES])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for d, p, local in CASES:
        assert got[(d, p)][1] == local, (d, p)
    first = dt.datetime(2025, 6, 30, 12, 0, tzinfo=UTC).timestamp()
    assert got[("2025-07-01", 1)][0] == first
    assert got[("2025-04-06", 7)][0] - got[("2025-04-06", 5)][0] == 3600


def test_consecutive_periods_are_a_period_apart(spark):
    rows = [(dt.date(2025, 4, 6), p) for p in range(1, 51)] + \
           [(dt.date(2025, 9, 28), p) for p in range(1, 47)]
    got = _times(spark, rows)
    for day, n in (("2025-04-06", 50), ("2025-09-28", 46)):
        starts = [got[(day, p)][0] for p in range(1, n + 1)]
        assert all(b - a == 1800 for a, b in zip(starts, starts[1:]))
    # Period 46 of the short day ends where the next day begins.
    nxt = _times(spark, [(dt.date(2025, 9, 29), 1)])[("2025-09-29", 1)][0]
    assert got[("2025-09-28", 46)][0] + 1800 == nxt


def test_period_past_day_end_runs_into_next_day(spark):
    got = _times(spark, [(dt.date(2025, 7, 1), 49), (dt.date(2025, 7, 2), 1)])
    assert got[("2025-07-01", 49)] == got[("2025-07-02", 1)]


def test_day_lengths(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 6),), (dt.date(2025, 9, 28),),
                                (dt.date(2025, 7, 1),), (dt.date(2024, 2, 29),)], "d date")
    got = {r.d.isoformat(): r.n for r in
           df.select("d", day_periods("d", "Pacific/Auckland", 1800).alias("n")).collect()}
    assert got == {"2025-04-06": 50, "2025-09-28": 46, "2025-07-01": 48, "2024-02-29": 48}


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=UTC),)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2025, 1, 1)
