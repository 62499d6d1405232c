"""Typing, quality rules, latest version per key and the clean table."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.config import Market
from tidemark.operators import prices, quality

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RAW = ("TradingDate string, TradingPeriod string, PointOfConnection string, "
       "DollarsPerMegawattHour string, _source_file string, _ingested_at timestamp")


def raw(spark, rows):
    # Made-up delivered rows for the tests; prices and codes are invented.
    full = [r + ("/landing/prices/202507_FinalEnergyPrices.csv.gz", T0) if len(r) == 4 else r
            for r in rows]
    return spark.createDataFrame(full, RAW)


def rules_of(spark, rows):
    out = prices.checked_prices(raw(spark, rows)).collect()
    return [tuple(r.failed_rules) for r in out]


def test_each_rule_alone(spark):
    good = {"day": "2019-03-14", "period": "33", "node": "QQZ0110", "price": "-0.01"}
    broken = {"date_present": {"day": "14.03.2019"}, "period_in_range": {"period": "-4"}, "poc_format": {"node": "QQZ011"},
              "price_present": {"price": "7,5"}, "not_placeholder": {"price": "1e5"}, "price_plausible": {"price": "50000.01"}}
    rows = [tuple((good | change).values()) for change in ({}, *broken.values())]
    assert rules_of(spark, rows) == [(), *((rule,) for rule in broken)]


def test_only_decimal_numerals_are_prices(spark):
    texts = ["5d", "5f", "0x1p3", "1_000", "", " 12.5 ", "+.5", "3.", "2E2", "-Infinity"]
    got = prices.type_prices(raw(spark, [("2019-03-14", "1", "QQZ0110", t) for t in texts])).collect()
    assert [r.price_nzd_mwh for r in got] == [None] * 5 + [12.5, 0.5, 3.0, 200.0, float("-inf")]


def test_quarter_hour_market_keeps_its_periods(spark):
    market = Market(period_seconds=900)
    # An ordinary day, and the day in 2024 on which clocks went back.
    rows = [(day, str(p), "QQZ0110", "1") for day, n in (("2024-02-05", 96), ("2024-04-07", 101)) for p in range(1, n + 1)]
    clean = prices.clean_prices(raw(spark, rows), market)
    assert clean.count() == 96 + 100
    assert quality.strict_period_completeness(clean, market).count() == 0
    assert [(r.extra_periods, r.missing_periods) for r in quality.strict_period_completeness(
        clean.where("trading_period NOT IN (3, 4)").where("trading_date = '2024-02-05'"), market).collect()] == [(0, 2)]


def test_odd_rows(spark):
    rows = [
        ("2025-07-01", None, None, "1"),            # NULL period and node
        ("2025-07-01", "8", "NDA2201", "-100000"),  # placeholder, negative
        ("2025-07-01", "9", "NDA2201", "-10000"),   # bounds are valid
        ("2025-07-01", "10", "NDA2201", "50000"),
        ("2025-07-01", "11", "NDA2201", "NaN"),
        ("2025-07-01", "12", "NDA2201", "Infinity"),
        ("31/02/2015", "1.5", " NDA2201  ", "n/a"),  # several rules at once
        ("2015-02-31", " 3 ", "NDA2201", "1"),       # impossible day
        ("2025", "3", "NDA2201", "1"),               # not yyyy-mm-dd
    ]
    assert rules_of(spark, rows) == [
        ("period_in_range", "poc_format"), ("not_placeholder",), (), (), ("price_plausible",),
        ("price_plausible",), ("date_present", "period_in_range", "price_present"),
        ("date_present",), ("date_present",)]


def test_typed_values(spark):
    rows = [("2025-07-01", " 7 ", " NDA2201  ", "NaN"), ("", "", "", "")]
    got = prices.type_prices(raw(spark, rows)).collect()
    assert got[0].trading_period == 7 and got[0].poc == "NDA2201"
    assert got[0].price_nzd_mwh != got[0].price_nzd_mwh  # NaN
    assert got[1].trading_date is None and got[1].trading_period is None
    assert got[1].poc == "" and got[1].price_nzd_mwh is None


def test_valid_plus_rejected_is_input(spark):
    rows = [("2025-07-01", str(p), "NDA2201", str(p * 1000)) for p in range(0, 60)]
    df = raw(spark, rows)
    valid = prices.valid_prices(df).count()
    rejected = prices.quarantined_prices(df).count()
    assert valid + rejected == len(rows)


def _typed(spark, rows):
    # Made-up typed rows for the tests.
    return spark.createDataFrame(rows, "trading_date date, trading_period int, poc string, "
                                       "price_nzd_mwh double, source_file string, ingested_at timestamp")


def test_later_load_beats_path_and_price(spark):
    day, loads = dt.date(2011, 11, 30), [dt.datetime(2012, m, 9, tzinfo=dt.timezone.utc) for m in (2, 3, 7)]
    # Made-up versions in no order; the last load has the least path and price.
    rows = [(day, 48, "QQZ0110", p, s, loads[i]) for p, s, i in ((8.5, "/z", 1), (1.5, "/a", 2), (9.5, "/y", 0), (1.5, "/a", 2))]
    got = prices.latest_per_key(_typed(spark, rows)).collect()
    assert [(r.price_nzd_mwh, r.ingested_at.month) for r in got] == [(1.5, 7)]


def test_equal_load_times_break_on_path_then_price(spark):
    d = dt.date(2025, 7, 1)
    df = _typed(spark, [(d, 1, "NDA2201", 100.0, "/p/202507.csv.gz", T0),
                        (d, 1, "NDA2201", 50.0, "/p/202507_rev1.csv.gz", T0),
                        (d, 2, "NDA2201", 10.0, "/p/x", T0), (d, 2, "NDA2201", 20.0, "/p/x", T0)])
    got = {r.trading_period: r.price_nzd_mwh for r in prices.latest_per_key(df).collect()}
    assert got == {1: 50.0, 2: 20.0}


def test_invalid_revision_never_displaces_valid_price(spark):
    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = raw(spark, [("2025-07-01", "1", "NDA2201", "80", "/p/a.csv.gz", t1),
                     ("2025-07-01", "1", "NDA2201", "n/a", "/p/a_rev1.csv.gz", t2)])
    clean = prices.clean_prices(df).collect()
    assert [(r.price_nzd_mwh, r.source_file) for r in clean] == [(80.0, "/p/a.csv.gz")]


def test_clean_has_one_row_per_key(spark, sf001):
    from tidemark.plans import batch
    clean = batch.clean_prices(spark, sf001)
    dupes = clean.groupBy("trading_date", "trading_period", "poc").count().where(F.col("count") > 1)
    assert dupes.count() == 0
