"""Analytics without exact SQL, and small edge cases."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.operators import benchmarks, nodes
from tidemark.plans import batch


def test_monthly_quantiles_within_rank_error(spark, sf001):
    clean = batch.clean_prices(spark, sf001)
    approx = {(r.poc, r.month): r for r in nodes.monthly_quantiles(clean).collect()}
    groups = (clean.groupBy("poc", F.trunc("trading_date", "month").alias("month"))
              .agg(F.sort_array(F.collect_list("price_nzd_mwh")).alias("v")).collect())
    assert len(groups) == len(approx)
    for g in groups:
        v, n = g.v, len(g.v)
        r = approx[(g.poc, g.month)]
        assert r.periods == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got <= hi and got in v


def _daily(spark, rows):
    return spark.createDataFrame(rows, "trading_date date, poc string, avg_price double, "
                                       "max_price double, spike_periods long")


def test_month_with_one_benchmark_missing(spark):
    d = dt.date(2025, 1, 5)
    daily = _daily(spark, [(d, "QNA2201", 100.0, 600.0, 2), (dt.date(2025, 2, 1), "QSB2201", 50.0, 60.0, 0),
                           (dt.date(2025, 2, 1), "QNA2201", 80.0, 90.0, 0)])
    monthly = {r.month: r for r in benchmarks.monthly_reference(daily).collect()}
    jan = monthly[dt.date(2025, 1, 1)]
    assert jan.qsb2201_price is None and jan.qsb2201_spikes is None and jan.north_south_spread is None
    assert monthly[dt.date(2025, 2, 1)].north_south_spread == 30.0
    gaps = benchmarks.incomplete_months(benchmarks.monthly_reference(daily), daily).collect()
    assert [(g.month, g.missing_node, g.present_days) for g in gaps] == [(dt.date(2025, 1, 1), "QSB2201", 1)]


def test_spike_threshold_is_strict(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    clean = spark.createDataFrame(
        [(dt.date(2025, 7, 1), p, "QNA2201", price, "f", ts) for p, price in ((1, 500.0), (2, 500.01), (3, -5.0))],
        "trading_date date, trading_period int, poc string, price_nzd_mwh double, source_file string, "
        "ingested_at timestamp")
    r = benchmarks.daily_reference(clean).first()
    assert (r.spike_periods, r.periods, r.node, r.p95_price) == (1, 3, "North benchmark", 500.01)
