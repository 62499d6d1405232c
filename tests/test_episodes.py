"""Spikes, revisions and availability on made-up prices with results worked out by hand."""

import datetime as dt

from tidemark.operators import episodes, prices

RAW = ("TradingDate string, TradingPeriod string, PointOfConnection string, "
       "DollarsPerMegawattHour string, _source_file string, _ingested_at timestamp")


def raw(spark, rows):
    load = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(d, str(p), node, str(x), f"/f{n}", load(n)) for d, p, node, x, n in rows], RAW)


def test_spikes_run_over_midnight_and_end_at_gaps(spark):
    rows = [("2024-06-01", 47, "QQZ0110", 500, 1), ("2024-06-01", 48, "QQZ0110", 600, 1), ("2024-06-02", 1, "QQZ0110", 900, 1),
            ("2024-06-02", 3, "QQZ0110", 700, 1), ("2024-06-02", 1, "QQY0110", 501, 1)]
    got = {(r.poc, str(r.start_nz)): (r.periods, r.avg_price, r.max_price)
           for r in episodes.spike_episodes(prices.clean_prices(raw(spark, rows))).collect()}
    assert got == {("QQZ0110", "2024-06-01 23:30:00"): (2, 750.0, 900.0), ("QQZ0110", "2024-06-02 01:00:00"): (1, 700.0, 700.0),
                   ("QQY0110", "2024-06-02 00:00:00"): (1, 501.0, 501.0)}


def test_revisions_move_the_mean_of_daily_means(spark):
    rows = [("2024-06-01", 1, "QNA2201", 10, 1), ("2024-06-01", 2, "QNA2201", 30, 1), ("2024-06-02", 1, "QNA2201", 40, 1),
            ("2024-06-02", 1, "QNA2201", 60, 3), ("2024-06-02", 1, "QNA2201", 50, 2), ("2024-06-02", 1, "QQZ0110", 1, 1)]
    got = episodes.revision_impact(prices.valid_prices(spark.createDataFrame(
        [(d, str(p), node, str(x), f"/f{n}", dt.datetime(2025, 1, n)) for d, p, node, x, n in rows], RAW))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 6, 1), "QNA2201", 30.0, 40.0, 10.0, 1)]


def test_availability_counts_whole_days(spark):
    # 7 April 2024 has 50 periods; 8 April has no price at all.
    rows = [("2024-04-07", p, "QQZ0110", 1, 1) for p in range(1, 51)] + [("2024-04-07", p, "QQY0110", 1, 1) for p in range(1, 49)]
    rows += [("2024-04-09", p, "QQZ0110", 1, 1) for p in range(3, 51)] + [("2024-04-09", 1, "QQX0110", 1, 1)]
    listed = spark.createDataFrame([("QQZ0110",), ("QQY0110",), ("QQW0110",)], "poc string")
    got = {r.trading_date.day: tuple(r)[1:] for r in episodes.node_availability(prices.clean_prices(raw(spark, rows)), listed).collect()}
    assert got == {7: (1, 1, 1, 0), 8: (0, 0, 3, 0), 9: (0, 1, 2, 1)}
