"""Price versions, past reports, stored quantiles, complete days, dry spells and delivered text.  Rows here are made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.operators import benchmarks, history, nodes, prices
from tidemark.session import new_workspace
from tidemark.sources import delivered_text, tables
from tidemark.streaming import completeness

TYPED = ("trading_date date, trading_period int, poc string, price_nzd_mwh double, source_file string, "
         "ingested_at timestamp")
JUNE = dt.date(2024, 6, 1)


def load(day):
    return dt.datetime(2025, 1, day)


def test_each_load_starts_a_version(spark):
    rows = [(JUNE, 1, "QQZ0110", 5.0, "/a", load(1)), (JUNE, 1, "QQZ0110", 7.0, "/b", load(1)),
            (JUNE, 1, "QQZ0110", 7.0, "/b", load(1)), (JUNE, 1, "QQZ0110", 7.0, "/a", load(4)),
            (JUNE, 1, "QQZ0110", -2.0, "/c", load(9)), (JUNE, 2, "QQZ0110", 1.0, "/a", load(4))]
    valid = spark.createDataFrame(rows, TYPED)
    versions = history.price_versions(valid)
    # The session's zone is UTC, the test's own may differ, so spans are compared as days.
    spans = versions.selectExpr("trading_period", "price_nzd_mwh", "source_file", "known_from", "known_until").collect()
    assert sorted((r[0], r[1], r[2], r[3].day, r[4] and r[4].day) for r in spans if r[0] == 1) == [
        (1, -2.0, "/c", 9, None), (1, 7.0, "/a", 4, 9), (1, 7.0, "/b", 1, 4)]
    current = versions.where("known_until IS NULL").select(*prices.PRICE_KEY, "price_nzd_mwh").collect()
    latest = prices.latest_per_key(valid).select(*prices.PRICE_KEY, "price_nzd_mwh").collect()
    assert sorted(map(tuple, current)) == sorted(map(tuple, latest))


def test_dry_spells_end_at_normal_days_only(spark):
    day = lambda n: dt.date(2024, 6, n)
    # 3 June is missing and 4 June unknown: neither ends the spell.  70 itself isn't low.
    national = spark.createDataFrame(
        [(day(1), 69.0), (day(2), 60.5), (day(4), None), (day(5), 65.0), (day(6), 70.0), (day(7), 10.0)],
        "date date, pct_of_mean double")
    daily = spark.createDataFrame(
        [(day(1), "QNA2201", 100.0), (day(3), "QNA2201", 200.0), (day(5), "QSB2201", 170.0), (day(6), "QNA2201", 999.0)],
        "trading_date date, poc string, avg_price double")
    got = {tuple(r) for r in history.dry_spells(national, daily).collect()}
    assert got == {(day(1), day(5), 3, 60.5, 150.0, 170.0, -20.0), (day(7), day(7), 1, 10.0, None, None, None)}
    assert history.dry_spells(national.where("pct_of_mean > 100"), daily).count() == 0


def test_text_is_loaded_only_under_the_expected_header(spark):
    header = "TradingDate,TradingPeriod,PointOfConnection,DollarsPerMegawattHour"
    files = spark.createDataFrame([
        ("/good", f"\ufeff\r\n  \r\n{header}\r\n2024-06-01,1, QQZ0110 ,5\r\n\r\n\"a,b\",,\"\"\r\n2024-06-01,1, QQZ0110 ,5,x,y\n", load(1)),
        ("/quoted", '"TradingDate",TradingPeriod,PointOfConnection,DollarsPerMegawattHour\nD,P,N,V', load(2)),
        ("/swapped", "TradingPeriod,TradingDate,PointOfConnection,DollarsPerMegawattHour\n1,2,3,4", load(3)),
        ("/longer", f"{header},\n1,2,3,4", load(3)), ("/case", f"{header.lower()}\n1,2,3,4", load(3)),
        ("/empty", "", load(3)), ("/only-header", header, load(3))],
        "file_path string, content string, delivered_at timestamp")
    got = sorted((tuple(r)[:5] for r in delivered_text.delivered_prices(files).collect()), key=str)
    assert got == sorted([("2024-06-01", "1", " QQZ0110 ", "5", "/good")] * 2 + [
        ("a,b", None, None, None, "/good"), ("D", "P", "N", "V", "/quoted")], key=str)
    aside = {r.file_path: r.header for r in delivered_text.files_set_aside(files).collect()}
    assert set(aside) == {"/swapped", "/longer", "/case", "/empty"} and aside["/longer"] == header + "," and aside["/empty"] is None


def test_recovered_files_are_read_by_name(spark):
    files = spark.createDataFrame([
        ("/swapped", 'TradingPeriod,"tradingdate ",PointOfConnection,DollarsPerMWh,Extra\r\n1,2024-06-01,N,"1,000.5",x\n2,,N', load(1)),
        ("/bare", "2024-06-01,1,N,5\n2024-06-01,2,N,6,7", load(2)), ("/impossible", "2024-06-31,1,N,5", load(3)),
        ("/twice", "TradingDate,TradingPeriod,PointOfConnection,DollarsPerMWh,DollarsPerMegawattHour\n1,2,3,4,5", load(3)),
        ("/short", "TradingDate,TradingPeriod,PointOfConnection\n1,2,3", load(3)), ("/empty", " \n", load(3)),
        ("/expected", "TradingDate,TradingPeriod,PointOfConnection,DollarsPerMegawattHour\n1,2,3,4", load(3))],
        "file_path string, content string, delivered_at timestamp")
    got = sorted((tuple(r)[:5] for r in delivered_text.recovered_prices(files).collect()), key=str)
    assert got == sorted([("2024-06-01", "1", "N", "1,000.5", "/swapped"), (None, "2", "N", None, "/swapped"),
                          ("2024-06-01", "1", "N", "5", "/bare"), ("2024-06-01", "2", "N", "6", "/bare")], key=str)
    assert {r.file_path: r.reason for r in delivered_text.unrecovered_files(files).collect()} == {
        "/impossible": "missing: TradingDate, TradingPeriod, PointOfConnection, DollarsPerMegawattHour",
        "/twice": "repeated: DollarsPerMegawattHour", "/short": "missing: DollarsPerMegawattHour", "/empty": "no lines"}


def test_past_reports_equal_those_from_the_rows_known_then(spark, sf001):
    raw = tables.price_rows(spark, sf001)
    got = history.monthly_prices_as_known(raw).collect()
    times = sorted({r.known_at for r in got})
    assert len(times) == raw.select("_ingested_at").distinct().count()

    def rounded(rows):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in rows)

    for at in (times[0], times[len(times) // 2], times[-1]):
        known = prices.clean_prices(raw.where(F.col("_ingested_at") <= F.lit(at)))
        report = benchmarks.monthly_reference(benchmarks.daily_reference(known)).collect()
        assert rounded(r[1:] for r in got if r.known_at == at) == rounded(report)


def test_quantiles_from_summaries_stay_within_their_error(spark, sf001):
    clean = prices.clean_prices(tables.price_rows(spark, sf001)).persist()
    groups = {}
    for r in clean.select("poc", F.year("trading_date").alias("year"), "price_nzd_mwh").collect():
        for scope in (r.poc, "ALL"):
            groups.setdefault((scope, r.year), []).append(r.price_nzd_mwh)
    got = nodes.yearly_quantiles(nodes.price_summaries(clean)).collect()
    assert {(r.scope, r.year): r.periods for r in got} == {key: len(group) for key, group in groups.items()}
    for r in got:
        group = sorted(groups[r.scope, r.year])
        n = len(group)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert value in group and group[low - 1] <= value <= group[high - 1], r


def test_a_day_is_reported_with_the_batch_that_completes_it(spark):
    ws = new_workspace(spark, "test-days")
    raw = ("TradingDate string, TradingPeriod string, PointOfConnection string, DollarsPerMegawattHour string, "
           "_source_file string, _ingested_at timestamp")
    day = lambda date, periods, at, node="QQZ0110": [(date, str(p), node, "5", "/p", load(at)) for p in periods]
    # Clocks go forward on 24 September 2023 and back on 7 April 2024.
    batches = [
        day("2023-09-24", range(1, 46), 1) + day("2024-04-07", range(1, 49), 1) + day("2024-04-08", range(1, 49), 1, "QQZ0220"),
        day("2023-09-24", range(40, 51), 2) + day("2024-04-08", range(1, 48), 2) + day("2024-04-08", range(1, 49), 2, "QQZ0220"),
        day("2024-04-07", [49, 50], 3) + day("2024-04-08", [49], 3) + [("2024-04-08", "48", "QQZ0110", "n/a", "/p", load(3))]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, raw).write.mode("append").parquet(f"{ws}/raw")
        for _ in range(2):
            completeness.follow_completed_days(spark, f"{ws}/raw", f"{ws}/days", f"{ws}/ck")
        found = spark.read.schema(completeness.COMPLETED_SCHEMA).parquet(f"{ws}/days").collect()
        seen.append(sorted((r.poc[3:], str(r.trading_date), r.periods, r.started_at.day, r.completed_at.day) for r in found))
    assert seen[0] == [("0220", "2024-04-08", 48, 1, 1)]
    assert seen[1] == sorted([*seen[0], ("0110", "2023-09-24", 46, 1, 2)])
    assert seen[2] == sorted([*seen[1], ("0110", "2024-04-07", 50, 1, 3)])


def test_days_are_followed_in_one_state_for_each_month(spark):
    ws = new_workspace(spark, "test-month-state")
    raw = ("TradingDate string, TradingPeriod string, PointOfConnection string, DollarsPerMegawattHour string, "
           "_source_file string, _ingested_at timestamp")
    # Made-up prices of three days in two months.
    rows = [(date, str(p), "QQZ0110", "5", "/p", load(1)) for date in ("2024-05-30", "2024-05-31", "2024-06-01") for p in range(1, 49)]
    spark.createDataFrame(rows, raw).write.parquet(f"{ws}/raw")
    completeness.follow_completed_days(spark, f"{ws}/raw", f"{ws}/days", f"{ws}/ck")
    found = spark.read.schema(completeness.COMPLETED_SCHEMA).parquet(f"{ws}/days").collect()
    assert sorted(str(r.trading_date) for r in found) == ["2024-05-30", "2024-05-31", "2024-06-01"]
    assert spark.read.format("statestore").load(f"{ws}/ck").count() == 2
