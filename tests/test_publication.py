"""Gate, publication by name and refresh by month; prices, lakes and grid points are made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quality
from tidemark.plans import corrections, pipeline, publication
from tidemark.session import new_workspace

RAW = ("TradingDate string, TradingPeriod string, PointOfConnection string, DollarsPerMegawattHour string, "
       "_source_file string, _ingested_at timestamp")
LAKES = "site_code string, date date, lake_level_m double, storage_mm3 double, quality_code int, lake string, scheme string, island string"
GRID = "poc string, island string, zone string, region string, description string, nztm_easting double, nztm_northing double"


def day_of(day, price, file, load, periods=48):
    at = dt.datetime(2026, 2, load, tzinfo=dt.timezone.utc)
    return [(day, str(p), node, str(price + p + extra), file, at) for p in range(1, periods + 1)
            for node, extra in (("QNA2201", 0), ("QSB2201", 5), ("QQZ0110", -3))]


FIRST = [*day_of("2025-09-02", 10, "/p/09", 1), *day_of("2025-10-02", 20, "/p/10", 1), *day_of("2025-08-02", 600, "/p/08", 1)]


@pytest.fixture
def layout(spark):
    made = pipeline.Layout(new_workspace(spark, "test-publication"))
    lakes = [("QQA", dt.date(2025, m, 2), 1.0, 100.0 + m, 1, None, None, None) for m in (8, 9, 10, 11)]
    spark.createDataFrame(lakes, LAKES).write.parquet(made.lake_storage)
    spark.createDataFrame([("QQZ0110", "NI", "Z", "R", "D", 1.0, 2.0)], GRID).write.parquet(made.grid_points)
    return made


def arrive(spark, layout, rows):
    spark.createDataFrame(rows, RAW).write.mode("append").parquet(layout.raw_prices)
    pipeline.update_prices(spark, layout)


def contents(table):
    return sorted(map(str, table.collect()))


def gold(spark, layout):
    return {name: contents(pipeline.read_gold(spark, layout, name)) for name in pipeline.GOLD_TABLES}


def built_anew(spark, layout):
    """All six tables as a deployment builds them that has the same clean tables but never built any."""
    other = pipeline.Layout(new_workspace(spark, "test-anew"))
    for name in ("clean_prices", "lake_storage", "grid_points"):
        spark.read.parquet(getattr(layout, name)).write.parquet(getattr(other, name))
    pipeline.refresh_gold(spark, other)
    return gold(spark, other)


def test_failed_gate_leaves_the_named_tables(spark, layout):
    database = f"test_{uuid.uuid4().hex}"
    arrive(spark, layout, FIRST)
    pipeline.publish_gold(spark, layout, database=database)
    named = {name: contents(spark.table(f"{database}.{name}")) for name in pipeline.GOLD_TABLES}
    assert named == gold(spark, layout) == built_anew(spark, layout)
    assert {t.name: t.description for t in spark.catalog.listTables(database) if not t.isTemporary} == pipeline.GOLD_TABLES

    arrive(spark, layout, day_of("2025-11-02", 30, "/p/11", 3, periods=47))
    with pytest.raises(quality.QualityGateError, match="odd_period_counts"):
        pipeline.publish_gold(spark, layout, database=database)
    assert {name: contents(spark.table(f"{database}.{name}")) for name in pipeline.GOLD_TABLES} == named == gold(spark, layout)

    with pytest.warns(UserWarning, match="odd_period_counts"):
        pipeline.publish_gold(spark, layout, warn_only=True, database=database)
    assert spark.read.parquet(layout.path("report", "gate")).first().failed_checks == ["odd_period_counts"]
    now = {name: contents(spark.table(f"{database}.{name}")) for name in pipeline.GOLD_TABLES}
    assert now == built_anew(spark, layout) and now != named


def test_tables_are_switched_once_all_are_written(spark):
    root, database = new_workspace(spark, "test-switch"), f"test_{uuid.uuid4().hex}"
    assert not publication.switch(spark, {"a": "A", "b": "B"}, root, database)
    publication.publish(spark, {"a": spark.range(1), "b": spark.range(1)}, {"a": "A", "b": "B"}, root, database)
    with pytest.raises(Exception, match="no_such"):
        publication.publish(spark, {"a": spark.range(2), "b": spark.range(2).selectExpr("raise_error('no_such') AS id")},
                            {"a": "A", "b": "B"}, root, database)
    publication.switch(spark, {"a": "A", "b": "B"}, root, database)
    assert [spark.table(f"{database}.{t}").count() for t in "ab"] == [1, 1]
    with pytest.raises(ValueError, match="other columns"):
        publication.publish(spark, {"a": spark.range(2).selectExpr("id AS other")}, {"a": "A"}, root, database)


def test_only_changed_months_are_rewritten(spark, layout):
    arrive(spark, layout, FIRST)
    assert pipeline.refresh_gold(spark, layout) == set(pipeline.GOLD_TABLES)
    assert pipeline.refresh_gold(spark, layout) == set()

    def files(month):
        return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
                for at, _, names in os.walk(layout.gold("").replace("file:", "")) for name in names if f"trading_month=2025-{month}" in at}

    august, september = files("08"), files("09")
    arrive(spark, layout, day_of("2025-09-02", 50, "/p/09_rev1", 5))
    assert pipeline.refresh_gold(spark, layout) == set(pipeline.GOLD_TABLES) - {"hydro_national"}
    assert august and files("08") == august and not files("09").keys() & september.keys()
    assert gold(spark, layout) == built_anew(spark, layout)

    # An old month touches none of the tables on recent days; a withdrawn file can leave a month empty.
    arrive(spark, layout, day_of("2025-07-02", 1, "/p/07", 6))
    assert pipeline.refresh_gold(spark, layout) == {"daily_reference_prices", "monthly_reference_prices", "price_vs_storage"}
    corrections.withdraw_price_file(spark, "/p/07", layout.raw_prices, layout.withdrawn_files, layout.clean_prices, layout.quarantine,
                                    layout.path("_staging", "w"), log_path=layout.load_log)
    pipeline.refresh_gold(spark, layout)
    assert gold(spark, layout) == built_anew(spark, layout)
    assert pipeline.read_gold(spark, layout, "daily_reference_prices").where(F.month("trading_date") == 7).count() == 0
