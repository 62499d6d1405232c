"""Batch jobs over a data folder of landed raw tables.

Each job takes a SparkSession and the folder that holds ``price_rows``,
``supply_points``, ``lake_storage`` and ``lake_sites`` as Parquet, builds its
plan from the operators, and returns the result lazily.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.names import clean_columns
from tidemark.operators import (benchmarks, dimensions, episodes, forecast, history, lineage, nodes, prices, quality, storage,
                                zones)
from tidemark.session import new_workspace
from tidemark.sources import tables
from tidemark.sources.csv import with_clean_columns
from tidemark.sources.delivered_text import delivered_prices, files_set_aside, recovered_prices, unrecovered_files


# ---------------------------------------------------------------- shared inputs

def raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    return tables.price_rows(spark, folder)


def clean(spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    return prices.clean_prices(raw_prices(spark, folder), market)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return prices.quarantined_prices(raw_prices(spark, folder))


def grid_points(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.resolve_grid_points(with_clean_columns(tables.supply_points(spark, folder)))


def lakes(spark: SparkSession, folder: str) -> DataFrame:
    readings = with_clean_columns(tables.lake_storage(spark, folder))
    sites = with_clean_columns(tables.lake_sites(spark, folder))
    return dimensions.consolidate_lakes(readings, sites)


def daily(spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    return benchmarks.daily_reference(clean(spark, folder, market), market)


def monthly(spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    return benchmarks.monthly_reference(daily(spark, folder, market), market)


def national(spark: SparkSession, folder: str) -> DataFrame:
    return storage.national_storage(lakes(spark, folder))


def pvs(spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    return storage.price_vs_storage(monthly(spark, folder, market), national(spark, folder))


def premium(spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    return benchmarks.node_premium(clean(spark, folder, market), grid_points(spark, folder),
                                   market.recent_since, market)


# ---------------------------------------------------------------- price cleaning

def typed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row with typed, named columns."""
    return prices.type_prices(raw_prices(spark, folder))


def price_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed row with the rules it breaks."""
    return prices.checked_prices(raw_prices(spark, folder))


def quarantined_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected rows, as the quarantine holds them."""
    return quarantine(spark, folder)


def latest_price_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per key: the latest version."""
    return prices.latest_per_key(prices.valid_prices(raw_prices(spark, folder)))


def interval_times(spark: SparkSession, folder: str) -> DataFrame:
    """Instant and wall clock of each valid (date, period)."""
    return prices.interval_times(raw_prices(spark, folder))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The clean price table."""
    return clean(spark, folder)


# ---------------------------------------------------------------- benchmark analytics

def daily_reference_prices(spark: SparkSession, folder: str) -> DataFrame:
    return daily(spark, folder)


def monthly_reference_prices(spark: SparkSession, folder: str) -> DataFrame:
    return monthly(spark, folder)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.hourly_profile(clean(spark, folder))


def seasonal_peak_period(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.seasonal_peak(clean(spark, folder))


def island_spread_daily(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.island_spread(daily(spark, folder))


def top_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.top_spike_days(daily(spark, folder))


def incomplete_benchmark_months(spark: SparkSession, folder: str) -> DataFrame:
    d = daily(spark, folder)
    return benchmarks.incomplete_months(benchmarks.monthly_reference(d), d)


def benchmark_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.benchmark_pairs(clean(spark, folder))


def node_premium(spark: SparkSession, folder: str) -> DataFrame:
    return premium(spark, folder)


def regional_premium(spark: SparkSession, folder: str) -> DataFrame:
    return benchmarks.regional_premium(premium(spark, folder))


# ---------------------------------------------------------------- storage

def refresh_lake_storage_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lakes(spark, folder)


def hydro_national(spark: SparkSession, folder: str) -> DataFrame:
    return national(spark, folder)


def lake_storage_normal(spark: SparkSession, folder: str) -> DataFrame:
    return storage.lake_normal(lakes(spark, folder))


def national_storage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return storage.national_monthly(national(spark, folder))


def price_vs_storage(spark: SparkSession, folder: str) -> DataFrame:
    return pvs(spark, folder)


def daily_price_vs_storage(spark: SparkSession, folder: str) -> DataFrame:
    return storage.daily_price_vs_storage(daily(spark, folder), national(spark, folder))


def price_by_storage_band(spark: SparkSession, folder: str) -> DataFrame:
    return storage.price_by_band(pvs(spark, folder))


def storage_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return storage.storage_correlation(pvs(spark, folder))


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = monthly(spark, folder)
    return storage.annual_summary(m, storage.price_vs_storage(m, national(spark, folder)))


def lake_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.lake_coverage(with_clean_columns(tables.lake_storage(spark, folder)))


def unmatched_lakes(spark: SparkSession, folder: str) -> DataFrame:
    sites = with_clean_columns(tables.lake_sites(spark, folder))
    return dimensions.unmatched_lakes(lakes(spark, folder), sites)


# ---------------------------------------------------------------- grid points and nodes

def refresh_grid_points_rows(spark: SparkSession, folder: str) -> DataFrame:
    return grid_points(spark, folder)


def grid_point_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.grid_point_conflicts(with_clean_columns(tables.supply_points(spark, folder)))


def unmatched_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.unmatched_nodes(clean(spark, folder), grid_points(spark, folder))


def node_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.node_daily(clean(spark, folder))


def node_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.node_monthly(nodes.node_daily(clean(spark, folder)))


def node_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.node_hourly(clean(spark, folder))


def node_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.node_coverage(clean(spark, folder))


def negative_prices_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.negative_by_year(clean(spark, folder))


def monthly_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return nodes.monthly_quantiles(clean(spark, folder))


# ---------------------------------------------------------------- quality

def period_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.period_completeness(clean(spark, folder))


def strict_period_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.strict_period_completeness(clean(spark, folder))


def dst_transition_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dst_transition_days(clean(spark, folder))


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_trading_days(clean(spark, folder))


def colliding_periods(spark: SparkSession, folder: str) -> DataFrame:
    return quality.colliding_periods(clean(spark, folder))


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(quarantine(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_summary(quarantine(spark, folder))


def placeholder_runs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.placeholder_runs(quarantine(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(raw_prices(spark, folder), clean(spark, folder),
                                  quarantine(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gate row; it does not raise, so a failing gate can be inspected."""
    return quality.quality_gate(quality_report(spark, folder))


# ---------------------------------------------------------------- lineage

def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.load_audit(raw_prices(spark, folder))


def load_delta(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.load_delta(raw_prices(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.late_revisions(typed_prices(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.duplicate_deliveries(raw_prices(spark, folder))


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_prices(spark, folder)
    return lineage.file_reconciliation(prices.checked_prices(raw), prices.clean_prices(raw))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.revision_changes(prices.valid_prices(raw_prices(spark, folder)))


# ---------------------------------------------------------------- headers

def normalise_headers(spark: SparkSession, folder: str,
                      names: tuple[str, ...] = ("supply_points", "lake_storage", "lake_sites")
                      ) -> DataFrame:
    """Raw and clean column names of each reference table.

    Only the tables' schemas are read; a collision raises ValueError.
    """
    rows = []
    for name in names:
        raw = tables.table(spark, folder, name).columns
        rows += [(name, r, c) for r, c in zip(raw, clean_columns(raw))]
    return spark.createDataFrame(rows, "table_name string, raw_name string, clean_name string")


def spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken price spike at every node."""
    return episodes.spike_episodes(clean(spark, folder))


def price_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far revisions moved the benchmarks' monthly mean prices."""
    return episodes.revision_impact(prices.valid_prices(tables.price_rows(spark, folder)))


def node_availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many listed nodes reported a full day, a part of one or nothing."""
    return episodes.node_availability(clean(spark, folder), grid_points(spark, folder))


def price_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each price with the time in which it was the known one."""
    return history.price_versions(prices.valid_prices(raw_prices(spark, folder)))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each spell of low national storage and the benchmark prices during it."""
    return history.dry_spells(national(spark, folder), daily(spark, folder))


def load_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """The raw price table loaded from files delivered as text; files with another header are listed beside it."""
    files, workspace = tables.table(spark, folder, "price_files"), new_workspace(spark, "price-text")
    files_set_aside(files).write.parquet(f"{workspace}/set_aside")
    delivered_prices(files).write.parquet(f"{workspace}/raw_prices")
    return spark.read.parquet(f"{workspace}/raw_prices")


def recover_set_aside_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files that ``load_price_text`` set aside wherever their columns can be told; the rest is listed with the reason."""
    files, workspace = tables.table(spark, folder, "price_files"), new_workspace(spark, "recovered-text")
    unrecovered_files(files).write.parquet(f"{workspace}/set_aside")
    delivered_prices(files).write.parquet(f"{workspace}/raw_prices")
    tables.append_new_files(recovered_prices(files), f"{workspace}/raw_prices")
    loaded = files_set_aside(files).select(F.col("file_path").alias("_source_file"))
    raw = spark.read.parquet(f"{workspace}/raw_prices")
    return raw.join(loaded, "_source_file", "left_semi").select(*raw.columns)


def monthly_prices_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly benchmark report as it stood after each load."""
    return history.monthly_prices_as_known(raw_prices(spark, folder))


def stored_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each node's prices in each month, and answer yearly quantiles from the summaries."""
    path = new_workspace(spark, "price-summaries")
    nodes.price_summaries(clean(spark, folder)).write.parquet(path)
    return nodes.yearly_quantiles(spark.read.parquet(path))


def price_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zones of nodes whose prices stay together."""
    return zones.price_zones(clean(spark, folder))


def storage_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's benchmark price next to what lake storage, season and trend of earlier years led to expect."""
    return forecast.price_forecast(daily_price_vs_storage(spark, folder))
