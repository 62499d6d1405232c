"""The whole load: delivered files to raw tables, clean tables and the six
published analytic tables, with a quality gate before publication.

Tables are Parquet folders under one root (see :class:`Layout`).  Small
reference data is reloaded in full; prices flow incrementally through two
checkpointed streams; the analytic tables are rebuilt from the clean tables for
the months that changed, re-reading saved ones where a later table builds on an
earlier one.
"""

from __future__ import annotations

import posixpath
import uuid
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.operators import benchmarks, dimensions, quality, storage, upsert
from tidemark.plans import publication
from tidemark.sources.csv import PathExpr, read_reference_csv
from tidemark.sources.tables import WITHDRAWN_SCHEMA, without_withdrawn
from tidemark.streaming.ingest import ingest_price_files
from tidemark.streaming.update import LOG_SCHEMA, update_clean_prices

GRID_PATTERN = "*NetworkSupplyPoints*.csv"
READINGS_PATTERN = "*_Storage_*.csv"
LAKE_INDEX_PATTERN = "FileIndex_Storage.csv"

#: The analytic tables and the descriptions stored with them.
GOLD_TABLES = {
    "daily_reference_prices": "Daily price summary at the two benchmark nodes: mean, peak, 95th percentile, spikes and periods.",
    "monthly_reference_prices": "Monthly benchmark prices side by side, with spikes and the north-south spread.",
    "hourly_profile": "Average price at the primary benchmark by season and local hour, for recent days.",
    "hydro_national": "National lake storage on each complete day, and its percentage of the average for that day of the year.",
    "price_vs_storage": "Monthly benchmark prices next to national lake storage relative to normal.",
    "node_premium": "Average price of each node against the primary benchmark over the same periods, with its grid location.",
}


@dataclass(frozen=True)
class Layout:
    """Where every table, checkpoint and staging folder of one deployment lives."""

    root: str

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    @property
    def raw_prices(self) -> str:
        return self.path("raw", "prices")

    @property
    def raw_grid_points(self) -> str:
        return self.path("raw", "grid_points")

    @property
    def raw_lake_storage(self) -> str:
        return self.path("raw", "lake_storage")

    @property
    def raw_lake_sites(self) -> str:
        return self.path("raw", "lake_sites")

    @property
    def clean_prices(self) -> str:
        return self.path("clean", "prices")

    @property
    def quarantine(self) -> str:
        return self.path("clean", "prices_quarantine")

    @property
    def withdrawn_files(self) -> str:
        return self.path("raw", "withdrawn_files")

    @property
    def load_log(self) -> str:
        return self.path("clean", "load_log")

    @property
    def grid_points(self) -> str:
        return self.path("clean", "grid_points")

    @property
    def lake_storage(self) -> str:
        return self.path("clean", "lake_storage")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)

    @property
    def staging(self) -> str:
        return self.path("_staging")


def _replace(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_grid_points(spark: SparkSession, folder: str, layout: Layout,
                        null_value: str | None = None,
                        source_file: PathExpr | None = None) -> DataFrame:
    """Reload every supply point file under ``folder`` (any subfolder) into the
    raw grid table, and replace the clean grid table with one row per node."""
    raw = read_reference_csv(spark, folder, GRID_PATTERN, source_file=source_file,
                             null_value=null_value)
    raw = _replace(raw, layout.raw_grid_points)
    return _replace(dimensions.resolve_grid_points(raw), layout.grid_points)


def refresh_lake_storage(spark: SparkSession, folder: str, layout: Layout,
                         null_value: str | None = None,
                         source_file: PathExpr | None = None) -> DataFrame:
    """Reload the per-lake storage files and the lake index under ``folder``
    into raw tables, and replace the clean daily storage table."""
    readings = read_reference_csv(spark, folder, READINGS_PATTERN, source_file=source_file,
                                  null_value=null_value)
    sites = read_reference_csv(spark, folder, LAKE_INDEX_PATTERN, source_file=source_file,
                               null_value=null_value)
    readings = _replace(readings, layout.raw_lake_storage)
    sites = _replace(sites, layout.raw_lake_sites)
    return _replace(dimensions.consolidate_lakes(readings, sites), layout.lake_storage)


def report(spark: SparkSession, layout: Layout, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The quality report over the stored raw, clean and quarantine tables."""
    return quality.quality_report(without_withdrawn(spark.read.parquet(layout.raw_prices), layout.withdrawn_files),
                                  upsert.read_clean_table(spark, layout.clean_prices),
                                  upsert.read_quarantine_table(spark, layout.quarantine), market)


def read_gold(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """An analytic table as last built, whether published or not."""
    return spark.read.parquet(layout.gold(name)).drop(upsert.MONTH)


def _contents(table: DataFrame) -> str:
    """A digest of a table's rows in any order; the tables it serves are small."""
    return str(table.select(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def refresh_gold(spark: SparkSession, layout: Layout, market: Market = DEFAULT_MARKET, since: str | None = None) -> set[str]:
    """Bring the six analytic tables up to date; returns the names of those that changed.

    The log of the clean price update tells which months changed since the last
    refresh.  Of the tables by month only those are rewritten, and the other
    tables only if something they read changed.  What was taken in is recorded
    at the end, so a stopped refresh is made again.
    """
    since = since or market.recent_since
    upsert.create_if_absent(spark, layout.load_log, LOG_SCHEMA, "stream_batch")
    log = spark.read.schema(LOG_SCHEMA).parquet(layout.load_log).select("stream_batch", "months.month")
    lakes, grid = spark.read.parquet(layout.lake_storage), spark.read.parquet(layout.grid_points)
    inputs = {"lakes": _contents(lakes), "grid": _contents(grid), "market": f"{market} {since}"}
    known, seen = {}, None
    if upsert.is_complete(spark, layout.gold("_inputs")):
        known = {r.name: r.contents for r in spark.read.parquet(layout.gold("_inputs")).collect()}
        seen = spark.read.parquet(layout.gold(f"_batches-{known['batches']}"))
    everything = known.get("market") != inputs["market"]
    # A few values for each batch since then.
    new = log.collect() if everything else log.join(seen, "stream_batch", "left_anti").collect()
    months = sorted({month for r in new for month in r.month})
    recent = everything or any(month.isoformat() >= since[:7] for month in months)
    if not new and all(known.get(name) == contents for name, contents in inputs.items()):
        return set()

    changed = set()

    def whole(name: str, rows: DataFrame) -> None:
        changed.add(name)
        _replace(rows, layout.gold(name))

    def by_month(name: str, rows: DataFrame, day: str, every_month: bool = everything) -> DataFrame:
        rows = rows.withColumn(upsert.MONTH, month_start(day)).repartition(upsert.MONTH)
        if every_month or months:
            changed.add(name)
        if every_month:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(upsert.MONTH)
             .parquet(layout.gold(name)))
            # A file without rows, so that a table without months can be read too.
            (rows.drop(upsert.MONTH).limit(0).write
             .parquet(posixpath.join(layout.gold(name), f"{upsert.MONTH}=__HIVE_DEFAULT_PARTITION__")))
        elif months:
            staging = layout.path("_staging", f"gold-{uuid.uuid4().hex}")
            upsert.replace_partitions(spark, layout.gold(name), upsert.MONTH, months,
                                      rows.where(F.col(upsert.MONTH).isin(months)), staging)
            upsert.remove_staging(spark, staging)
        return read_gold(spark, layout, name)

    touched = upsert.read_clean_table(spark, layout.clean_prices, months=None if everything else months)
    daily = by_month("daily_reference_prices", benchmarks.daily_reference(touched, market), "trading_date")
    monthly = by_month("monthly_reference_prices", benchmarks.monthly_reference(daily, market), "month")
    new_lakes = everything or known["lakes"] != inputs["lakes"]
    if new_lakes:
        whole("hydro_national", storage.national_storage(lakes))
    by_month("price_vs_storage", storage.price_vs_storage(monthly, read_gold(spark, layout, "hydro_national")), "month", new_lakes)
    latest = upsert.read_clean_table(spark, layout.clean_prices, since)
    if recent:
        whole("hourly_profile", benchmarks.hourly_profile(latest, since, market))
    if recent or known["grid"] != inputs["grid"]:
        whole("node_premium", benchmarks.node_premium(latest, grid, since, market))

    inputs["batches"] = uuid.uuid4().hex
    log.select("stream_batch").write.parquet(layout.gold(f"_batches-{inputs['batches']}"))
    spark.createDataFrame(list(inputs.items()), "name STRING, contents STRING").write.mode("overwrite").parquet(layout.gold("_inputs"))
    return changed


def run(spark: SparkSession, prices_landing: str, reference_landing: str, hydro_landing: str,
        layout: Layout, market: Market = DEFAULT_MARKET, null_value: str | None = None,
        price_source_file: PathExpr | None = None, price_ingested_at: PathExpr | None = None,
        reference_source_file: PathExpr | None = None,
        max_files_per_trigger: int = 200, warn_only: bool = False, database: str | None = None) -> DataFrame:
    """Ingest new price files, refresh reference data, update clean prices,
    check the gate, publish the analytic tables, and return the run's report.

    See ``publish_gold`` for the gate.  A rerun with no new files changes
    nothing: both streams find no new input, the reference reload gives the same
    tables, and no analytic table is rewritten.
    """
    ingest_price_files(spark, prices_landing, layout.raw_prices, layout.checkpoint("ingest"),
                       max_files_per_trigger, null_value=null_value, source_file=price_source_file,
                       ingested_at=price_ingested_at)
    refresh_grid_points(spark, reference_landing, layout, null_value, reference_source_file)
    refresh_lake_storage(spark, hydro_landing, layout, null_value, reference_source_file)
    update_prices(spark, layout, market, max_files_per_trigger)
    return publish_gold(spark, layout, market, warn_only, database)


def update_prices(spark: SparkSession, layout: Layout, market: Market = DEFAULT_MARKET, max_files_per_trigger: int = 200) -> None:
    """Take new rows of the raw table into the clean table, the quarantine and the load log."""
    upsert.create_if_absent(spark, layout.withdrawn_files, WITHDRAWN_SCHEMA, "file_key")
    update_clean_prices(spark, layout.raw_prices, layout.clean_prices, layout.quarantine, layout.checkpoint("update"),
                        layout.staging, max_files_per_trigger, market, log_path=layout.load_log,
                        withdrawn_path=layout.withdrawn_files)


def publish_gold(spark: SparkSession, layout: Layout, market: Market = DEFAULT_MARKET, warn_only: bool = False,
                 database: str | None = None) -> DataFrame:
    """Check the quality gate, then bring the analytic tables up to date; returns the quality report.

    The report and the gate's row are stored first.  When a check fails, all six
    tables stay as they were and QualityGateError names the checks, unless
    ``warn_only`` lets the failed checks be recorded and the tables published all
    the same.  With a ``database`` the tables are also published there by name.
    """
    found = _replace(report(spark, layout, market), layout.path("report", "quality"))
    gate = _replace(quality.quality_gate(found), layout.path("report", "gate"))
    try:
        quality.enforce_gate(gate)
    except quality.QualityGateError as failed:
        if not warn_only:
            raise
        warnings.warn(str(failed), stacklevel=2)
    changed = refresh_gold(spark, layout, market)
    if database and not (changed or publication.switch(spark, GOLD_TABLES, layout.path("published"), database)):
        changed = set(GOLD_TABLES)
    if database and changed:
        publication.publish(spark, {name: read_gold(spark, layout, name) for name in GOLD_TABLES}, GOLD_TABLES,
                            layout.path("published"), database)
    return found
