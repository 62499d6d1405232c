"""Read the landed raw tables of a data folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``price_rows`` (delivered price rows with lineage), ``supply_points``,
``lake_storage`` and ``lake_sites``.  Every value is text except the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_PRICE_COLUMNS = (
    "TradingDate",
    "TradingPeriod",
    "PointOfConnection",
    "DollarsPerMegawattHour",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


WITHDRAWN_SCHEMA = "source_file STRING, file_key STRING"


def without_withdrawn(raw: DataFrame, withdrawn_path: str) -> DataFrame:
    """Raw rows but those of withdrawn files.

    The raw table only grows, so withdrawn files are listed beside it and left out by its readers.
    """
    files = raw.sparkSession.read.schema(WITHDRAWN_SCHEMA).parquet(withdrawn_path)
    return raw.join(files.select(F.col("source_file").alias("_source_file")), "_source_file", "left_anti").select(*raw.columns)


def append_new_files(rows: DataFrame, raw_path: str) -> None:
    """Append the rows of those files that the raw table has no rows of."""
    present = rows.sparkSession.read.parquet(raw_path).select("_source_file").distinct()
    rows.join(present, "_source_file", "left_anti").select(*rows.columns).write.mode("append").parquet(raw_path)


def price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "price_rows")


def supply_points(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "supply_points")


def lake_storage(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "lake_storage")


def lake_sites(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "lake_sites")
