"""File-level jobs: which delivered files a scan sees, and whether their
headers match the expected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dimensions import LAKE_CODE_PATTERN
from tidemark.sources.csv import PathExpr, header_check, read_reference_csv


def lake_file_scan(spark: SparkSession, folder: str, pattern: str = "*_Storage_*.csv",
                   null_value: str | None = None, source_file: PathExpr | None = None
                   ) -> DataFrame:
    """One row per file matching ``pattern`` in any subfolder: its rows and the
    lake code in its base name.  Raises FileNotFoundError when none matches."""
    rows = read_reference_csv(spark, folder, pattern, source_file=source_file,
                              null_value=null_value)
    base_name = F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1)
    return (rows.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("site_code", F.regexp_extract(base_name, LAKE_CODE_PATTERN, 1)))


def price_header_check(spark: SparkSession, folder: str,
                       source_file: PathExpr | None = None) -> DataFrame:
    """Per delivered price file: its header and whether it names the four
    expected columns in order."""
    return header_check(spark, folder, source_file=source_file)
