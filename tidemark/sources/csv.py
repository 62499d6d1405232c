"""Delivered CSV files: fixed-schema price scans, header-named reference scans,
lineage stamps and header verification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import clean_columns
from tidemark.sources.tables import RAW_PRICE_COLUMNS

PRICE_SCHEMA = ", ".join(f"{c} STRING" for c in RAW_PRICE_COLUMNS)

# Text options that keep delivered values exactly: no trimming, and an empty
# field stays distinguishable from a missing one.
TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


PathExpr = Callable[[Column], Column]


def with_lineage(df: DataFrame, source_file: PathExpr | None = None,
                 ingested_at: PathExpr | None = None) -> DataFrame:
    """Stamp the source path and the load time on every row.

    By default the path is the file the row was read from and the load time
    is the moment of the load.  Callers that replay an archive of earlier
    deliveries pass functions of the read path that recover the original
    delivery path and load time.
    """
    path = F.col("_metadata.file_path")
    src = source_file(path) if source_file is not None else path
    at = ingested_at(path) if ingested_at is not None else F.current_timestamp()
    return df.withColumn("_source_file", src).withColumn("_ingested_at", at)


def text_options(null_value: str | None = None) -> dict[str, str]:
    """Reader and writer options; ``null_value`` marks a missing field when
    files must keep NULL apart from the empty string."""
    opts = dict(TEXT_OPTIONS)
    if null_value is not None:
        opts["nullValue"] = null_value
    return opts


def read_prices(spark: SparkSession, path: str, verify_header: bool = False,
                null_value: str | None = None, source_file: PathExpr | None = None,
                ingested_at: PathExpr | None = None) -> DataFrame:
    """Batch scan of plain or gzipped price files with the fixed all-text schema.

    Columns bind by position; ``verify_header=True`` makes Spark check each
    file's header names against the schema instead.
    """
    reader = spark.read.options(**text_options(null_value)).schema(PRICE_SCHEMA)
    if verify_header:
        reader = reader.option("enforceSchema", "false")
    raw = reader.csv(path).select(*RAW_PRICE_COLUMNS)
    return with_lineage(raw, source_file, ingested_at)


def with_clean_columns(df: DataFrame) -> DataFrame:
    """Normalise every header; raises ValueError when two names collide."""
    return df.toDF(*clean_columns(df.columns))


def _found(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether the folder or a subfolder holds a matching file; reads names only."""
    try:
        return not (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", pattern).load(folder).select("path").isEmpty())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_reference_csv(spark: SparkSession, folder: str, pattern: str = "*.csv",
                       source_file: PathExpr | None = None,
                       null_value: str | None = None) -> DataFrame:
    """All-text rows of every file in ``folder`` and its subfolders whose name fits ``pattern``.

    Columns are named by the normalised header, with lineage beside them.  Files
    must share one header: reading one with another fails instead of mixing up
    columns.  Raises FileNotFoundError at once when no name fits.
    """
    if not _found(spark, folder, pattern):
        raise FileNotFoundError(f"No files matching {pattern!r} in {folder}")
    options = text_options(null_value) | {
        "recursiveFileLookup": "true", "pathGlobFilter": pattern, "enforceSchema": "false"}
    return with_clean_columns(with_lineage(spark.read.options(**options).csv(folder), source_file=source_file))


def header_check(spark: SparkSession, path: str, expected: tuple[str, ...] = RAW_PRICE_COLUMNS,
                 source_file: PathExpr | None = None) -> DataFrame:
    """One row per delivered file: its header line and whether it names the
    expected columns in order.

    The first line of each file is its header; reading the files as text keeps
    the check distributed (one pass, no per-file driver loop).
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("value"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"))
             .where(F.col("_block") == 0)
             .withColumn("_line", F.monotonically_increasing_id()))
    src = source_file(F.col("_path")) if source_file is not None else F.col("_path")
    # Ids rise with the line order inside a split, so the least id of a
    # file's first split is its first line.
    first = lines.groupBy("_path").agg(F.min_by("value", "_line").alias("_first_line"))
    header = F.split(F.regexp_replace(F.col("_first_line"), "\r$", ""), ",")
    want = F.array(*[F.lit(c) for c in expected])
    return first.select(
        src.alias("source_file"),
        header.alias("header"),
        (header == want).alias("header_ok"),
    )
