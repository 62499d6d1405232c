"""Versioned upsert of clean prices into a month-partitioned Parquet table.

The clean table lives at a path, partitioned by ``trading_month`` (the first
day of the trading date's month), so a key never changes partition.  Merging a
batch reads only the months the batch touches, keeps the greatest version per
key across the table rows and the batch rows, and overwrites just those month
partitions (dynamic partition overwrite).  A key only in the table keeps its
row, a key only in the batch is inserted, and nothing is deleted.  Merging is
idempotent and independent of batch order, because the kept row is always the
greatest in version order (load time, source path, price).
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.operators.prices import CLEAN_COLUMNS, QUARANTINE_COLUMNS, TYPED_COLUMNS, VERSION_ORDER, add_interval_times
from tidemark.session import dealt_by, files_kept_open

MONTH = "trading_month"
# Rows that one task of a merge sorts, about.
ROWS_PER_PART = 100_000

CLEAN_TABLE_SCHEMA = (
    "trading_date DATE, trading_period INT, poc STRING, price_nzd_mwh DOUBLE, "
    "source_file STRING, ingested_at TIMESTAMP, interval_start_utc TIMESTAMP, "
    "interval_start_nz TIMESTAMP_NTZ, trading_month DATE"
)
QUARANTINE_TABLE_SCHEMA = (
    "trading_date DATE, trading_period INT, poc STRING, price_nzd_mwh DOUBLE, "
    "source_file STRING, ingested_at TIMESTAMP, failed_rules ARRAY<STRING>, stream_batch STRING"
)


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write rows over the partitions they belong to; others stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .parquet(path))


def _copy_partitions(stored: DataFrame, path: str, partition: str) -> None:
    """Overwrite partitions with rows read from a table of the same partitions.

    A task reads few partitions, so it needs no sort.
    """
    with files_kept_open(stored.sparkSession):
        overwrite_partitions(stored, path, partition)


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table, which Spark leaves out of the plans that use it."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema))).limit(0)


def create_if_absent(spark: SparkSession, path: str, schema: str, partition: str) -> None:
    """Create an empty partitioned Parquet table unless the path exists."""
    _no_rows(spark, schema).write.mode("ignore").partitionBy(partition).parquet(path)


def _read_partitions(spark: SparkSession, path: str, schema: str, partition: str, values: list) -> DataFrame:
    """The partitions with these values, without looking into the folders of the others."""
    files, pattern = _file_system(spark, f"{path}/{partition}={{{','.join(map(str, values))}}}")
    found = [f.getPath().toString() for f in files.globStatus(pattern) or []] if values else []
    return spark.read.schema(schema).option("basePath", path).parquet(*found) if found else _no_rows(spark, schema)


def read_clean_table(spark: SparkSession, path: str, since: str | None = None, months: list[date] | None = None) -> DataFrame:
    """The clean table without its layout column: all of it, the months from that of ``since`` on, or the given ``months``."""
    if months is not None:
        rows = _read_partitions(spark, path, CLEAN_TABLE_SCHEMA, MONTH, months)
    else:
        rows = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path)
    if since is not None:
        rows = rows.where(F.col(MONTH) >= F.lit(since[:7] + "-01").cast("date"))
    return rows.select(*CLEAN_COLUMNS)


def read_quarantine_table(spark: SparkSession, path: str, batch_key: str | None = None) -> DataFrame:
    """The quarantine without its layout column: all of it, or the rejects of one batch."""
    if batch_key is not None:
        rows = _read_partitions(spark, path, QUARANTINE_TABLE_SCHEMA, "stream_batch", [batch_key])
    else:
        rows = spark.read.schema(QUARANTINE_TABLE_SCHEMA).parquet(path)
    return rows.select(*QUARANTINE_COLUMNS)


LAYOUT_ORDER = (MONTH, "poc", "trading_date", "trading_period")


def _laid_out(df: DataFrame) -> DataFrame:
    """Gather each month in one task and sort it by node, date and period.

    Spark splits months that are large over several tasks and puts small ones
    together, by the sizes that it measured.  Files thus hold contiguous nodes
    and dates, which keeps node and date filters able to skip row groups.
    """
    return df.hint("rebalance", F.col(MONTH)).sortWithinPartitions(*LAYOUT_ORDER)


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Replace the whole clean table, laid out by month."""
    (_laid_out(clean.withColumn(MONTH, month_start("trading_date")))
     .write.mode("overwrite").partitionBy(MONTH).parquet(path))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    files, target = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(target)


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder; only the run that made it may call this."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


class MonthChange(NamedTuple):
    """Keys that a merge added to a month, and keys whose row it replaced."""

    month: date
    inserted: int
    replaced: int


def _merged(current: DataFrame, updates: DataFrame, market: Market, months: int, rows: int) -> DataFrame:
    """Of each key the latest version among the clean rows and the updates, with ``change``: inserted, replaced or NULL.

    A month goes to one task, or, if it is large, to several by node.  The sort
    that brings versions together also puts the rows in the table's layout order,
    so they can be written as they come.
    """
    times = [c for c in CLEAN_COLUMNS if c not in TYPED_COLUMNS]
    stored = current.withColumn("is_stored", F.lit(True))
    both = stored.unionByName(updates.select(*TYPED_COLUMNS, F.lit(False).alias("is_stored")), allowMissingColumns=True)
    shares = rows // (months * ROWS_PER_PART) + 1
    both = both.withColumns({MONTH: month_start("trading_date"), "share": F.pmod(F.hash("poc"), F.lit(shares))})
    # A stored row stands against an equal update.
    versions = (Window.partitionBy(MONTH, "share", *LAYOUT_ORDER[1:])
                .orderBy(*(F.col(c).desc() for c in (*VERSION_ORDER, "is_stored"))))
    whole = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = (dealt_by(both, MONTH, "share", parts=rows // ROWS_PER_PART + 1)
              .withColumns({"rank": F.row_number().over(versions), "was_stored": F.max("is_stored").over(whole)})
              .where(F.col("rank") == 1))
    timed = add_interval_times(latest.withColumnsRenamed({c: f"stored_{c}" for c in times}), market)
    change = F.when(~F.col("is_stored"), F.when(F.col("was_stored"), "replaced").otherwise("inserted"))
    return timed.select(*TYPED_COLUMNS, *(F.when(F.col("is_stored"), F.col(f"stored_{c}")).otherwise(F.col(c)).alias(c) for c in times),
                        change.alias("change"), MONTH)


def merge_versions(spark: SparkSession, table_path: str, updates: DataFrame, staging_path: str,
                   market: Market = DEFAULT_MARKET, months: list[date] | None = None, rows: int | None = None) -> list[MonthChange]:
    """Merge ``updates`` (typed valid rows, any number per key) into the table; returns the months it changed.

    ``months`` are those that the updates touch and ``rows`` their number at most, if the caller knows them.

    The merged months are written to ``staging_path`` in shared storage, and
    those with changes are then copied over the table's partitions.  The copy
    replaces months one by one, so a stop in it can leave months out of the
    table.  The staging folder is still complete then: merging the same updates
    with the same folder again copies it once more, reads nothing from the table
    and returns the same changes.
    """
    if not is_complete(spark, staging_path):
        # The touched months are a short list, used to read only their partitions.
        if months is None or rows is None:
            counts = updates.groupBy(month_start("trading_date")).count().collect()
            months, rows = [r[0] for r in counts], sum(r[1] for r in counts)
        if not months:
            return []
        current = read_clean_table(spark, table_path, months=months)
        (_merged(current, updates, market, len(months), rows + current.count())
         .write.mode("overwrite").partitionBy(MONTH).parquet(staging_path))
    staged = spark.read.schema(f"{CLEAN_TABLE_SCHEMA}, change STRING").parquet(staging_path)
    counts = staged.where("change IS NOT NULL").groupBy(MONTH).agg(
        *(F.count_if(F.col("change") == kind) for kind in ("inserted", "replaced"))).orderBy(MONTH)
    changes = [MonthChange(*row) for row in counts.collect()]
    if changes:
        _copy_partitions(staged.where(F.col(MONTH).isin([c.month for c in changes])).drop("change"), table_path, MONTH)
    return changes


def replace_partitions(spark: SparkSession, table_path: str, partition: str, values: list, rows: DataFrame,
                       staging_path: str) -> None:
    """Let the partitions with these values hold exactly ``rows``; others stay as they are.

    ``rows`` may be read from the table, as they are first written to
    ``staging_path``.  After a stop the same call with the same folder goes on.
    """
    if not values:
        return
    if not is_complete(spark, staging_path):
        rows.write.mode("overwrite").partitionBy(partition).parquet(staging_path)
    staged = spark.read.schema(rows.schema).parquet(staging_path)
    overwrite_partitions(staged, table_path, partition)
    left = {str(r[0]) for r in staged.select(partition).distinct().collect()}
    for value in sorted({str(v) for v in values} - left):
        # Overwriting leaves partitions without new rows alone, so these are emptied one by one.
        staged.drop(partition).limit(0).write.mode("overwrite").parquet(f"{table_path}/{partition}={value}")


def write_rejects(rejects: DataFrame, path: str, batch_key: str | None = None) -> None:
    """Write one batch's rejected rows to its own quarantine partition.

    Without a ``batch_key`` the rows name their batches as ``stream_batch``, and
    each of these has its partition replaced.

    A replay of the same batch reads the same files and so replaces the
    partition with the same rows: every rejected delivered row is stored
    exactly as often as it was delivered.
    """
    batch = F.col("stream_batch") if batch_key is None else F.lit(batch_key).alias("stream_batch")
    out = rejects.select(*QUARANTINE_COLUMNS, batch)
    overwrite_partitions(out, path, "stream_batch")


def write_log(spark: SparkSession, row: dict, schema: str, path: str) -> None:
    """Write the log row of one batch, in place of an earlier one of the same ``stream_batch``."""
    names = [field.name for field in spark.createDataFrame([], schema).schema]
    overwrite_partitions(spark.createDataFrame([tuple(row.get(name) for name in names)], schema), path, "stream_batch")
