"""Corrections of the price tables: withdraw a wrongly delivered file, and release rejects after a rule was loosened.

Each correction gets a new ``staging`` folder in shared storage.  After a stop,
the same call with the same folder goes on where it was.  No load may run meanwhile.
With a ``log_path`` the months that change are noted there for the analytic tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.functions.rules import RuleSpec, failed_rules, price_rules
from tidemark.operators import upsert
from tidemark.operators.prices import (PRICE_KEY, TYPED_COLUMNS, VERSION_ORDER, add_interval_times, latest_per_key, valid_prices)
from tidemark.sources.tables import WITHDRAWN_SCHEMA, without_withdrawn
from tidemark.streaming.update import LOG_SCHEMA


def _values(rows: DataFrame, column: str) -> list:
    """The distinct values of a partition column, of which there are few."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _staged(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    if not upsert.is_complete(spark, path):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _log_months(spark: SparkSession, months: list, staging: str, log_path: str | None) -> None:
    """Let the load log tell which months a correction changed; its row has no load time and no figures."""
    if log_path and months:
        row = {"months": [(month, 0, 0) for month in months], "stream_batch": f"correction-{sha1(staging.encode()).hexdigest()}"}
        upsert.write_log(spark, row, LOG_SCHEMA, log_path)


def withdraw_price_file(spark: SparkSession, source_file: str, raw_path: str, withdrawn_path: str, clean_path: str,
                        quarantine_path: str, staging: str, market: Market = DEFAULT_MARKET,
                        log_path: str | None = None) -> DataFrame:
    """Take a file's rows out of the raw, clean and quarantine tables and restore the prices it had replaced.

    Returns a row for each key whose clean row came from the file: its
    ``withdrawn_price``, and ``restored_price`` and ``restored_file`` of the row
    that now stands, NULL if no other file has a valid price for the key.  All
    three tables are then as if the file had never come, and withdrawing it again
    changes nothing.  Readers of the raw table leave the file out with
    ``without_withdrawn``.
    """
    named = spark.createDataFrame([(source_file,)], "source_file STRING").withColumn("file_key", F.sha1("source_file"))
    upsert.create_if_absent(spark, withdrawn_path, WITHDRAWN_SCHEMA, "file_key")
    upsert.overwrite_partitions(named, withdrawn_path, "file_key")

    key, is_withdrawn = list(PRICE_KEY), F.col("source_file") == F.lit(source_file)
    clean = spark.read.schema(upsert.CLEAN_TABLE_SCHEMA).parquet(clean_path)
    gone = clean.where(is_withdrawn).select(*key, upsert.MONTH, F.col("price_nzd_mwh").alias("withdrawn_price"))
    raw = without_withdrawn(spark.read.parquet(raw_path), withdrawn_path)
    others = valid_prices(raw, price_rules(market)).join(gone.select(*key), key, "left_semi")
    restored = _staged(spark, gone.join(add_interval_times(latest_per_key(others), market), key, "left"), f"{staging}/restored")

    months = _values(restored, upsert.MONTH)
    kept = clean.where(F.col(upsert.MONTH).isin(months) & ~is_withdrawn)
    upsert.replace_partitions(spark, clean_path, upsert.MONTH, months, kept.unionByName(
        restored.where("source_file IS NOT NULL").select(*kept.columns)), f"{staging}/clean")
    _log_months(spark, months, staging, log_path)

    rejects = spark.read.schema(upsert.QUARANTINE_TABLE_SCHEMA).parquet(quarantine_path)
    batches = _values(_staged(spark, rejects.where(is_withdrawn).select("stream_batch").distinct(), f"{staging}/batches"), "stream_batch")
    upsert.replace_partitions(spark, quarantine_path, "stream_batch", batches,
                              rejects.where(F.col("stream_batch").isin(batches) & ~is_withdrawn), f"{staging}/quarantine")
    return restored.select(*key, "withdrawn_price", F.col("price_nzd_mwh").alias("restored_price"),
                           F.col("source_file").alias("restored_file"))


def reprocess_quarantine(spark: SparkSession, rules: Mapping[str, RuleSpec], clean_path: str, quarantine_path: str,
                         staging: str, market: Market = DEFAULT_MARKET, log_path: str | None = None) -> DataFrame:
    """Check the quarantine against loosened rules and move the rows that now pass into the clean table.

    Returns a row for each key with released rows: how many, the clean price
    before and after, and whether it was ``inserted``, ``replaced`` or ``kept``.
    Both tables are then as if the new rules had always held, and a second run
    changes nothing.  Rows are merged before they leave the quarantine, so a stop
    loses none.
    """
    key, version = list(PRICE_KEY), F.struct(*VERSION_ORDER)
    rejects = spark.read.schema(upsert.QUARANTINE_TABLE_SCHEMA).parquet(quarantine_path).withColumn("now", failed_rules(rules))
    before = upsert.read_clean_table(spark, clean_path).select(*key, F.col("price_nzd_mwh").alias("old_price"))
    passed = _staged(spark, rejects.where(F.size("now") == 0).select(*TYPED_COLUMNS), f"{staging}/passed")
    # Few rows pass, so their keys are looked up in the clean table first; joined at once, all of it would be sorted.
    held = before.join(passed.select(*key), key, "left_semi")
    released = _staged(spark, passed.join(held, key, "left"), f"{staging}/released")
    # Fewer reasons can be left for rows that stay, too.
    batches = _values(_staged(spark, rejects.where("now != failed_rules").select("stream_batch").distinct(), f"{staging}/batches"), "stream_batch")

    changes = upsert.merge_versions(spark, clean_path, released.select(*TYPED_COLUMNS), f"{staging}/clean", market)
    _log_months(spark, [c.month for c in changes], staging, log_path)
    stay = rejects.where(F.col("stream_batch").isin(batches) & (F.size("now") > 0))
    upsert.replace_partitions(spark, quarantine_path, "stream_batch", batches,
                              stay.withColumn("failed_rules", F.col("now")).drop("now"), f"{staging}/quarantine")

    after = upsert.read_clean_table(spark, clean_path).select(*key, F.col("price_nzd_mwh").alias("new_price"), version.alias("stands"))
    keys = released.groupBy(*key).agg(F.count("*").alias("released_rows"), F.first("old_price").alias("old_price"),
                                      F.max(version).alias("latest"))
    outcome = F.when(F.col("old_price").isNull(), "inserted").when(F.col("stands") == F.col("latest"), "replaced").otherwise("kept")
    return _staged(spark, keys.join(after, key).select(*key, "released_rows", "old_price", "new_price", outcome.alias("outcome")),
                   f"{staging}/outcomes")
