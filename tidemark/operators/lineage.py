"""Delivery lineage: what each load and each file brought, how late it came,
what it repeated, what survived, and how revisions changed prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_date
from tidemark.operators.prices import PRICE_KEY, VERSION_ORDER
from tidemark.session import dealt_by

# Delivery month in a price file name: the six digits before _FinalEnergyPrices.
FILE_MONTH_PATTERN = r"([0-9]{6})_FinalEnergyPrices"


def load_audit(raw: DataFrame, months: int = 12) -> DataFrame:
    """Raw rows per delivery month (from the file name), latest months first."""
    month = F.regexp_extract("_source_file", FILE_MONTH_PATTERN, 1)
    return (raw.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("month").desc()).limit(months))


def load_delta(raw: DataFrame) -> DataFrame:
    """Per load: rows before, rows added, rows after.

    Rows are counted per load first; the running total then runs over one row
    per load, a table that grows with the number of loads, not with the data.
    """
    per_load = raw.groupBy(F.col("_ingested_at").alias("load_time")).agg(
        F.count(F.lit(1)).alias("rows_added"))
    w = Window.orderBy("load_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_load.withColumn("rows_after", F.sum("rows_added").over(w).cast("long"))
            .select("load_time", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"),
                    "rows_added", "rows_after"))


def late_revisions(typed: DataFrame) -> DataFrame:
    """Per file: load time, trading-date range, days from the last trading date
    to the UTC load date, whether it is a revision, and rows."""
    return (typed.groupBy("source_file")
            .agg(F.max("ingested_at").alias("loaded_at"),
                 F.min("trading_date").alias("first_date"),
                 F.max("trading_date").alias("last_date"),
                 F.count(F.lit(1)).alias("rows"))
            .select("source_file", "loaded_at", "first_date", "last_date",
                    F.datediff(utc_date("loaded_at"), F.col("last_date")).alias("lag_days"),
                    F.col("source_file").contains("_rev").alias("is_revision"),
                    "rows"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Per file with repeats: distinct repeated rows and the extra copies.

    Grouping by every column treats NULLs as equal and compares text exactly.
    Few rows are copies, so counting before the shuffle would hold nearly every
    row that a task reads and save nothing.
    """
    copies = (dealt_by(raw, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    return (copies.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("repeated_rows"),
                 (F.sum("n") - F.count(F.lit(1))).cast("long").alias("extra_copies")))


def file_reconciliation(checked: DataFrame, clean: DataFrame) -> DataFrame:
    """Per delivered file: raw, rejected, valid, kept and superseded rows."""
    per_file = (checked.groupBy("source_file")
                .agg(F.max("ingested_at").alias("loaded_at"),
                     F.count(F.lit(1)).alias("raw_rows"),
                     F.count_if(F.size("failed_rules") > 0).alias("quarantined_rows")))
    kept = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    return (per_file.join(kept, "source_file", "left")
            .select("source_file", "loaded_at", "raw_rows", "quarantined_rows",
                    (F.col("raw_rows") - F.col("quarantined_rows")).alias("valid_rows"),
                    F.coalesce("kept_rows", F.lit(0).cast("long")).alias("kept_rows"))
            .withColumn("superseded_rows", F.col("valid_rows") - F.col("kept_rows")))


def revision_changes(valid: DataFrame) -> DataFrame:
    """Per key delivered in two or more files: versions, first and final price,
    whether it changed, and both load times.

    First and final are the least and greatest rows in version order, taken in
    one aggregate (struct comparison is lexicographic), so the final row is the
    one the latest-version rule keeps.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (valid.groupBy(*PRICE_KEY)
            .agg(F.size(F.collect_set("source_file")).cast("long").alias("versions"),
                 F.min(version).alias("_first"),
                 F.max(version).alias("_final"))
            .where(F.col("versions") >= 2)
            .select(*PRICE_KEY, "versions",
                    F.col("_first.price_nzd_mwh").alias("first_price"),
                    F.col("_final.price_nzd_mwh").alias("final_price"),
                    (F.col("_first.price_nzd_mwh") != F.col("_final.price_nzd_mwh")).alias("changed"),
                    F.col("_first.ingested_at").alias("first_loaded"),
                    F.col("_final.ingested_at").alias("final_loaded")))
