"""Data-quality checks on clean prices and the quarantine, the run report and
the publication gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.periods import day_periods
from tidemark.functions.rules import PRICE_RULE_NAMES


def period_completeness(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Primary-benchmark days whose distinct period count is not an accepted
    day length (46, 48 or 50), from the check's start date."""
    return (clean.where((F.col("poc") == market.primary)
                        & (F.col("trading_date") >= F.lit(market.completeness_since).cast("date")))
            .groupBy("trading_date")
            .agg(F.count_distinct("trading_period").alias("periods"))
            .where(~F.col("periods").isin(*market.accepted_day_periods)))


def strict_period_completeness(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per node and day, clean periods against the real length of the local day.

    The periods of a node and day are gathered first, one day's worth at most,
    so the day length, which needs time-zone work, is computed once per group.
    """
    per_day = (clean.groupBy("poc", "trading_date").agg(F.collect_set("trading_period").alias("found"))
               .withColumn("expected", day_periods("trading_date", market.zone, market.period_seconds)))
    counted = per_day.select("poc", "trading_date", F.size("found").cast("long").alias("periods"), "expected",
                             F.expr("bigint(size(filter(found, p -> p > expected)))").alias("extra_periods"))
    missing = F.col("expected") - F.col("periods") + F.col("extra_periods")
    return (counted.withColumn("missing_periods", missing.cast("long"))
            .where("periods != expected OR extra_periods > 0"))


def dst_transition_days(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Trading days whose local length is not the normal day, with the distinct
    periods the primary benchmark has on them.  Day lengths are computed on the
    distinct dates, after the aggregate."""
    per_date = (clean.groupBy("trading_date")
                .agg(F.count_distinct(F.when(F.col("poc") == market.primary,
                                             F.col("trading_period"))).alias("benchmark_periods")))
    return (per_date
            .withColumn("day_periods", day_periods("trading_date", market.zone,
                                                   market.period_seconds))
            .where(F.col("day_periods") != market.normal_day_periods)
            .select("trading_date", "day_periods", "benchmark_periods"))


def missing_trading_days(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Calendar days with no clean row at a benchmark node, between its first and
    last clean day."""
    bench = clean.where(F.col("poc").isin(market.benchmark_codes))
    present = bench.select("poc", "trading_date").distinct()
    spans = bench.groupBy("poc").agg(F.min("trading_date").alias("_first"),
                                     F.max("trading_date").alias("_last"))
    calendar = spans.select(
        "poc", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("trading_date"))
    return calendar.join(present, ["poc", "trading_date"], "left_anti")


def colliding_periods(clean: DataFrame) -> DataFrame:
    """Clean rows of one node that start at the same instant."""
    return (clean.groupBy("poc", "interval_start_utc")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("price_nzd_mwh").alias("min_price"),
                 F.max("price_nzd_mwh").alias("max_price"),
                 F.min("trading_date").alias("first_date"),
                 F.max("trading_date").alias("last_date"))
            .where(F.col("rows") > 1))


def rule_violations(quarantine: DataFrame, rule_names: tuple[str, ...] = PRICE_RULE_NAMES
                    ) -> DataFrame:
    """Per rule (all of them, violated or not): rows breaking it, distinct nodes,
    and the date range.  One pass computes every rule's figures side by side,
    then they are unpivoted to one row per rule."""
    aggs = []
    for i, rule in enumerate(rule_names):
        hit = F.array_contains("failed_rules", rule)
        aggs += [F.count_if(hit).alias(f"r{i}"),
                 F.count_distinct(F.when(hit, F.col("poc"))).alias(f"n{i}"),
                 F.min(F.when(hit, F.col("trading_date"))).alias(f"f{i}"),
                 F.max(F.when(hit, F.col("trading_date"))).alias(f"l{i}")]
    wide = quarantine.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").alias("rows"),
                 F.col(f"n{i}").alias("nodes"), F.col(f"f{i}").alias("first_date"),
                 F.col(f"l{i}").alias("last_date"))
        for i, rule in enumerate(rule_names)])
    return wide.select(F.inline(rows))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows and date range per combination of failed rules."""
    return (quarantine.groupBy("failed_rules")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("trading_date").alias("first_date"),
                 F.max("trading_date").alias("last_date")))


def placeholder_runs(quarantine: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a node delivered placeholder prices.

    Classic gaps-and-islands: per node, a date minus its rank among the node's
    distinct dates is constant along a run.  The window holds one row per node
    and day, so its groups are bounded by the calendar, not by the row count.
    """
    days = (quarantine.where(F.array_contains("failed_rules", "not_placeholder")
                             & F.col("poc").isNotNull() & F.col("trading_date").isNotNull())
            .groupBy("poc", "trading_date").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("poc").orderBy("trading_date")
    islands = days.withColumn("_run", F.date_sub("trading_date", F.row_number().over(w)))
    return (islands.groupBy("poc", "_run")
            .agg(F.min("trading_date").alias("first_date"),
                 F.max("trading_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("n").cast("long").alias("rows"))
            .drop("_run"))


def quality_report(raw: DataFrame, clean: DataFrame, quarantine: DataFrame,
                   market: Market = DEFAULT_MARKET) -> DataFrame:
    """One row: raw, clean and quarantined rows, clean date range, nodes, and
    primary-benchmark days with an odd period count.

    Each figure is an uncorrelated scalar subquery; Spark merges the ones that
    share a plan, so the clean table is aggregated once for four figures.
    """
    spark = raw.sparkSession

    def scalar(df: DataFrame, expr):
        return df.select(expr).scalar()

    return spark.range(1).select(
        scalar(raw, F.count(F.lit(1))).alias("bronze_rows"),
        scalar(clean, F.count(F.lit(1))).alias("silver_rows"),
        scalar(quarantine, F.count(F.lit(1))).alias("quarantined_rows"),
        scalar(clean, F.min("trading_date")).alias("first_day"),
        scalar(clean, F.max("trading_date")).alias("last_day"),
        scalar(clean, F.count_distinct("poc")).alias("nodes"),
        scalar(period_completeness(clean, market), F.count(F.lit(1)))
        .alias("days_with_odd_period_counts"),
    )


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: passed, the failed checks in order, and the figures they use."""
    checks = F.array_compact(F.array(
        F.when(F.col("silver_rows") == 0, F.lit("silver_empty")),
        F.when(F.col("days_with_odd_period_counts") > 0, F.lit("odd_period_counts")),
    ))
    return report.select(
        (F.size(checks) == 0).alias("passed"),
        checks.alias("failed_checks"),
        "silver_rows",
        "days_with_odd_period_counts",
    )


class QualityGateError(RuntimeError):
    """Raised when the gate blocks publication."""


def enforce_gate(gate: DataFrame) -> dict:
    """Evaluate the one-row gate and raise when a check failed."""
    row = gate.first()
    if row is None or not row["passed"]:
        failed = [] if row is None else list(row["failed_checks"])
        raise QualityGateError(f"quality gate failed: {', '.join(failed) or 'no report row'}")
    return row.asDict()
