"""Unbroken spikes, the effect of revisions, and which nodes report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.functions.periods import day_periods
from tidemark.operators.prices import PRICE_KEY


def spike_episodes(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Each unbroken run of periods above the spike threshold at a node.

    Runs go on over midnight and clock changes.  Rows that share an instant count
    as one period, and each in the mean.  Only spikes are shuffled.
    """
    seconds = F.unix_seconds("interval_start_utc")
    at = Window.partitionBy("poc").orderBy(seconds)
    starts = F.coalesce(seconds - F.lag(seconds).over(at) > market.period_seconds, F.lit(True))
    spikes = clean.where(F.col("price_nzd_mwh") > market.spike_threshold).withColumn("starts", starts.cast("int"))
    episodes = spikes.withColumn("episode", F.sum("starts").over(at)).groupBy("poc", "episode").agg(
        F.min("interval_start_utc").alias("start_utc"),
        F.timestamp_seconds(F.max(seconds) + market.period_seconds).alias("end_utc"),
        F.min_by("interval_start_nz", "interval_start_utc").alias("start_nz"),
        F.avg("price_nzd_mwh").alias("avg_price"), F.max("price_nzd_mwh").alias("max_price"))
    periods = ((F.unix_seconds("end_utc") - F.unix_seconds("start_utc")) / market.period_seconds).cast("long")
    return episodes.select("poc", "start_utc", "end_utc", "start_nz", periods.alias("periods"), "avg_price", "max_price")


def revision_impact(valid: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per month and benchmark node, mean prices as first delivered and as they stand now.

    Monthly means are means of daily means.  The first delivery of a period is
    that of the earliest load and least path; the last is the one the clean table keeps.
    """
    version = F.struct("ingested_at", "source_file", "price_nzd_mwh")
    earliest = F.struct("ingested_at", "source_file", -F.col("price_nzd_mwh"))
    periods = valid.where(F.col("poc").isin(market.benchmark_codes)).groupBy(*PRICE_KEY).agg(
        F.min_by("price_nzd_mwh", earliest).alias("first"), F.max_by("price_nzd_mwh", version).alias("final"))
    days = periods.groupBy("poc", "trading_date").agg(
        F.avg("first").alias("first"), F.avg("final").alias("final"), F.count_if(F.col("first") != F.col("final")).alias("revised"))
    return (days.groupBy(month_start("trading_date").alias("month"), "poc")
            .agg(F.avg("first").alias("first_avg"), F.avg("final").alias("final_avg"), F.sum("revised").alias("revised_periods"))
            .select("month", "poc", "first_avg", "final_avg",
                    F.round(F.col("final_avg") - F.col("first_avg"), 4).alias("change"), "revised_periods"))


def node_availability(clean: DataFrame, grid_points: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per calendar day, listed nodes with a full day, a part of one or nothing, and other nodes with prices."""
    dates = clean.agg(F.min("trading_date").alias("first"), F.max("trading_date").alias("last")).where("first IS NOT NULL")
    calendar = dates.select(F.explode(F.sequence("first", "last")).alias("trading_date")).withColumn(
        "day_length", day_periods("trading_date", market.zone, market.period_seconds))
    listed = grid_points.select("poc").distinct().withColumn("listed", F.lit(True))
    found = (clean.groupBy("poc", "trading_date").agg(F.collect_set("trading_period").alias("found"))
             .join(listed, "poc", "left").join(calendar, "trading_date"))
    whole = F.expr("size(filter(found, p -> p <= day_length)) = day_length")
    days = found.select("trading_date", "listed", whole.alias("whole")).groupBy("trading_date").agg(
        F.count_if(F.col("listed") & F.col("whole")).alias("full_nodes"),
        F.count_if(F.col("listed") & ~F.col("whole")).alias("partial_nodes"),
        F.count_if(F.isnull("listed")).alias("unlisted_nodes"))
    # One row: how many nodes are listed.
    total = listed.agg(F.count("*").alias("total"))
    counts = calendar.select("trading_date").join(days, "trading_date", "left").fillna(0).join(F.broadcast(total))
    return counts.select("trading_date", "full_nodes", "partial_nodes",
                         (F.col("total") - F.col("full_nodes") - F.col("partial_nodes")).alias("silent_nodes"), "unlisted_nodes")
