"""Per-node summaries over the whole clean history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start, season
from tidemark.functions.stats import nearest_rank

PRICE = "price_nzd_mwh"


def node_daily(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per node and day: mean, min, max, nearest-rank p95, spike, negative and all periods."""
    price = F.col(PRICE)
    return (clean.groupBy("poc", "trading_date")
            .agg(F.avg(price).alias("avg_price"),
                 F.min(price).alias("min_price"),
                 F.max(price).alias("max_price"),
                 nearest_rank(price, 0.95).alias("p95_price"),
                 F.count_if(price > F.lit(market.spike_threshold)).alias("spike_periods"),
                 F.count_if(price < 0).alias("negative_periods"),
                 F.count(F.lit(1)).alias("periods")))


def node_monthly(daily: DataFrame) -> DataFrame:
    """Per node and month: unweighted mean of daily means, spikes, days, periods."""
    return (daily.groupBy("poc", month_start("trading_date").alias("month"))
            .agg(F.avg("avg_price").alias("avg_price"),
                 F.sum("spike_periods").cast("long").alias("spike_periods"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("periods").cast("long").alias("periods")))


def node_hourly(clean: DataFrame) -> DataFrame:
    """Mean price and periods per node, season and local hour."""
    return (clean.groupBy("poc", season("trading_date").alias("season"),
                          F.hour("interval_start_nz").alias("hour"))
            .agg(F.avg(PRICE).alias("avg_price"), F.count(F.lit(1)).alias("periods")))


def node_coverage(clean: DataFrame) -> DataFrame:
    """Per node: first and last day, days and periods reported, days missing between."""
    per_day = clean.groupBy("poc", "trading_date").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("poc")
            .agg(F.min("trading_date").alias("first_date"),
                 F.max("trading_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("n").cast("long").alias("periods"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long")))


def negative_by_year(clean: DataFrame) -> DataFrame:
    """Negative-price periods per node and year, with the lowest price."""
    return (clean.where(F.col(PRICE) < 0)
            .groupBy("poc", F.year("trading_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("negative_periods"),
                 F.min(PRICE).alias("min_price"),
                 F.count_distinct("trading_date").alias("days")))


def monthly_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per node and month.

    The quantile sketch has a rank error of at most n / accuracy and returns
    values of the group; it merges map-side, so a node that holds a large share
    of all rows never gathers its values in one task.
    """
    q = F.percentile_approx(PRICE, [0.05, 0.5, 0.95], accuracy)
    return (clean.groupBy("poc", month_start("trading_date").alias("month"))
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("periods"))
            .select("poc", "month", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"), "periods"))


#: Items that a stored summary keeps of each scale of its prices; the rank error is about 0.4 % of n with 1,000.
SUMMARY_ITEMS = 1000


def price_summaries(clean: DataFrame) -> DataFrame:
    """``poc, month, periods, summary``: a quantile sketch of each node's prices in each month, of bounded size."""
    return clean.groupBy("poc", month_start("trading_date").alias("month")).agg(
        F.count("*").alias("periods"), F.kll_sketch_agg_double(PRICE, F.lit(SUMMARY_ITEMS)).alias("summary"))


def yearly_quantiles(summaries: DataFrame) -> DataFrame:
    """5th, 50th and 95th percentile prices of each node and year and, as scope ALL, of all nodes together.

    They come from merged summaries alone, and each is one of the prices.
    """
    merged = (summaries.select(F.explode(F.array("poc", F.lit("ALL"))).alias("scope"), F.year("month").alias("year"), "periods", "summary")
              .groupBy("scope", "year")
              .agg(F.kll_merge_agg_double("summary", F.lit(SUMMARY_ITEMS)).alias("summary"), F.sum("periods").alias("periods")))
    return merged.select("scope", "year", *(F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name)
                                            for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))), "periods")
