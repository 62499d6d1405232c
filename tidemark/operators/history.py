"""What was known when, and what prices did while the lakes were low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.functions.rules import price_rules
from tidemark.operators.prices import PRICE_KEY, VERSION_ORDER, valid_prices

#: Storage below this percentage of normal is low.
LOW_STORAGE = 70.0


def price_versions(valid: DataFrame) -> DataFrame:
    """Every version of each price, with the span of time in which it was the known one.

    A load starts a new version of each key it delivers, even at the same price.
    ``known_until`` is NULL for the version that still holds.  In version order
    the last row of a load is the one that counts, and the row after it starts
    the next version, so one pass over each key finds both.
    """
    following = F.lead("ingested_at").over(Window.partitionBy(*PRICE_KEY).orderBy(*VERSION_ORDER))
    return (valid.withColumn("known_until", following)
            .where("known_until IS NULL OR known_until > ingested_at")
            .select(*PRICE_KEY, "price_nzd_mwh", "source_file", F.col("ingested_at").alias("known_from"), "known_until"))


def monthly_prices_as_known(raw: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The monthly benchmark report as it stood after each load: its columns after ``known_at``.

    A month's figures change only with a load that holds valid benchmark prices
    for it.  They are computed once for each such load, from the versions known
    then, and hold for all report times up to the next.
    """
    valid = valid_prices(raw, price_rules(market)).where(F.col("poc").isin(market.benchmark_codes))
    versions = price_versions(valid).withColumn("month", month_start("trading_date"))
    changes = versions.select("month", F.col("known_from").alias("at")).distinct()
    known = versions.join(changes, "month").where("known_from <= at AND (known_until IS NULL OR known_until > at)")
    price = F.col("price_nzd_mwh")
    daily = known.groupBy("at", "month", "trading_date", "poc").agg(
        F.avg(price).alias("price"), F.count_if(price > market.spike_threshold).alias("spikes"))

    def at_node(total, code: str, name: str):
        return total(F.when(F.col("poc") == code, F.col(name))).alias(f"{code.lower()}_{name}")

    monthly = daily.groupBy("at", "month").agg(*(
        at_node(total, code, name) for code in market.benchmark_codes for total, name in ((F.avg, "price"), (F.sum, "spikes"))))
    following = F.lead("at").over(Window.partitionBy("month").orderBy("at"))
    # One value for each load, so all of them fit in a list.
    times = raw.select(F.array_sort(F.collect_set("_ingested_at"))).scalar()
    reports = monthly.withColumn("until", following).withColumn("times", times).select(
        F.explode(F.expr("filter(times, t -> t >= at AND (until IS NULL OR t < until))")).alias("known_at"), "*")
    first, second = (f"{code.lower()}_price" for code in (market.primary, market.secondary))
    return reports.drop("at", "until", "times").withColumn("north_south_spread", F.col(first) - F.col(second))


def dry_spells(national: DataFrame, daily: DataFrame, market: Market = DEFAULT_MARKET,
               low: float = LOW_STORAGE) -> DataFrame:
    """Each unbroken run of days with low national storage, and the benchmark prices during it.

    Days without storage relative to normal neither end a run nor count in it,
    but their prices do.
    """
    # National storage has one row a day, so ordering all of it in one task is cheap at any size.
    in_order = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("pct_of_mean")
    spells = (national.where(share.isNotNull()).withColumn("spell", F.count_if(share >= low).over(in_order))
              .where(share < low).groupBy("spell")
              .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                   F.count("*").alias("days"), F.min(share).alias("lowest_pct")).drop("spell"))

    def mean_at(node: str):
        return F.avg(F.when(F.col("poc") == node, F.col("avg_price")))

    during = (spells.select("first_date", F.explode(F.sequence("first_date", "last_date")).alias("trading_date"))
              .join(daily, "trading_date").groupBy("first_date")
              .agg(mean_at(market.primary).alias("north_price"), mean_at(market.secondary).alias("south_price")))
    return (spells.join(during, "first_date", "left")
            .select("first_date", "last_date", "days", "lowest_pct", "north_price", "south_price",
                    (F.col("north_price") - F.col("south_price")).alias("spread")))
