"""Analytics at the benchmark nodes: daily and monthly summaries, intraday
profiles, spreads and node premiums over the primary benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import clock_bucket, month_start, season
from tidemark.functions.stats import nearest_rank

PRICE = "price_nzd_mwh"


def daily_reference(clean: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per benchmark node and day: mean, peak, nearest-rank 95th percentile,
    spike periods, periods, and the node's label."""
    price = F.col(PRICE)
    labels = F.create_map(*[F.lit(x) for pair in market.benchmarks for x in pair])
    return (clean.where(F.col("poc").isin(market.benchmark_codes))
            .groupBy("trading_date", "poc")
            .agg(F.avg(price).alias("avg_price"),
                 F.max(price).alias("max_price"),
                 nearest_rank(price, 0.95).alias("p95_price"),
                 F.count_if(price > F.lit(market.spike_threshold)).alias("spike_periods"),
                 F.count(F.lit(1)).alias("periods"))
            .withColumn("node", labels[F.col("poc")]))


def monthly_reference(daily: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Benchmark months side by side: unweighted mean of daily means and summed
    spikes per node, and the spread of the first node over the second."""
    codes = market.benchmark_codes
    pivoted = (daily.withColumn("month", month_start("trading_date"))
               .groupBy("month")
               .pivot("poc", codes)
               .agg(F.avg("avg_price").alias("price"), F.sum("spike_periods").alias("spikes")))
    cols = [F.col("month")]
    for code in codes:
        cols += [F.col(f"`{code}_price`").alias(f"{code.lower()}_price"),
                 F.col(f"`{code}_spikes`").cast("long").alias(f"{code.lower()}_spikes")]
    first, second = codes[0].lower(), codes[1].lower()
    return (pivoted.select(*cols)
            .withColumn("north_south_spread", F.col(f"{first}_price") - F.col(f"{second}_price")))


def hourly_profile(clean: DataFrame, since: str | None = None,
                   market: Market = DEFAULT_MARKET) -> DataFrame:
    """Mean primary-benchmark price by season and local hour since a date."""
    since = since or market.recent_since
    return (clean.where((F.col("poc") == market.primary)
                        & (F.col("trading_date") >= F.lit(since).cast("date")))
            .groupBy(season("trading_date").alias("season"),
                     F.hour("interval_start_nz").alias("hour"))
            .agg(F.avg(PRICE).alias("avg_price")))


def seasonal_peak(clean: DataFrame, since: str | None = None, bucket_minutes: int = 30,
                  market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per season, the local time-of-day bucket with the highest mean price at
    the primary benchmark (earliest bucket on ties)."""
    since = since or market.recent_since
    means = (clean.where((F.col("poc") == market.primary)
                         & (F.col("trading_date") >= F.lit(since).cast("date")))
             .groupBy(season("trading_date").alias("season"),
                      clock_bucket("interval_start_nz", bucket_minutes).alias("bucket_start"))
             .agg(F.avg(PRICE).alias("avg_price")))
    w = Window.partitionBy("season").orderBy(F.col("avg_price").desc(), F.col("bucket_start"))
    return (means.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("season", "bucket_start", "avg_price"))


def island_spread(daily: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Daily north and south benchmark means and their difference."""
    north, south = market.primary, market.secondary
    out = (daily.groupBy("trading_date")
           .agg(F.max(F.when(F.col("poc") == north, F.col("avg_price"))).alias("north_price"),
                F.max(F.when(F.col("poc") == south, F.col("avg_price"))).alias("south_price")))
    return out.withColumn("spread", F.col("north_price") - F.col("south_price"))


def top_spike_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k benchmark days with the most spike periods, ranked 1..k."""
    order = [F.col("spike_periods").desc(), F.col("trading_date"), F.col("poc")]
    top = daily.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "trading_date", "poc",
                      "spike_periods", "max_price")


def incomplete_months(monthly: DataFrame, daily: DataFrame,
                      market: Market = DEFAULT_MARKET) -> DataFrame:
    """Months where one benchmark has no day, with the other node's day count."""
    a, b = market.primary, market.secondary
    days = (daily.withColumn("month", month_start("trading_date"))
            .groupBy("month")
            .agg(F.count_if(F.col("poc") == a).alias("_a_days"),
                 F.count_if(F.col("poc") == b).alias("_b_days")))
    gaps = monthly.where(F.col(f"{a.lower()}_price").isNull()
                         | F.col(f"{b.lower()}_price").isNull())
    return (gaps.join(days, "month", "left")
            .select("month",
                    F.when(F.col(f"{a.lower()}_price").isNull(), F.lit(a))
                    .otherwise(F.lit(b)).alias("missing_node"),
                    F.when(F.col(f"{a.lower()}_price").isNull(), F.col("_b_days"))
                    .otherwise(F.col("_a_days")).alias("present_days")))


def benchmark_pairs(clean: DataFrame, since: str | None = None,
                    market: Market = DEFAULT_MARKET) -> DataFrame:
    """Every clean price since a date next to the primary benchmark's price for
    the same date and period.

    The benchmark side holds one row per (date, period), so the join never
    multiplies rows; its size grows with the date range, not with the number
    of nodes, and adaptive execution broadcasts it once its measured size is
    small enough, keeping the sort-merge join otherwise.
    """
    since = since or market.recent_since
    recent = clean.where(F.col("trading_date") >= F.lit(since).cast("date"))
    bench = (recent.where(F.col("poc") == market.primary)
             .select("trading_date", "trading_period", F.col(PRICE).alias("benchmark_price")))
    return (recent.select("poc", "trading_date", "trading_period", F.col(PRICE).alias("price"))
            .join(bench, ["trading_date", "trading_period"], "inner")
            .select("poc", "trading_date", "trading_period", "price", "benchmark_price",
                    (F.col("price") - F.col("benchmark_price")).alias("difference")))


def node_premium(clean: DataFrame, grid_points: DataFrame, since: str | None = None,
                 market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per node: mean price and mean premium over the primary benchmark across
    the periods both priced, with the node's grid location.

    Pairs are aggregated to one row per node before the dimension is joined,
    so the enrichment join is node-sized.
    """
    pairs = benchmark_pairs(clean, since, market)
    per_node = (pairs.groupBy("poc")
                .agg(F.avg("price").alias("avg_price"),
                     F.avg("difference").alias("premium_vs_benchmark"),
                     F.count(F.lit(1)).alias("periods")))
    location = grid_points.select("poc", "island", "zone", "region", "description",
                                  "nztm_easting", "nztm_northing")
    return per_node.join(location, "poc", "left")


def regional_premium(premium: DataFrame) -> DataFrame:
    """Node premiums summarised by network reporting region (NULL region kept)."""
    return (premium.groupBy("region")
            .agg(F.count(F.lit(1)).alias("nodes"),
                 F.avg("premium_vs_benchmark").alias("avg_premium"),
                 F.min("premium_vs_benchmark").alias("min_premium"),
                 F.max("premium_vs_benchmark").alias("max_premium")))
