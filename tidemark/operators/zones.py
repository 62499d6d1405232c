"""Groups of nodes whose prices stay together, as they do while no line between them is full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import stored


def price_zones(clean: DataFrame, least_shared: float = 0.05, least_together: float = 0.75, tolerance: float = 0.1) -> DataFrame:
    """``poc, zone, zone_nodes, links`` of every node.

    Two nodes are linked if they share ``least_shared`` of all half-hours and if
    in ``least_together`` of those they share their prices differ by no more than
    ``tolerance`` of the larger absolute price.  A zone holds all nodes connected
    by links and is named after the least of them.

    A half-hour pairs at most as many prices as there are nodes.  The pairs are
    counted where they are made, so only one row for each pair of nodes is shuffled on.
    """
    prices = stored(clean.select("trading_date", "trading_period", "poc", F.col("price_nzd_mwh").alias("price")), "zone-prices")
    half_hours = prices.select(F.count_distinct("trading_date", "trading_period")).scalar()
    other = prices.select("trading_date", "trading_period", F.col("poc").alias("b"), F.col("price").alias("other"))
    near = F.abs(F.col("price") - F.col("other")) <= tolerance * F.greatest(F.abs("price"), F.abs("other"))
    pairs = (prices.withColumnRenamed("poc", "a").join(other, ["trading_date", "trading_period"]).where("a < b")
             .groupBy("a", "b").agg(F.count("*").alias("shared"), F.count_if(near).alias("together")))
    links = stored(pairs.where((F.col("shared") >= least_shared * half_hours) & (F.col("together") >= least_together * F.col("shared")))
                   .select("a", "b"), "zone-links")

    zones = connected_components(links).select(F.col("node").alias("poc"), F.col("component").alias("zone"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("poc")).groupBy("poc").agg(F.count("*").alias("links"))
    nodes = (prices.select("poc").distinct().join(zones, "poc", "left").join(degrees, "poc", "left")
             .select("poc", F.coalesce("zone", "poc").alias("zone"), F.coalesce("links", F.lit(0)).alias("links")))
    sizes = nodes.groupBy("zone").agg(F.count("*").alias("zone_nodes"))
    return nodes.join(sizes, "zone").select("poc", "zone", "zone_nodes", "links")
