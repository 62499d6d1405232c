"""Price zones against plain counting, and forecasts against their limits; prices here are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidemark.operators import forecast, zones
from tidemark.plans import batch


def test_zones_like_plain_counting(spark):
    draw = random.Random(3)
    level = {"A1": 1.0, "A2": 1.05, "A3": 1.12, "B1": 2.0, "B2": 2.05, "C": 5.0, "D": 1.0}
    rows = [(dt.date(2024, 1, 1 + t // 48), t % 48 + 1, node, round(draw.uniform(0.99, 1.01) * factor * (-1) ** (t % 3 == 0) * (10 + t % 7), 2))
            for t in range(240) for node, factor in level.items() if (node != "D" or t < 10) and draw.random() < 0.8]
    prices = {}
    for day, period, node, price in rows:
        prices.setdefault(node, {})[day, period] = price
    moments = {(r[0], r[1]) for r in rows}
    links = {node: set() for node in prices}
    for a in prices:
        for b in prices:
            shared = prices[a].keys() & prices[b].keys()
            near = sum(abs(prices[a][t] - prices[b][t]) <= 0.1 * max(abs(prices[a][t]), abs(prices[b][t])) for t in shared)
            if a != b and len(shared) >= 0.05 * len(moments) and near >= 0.75 * len(shared):
                links[a].add(b)
    zone = {node: node for node in links}
    for _ in links:
        zone = {node: min([zone[node], *(zone[other] for other in links[node])]) for node in links}
    got = zones.price_zones(spark.createDataFrame(rows, "trading_date date, trading_period int, poc string, price_nzd_mwh double"))
    assert {r.poc: (r.zone, r.zone_nodes, r.links) for r in got.collect()} == {
        node: (zone[node], list(zone.values()).count(zone[node]), len(links[node])) for node in links}
    assert zone["A3"] == "A1" and zone["D"] == "D" and zone["B2"] == "B1"


def test_forecast_beats_last_years_mean(spark, data_root):
    days = batch.daily_price_vs_storage(spark, f"{data_root}/sf0.1").select("date", "avg_price", "storage_mm3").persist()
    got = forecast.price_forecast(days).orderBy("date").collect()
    all_days = days.orderBy("date").collect()
    years = {r.date.year for r in all_days}
    assert len(got) == sum(r.date.year - 1 in years for r in all_days)
    assert all(r.estimated_price is not None and math.isfinite(r.estimated_price) for r in got)
    late = [r for r in got if sum(d.date.year < r.date.year for d in all_days) >= 300]
    errors = [sum(abs(r[name] - r.actual_price) for r in late) for name in ("estimated_price", "naive_price")]
    assert late and errors[0] <= 0.7 * errors[1]
    # Prices of a year change no estimate for it or for earlier ones.
    other = forecast.price_forecast(days.withColumn("avg_price", F.expr("IF(year(date) >= 2020, 7 * avg_price, avg_price)"))).orderBy("date").collect()
    assert all(abs(a.estimated_price - b.estimated_price) < 1e-6 for a, b in zip(got, other) if a.date.year <= 2020)
    assert any(abs(a.estimated_price - b.estimated_price) > 1 for a, b in zip(got, other) if a.date.year > 2020)
    assert forecast.price_forecast(days.limit(0)).count() == 0
