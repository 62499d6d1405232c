"""Daily benchmark prices as lake storage, season and trend lead to expect them."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each year back counts this much less.
FADING = 0.8
#: Keeps coefficients small while there are few days to learn from.
RIDGE = 1e-3


def _features() -> list[Column]:
    """What a day's price depends on: a constant, the time of the year, storage and the years gone by."""
    angle = F.dayofyear("date") * (2 * 3.141592653589793 / 366)
    seasons = [wave(angle * n) for n in (1, 2) for wave in (F.sin, F.cos)]
    return [F.lit(1.0), *seasons, F.col("storage_mm3") / 1000, F.datediff("date", F.lit("2010-01-01").cast("date")) / 3652.5]


def price_forecast(days: DataFrame) -> DataFrame:
    """``date, actual_price, naive_price, estimated_price`` of each day whose preceding year has days too.

    ``days`` has ``date``, ``avg_price`` and ``storage_mm3``.  The naive price is
    the mean of the preceding year.  The estimate comes from a linear regression
    of the price's logarithm on all days of earlier years.  For that a year needs
    no more than the sums of products of its features, so each day is read once
    and only these few numbers for each year come to the driver.
    """
    import numpy as np

    features = _features()
    size = len(features)
    days = days.withColumn("year", F.year("date"))
    target = F.ln(F.greatest("avg_price", F.lit(1.0)))
    places = [*combinations_with_replacement(range(size), 2), *((i, size) for i in range(size))]
    columns = [*features, target]
    sums = days.groupBy("year").agg(*(F.sum(columns[i] * columns[j]).alias(f"s{k}") for k, (i, j) in enumerate(places)),
                                    F.avg("avg_price").alias("mean")).orderBy("year").collect()
    models, products, totals, last = [], np.zeros((size, size)), np.zeros(size), None
    for row in sums:
        if last is not None:
            faded = FADING ** (row.year - last.year)
            products, totals = products * faded, totals * faded
            if row.year == last.year + 1:
                weights = np.linalg.solve(products + RIDGE * np.eye(size), totals)
                models.append((row.year, last["mean"], weights.tolist()))
        for k, (i, j) in enumerate(places):
            if j == size:
                totals[i] += row[f"s{k}"]
            else:
                products[i, j] = products[j, i] = products[i, j] + row[f"s{k}"]
        last = row
    by_year = days.sparkSession.createDataFrame(models, "year INT, naive_price DOUBLE, weights ARRAY<DOUBLE>")
    expected = sum((F.col("weights")[i] * feature for i, feature in enumerate(features)), F.lit(0.0))
    return days.join(by_year, "year").select(
        "date", F.col("avg_price").alias("actual_price"), "naive_price",
        F.exp(F.least(expected, F.lit(20.0))).alias("estimated_price"))
