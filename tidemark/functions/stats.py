"""Small statistics kept inside built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import as_col


def percent_of(value: str | Column, baseline: str | Column, digits: int = 1) -> Column:
    """100 x value / baseline rounded half away from zero; NULL for a zero baseline."""
    return F.round(F.try_divide(as_col(value) * 100, as_col(baseline)), digits)


def nearest_rank(value: str | Column, q: float) -> Column:
    """Value at rank ceil(q n) of the group's n values in ascending order.

    The quantile sketch keeps every value exactly while a group holds fewer
    values than its accuracy, which a trading day (at most 50 periods) always
    does, and in that range it returns the nearest-rank value.
    """
    return F.percentile_approx(as_col(value), q, 10000)
