"""Tolerant casts: malformed text becomes NULL instead of failing an ANSI job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-mm-dd.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# What Java's parser takes beside decimal numerals and the words for infinity and NaN: 5d, 5f and 0x1p3.
NOT_DECIMAL = "[dDxX]|[0-9.][fF]"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: str | Column, to: str) -> Column:
    """Cast that yields NULL for text the target type cannot hold."""
    return as_col(c).try_cast(to)


def iso_date(c: str | Column) -> Column:
    """The date written as yyyy-mm-dd, or NULL for anything else.

    A plain cast would also accept '2025' or '2025-01-01T00:00', so the shape
    is checked first and impossible days such as 2015-02-31 still give NULL.
    """
    text = as_col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def number(c: str | Column) -> Column:
    """The double written as a decimal numeral, or NULL for anything else."""
    text = as_col(c)
    return F.when(~text.rlike(NOT_DECIMAL), text.try_cast("double"))
