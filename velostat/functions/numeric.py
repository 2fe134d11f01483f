"""Arithmetic that returns null where the result is undefined, instead of infinities or errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ln(c: str | Column) -> Column:
    """Natural logarithm; null for zero, negative and null input."""
    x = _col(c)
    return F.when(x > 0, F.ln(x))


def safe_sqrt(c: str | Column) -> Column:
    """Square root; null for negative and null input."""
    x = _col(c)
    return F.when(x >= 0, F.sqrt(x))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b``; null when ``b`` is zero or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
