"""Ordered operators over period tables: change against the previous period, running totals,
first-period values and the least-squares trend.

Rows are ordered by explicit columns (a table has no row order of its own). With ``by`` keys the
window is partitioned and runs distributed; without keys it runs in one partition, which is meant
for period and report tables (one row per year or month), never for fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.numeric import safe_divide


def _window(order_by: Sequence[str], by: Sequence[str] = ()):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order_by)


def period_change(
    df: DataFrame,
    value: str = "sales",
    order_by: Sequence[str] = ("year",),
    by: Sequence[str] = (),
    lag: int = 1,
) -> DataFrame:
    """Add ``sales_lag_1``, ``diff_1`` and ``pct_diff_1``.

    The lag is the value ``lag`` rows earlier in ``order_by`` order (rows, not calendar periods:
    a missing period is skipped). On the first rows the lag is the row's own value, so the change
    there is 0. The ratio is null when the lag is 0.
    """
    w = _window(order_by, by)
    lagged = F.coalesce(F.lag(value, lag).over(w), F.col(value))
    out = df.withColumn(f"{value}_lag_{lag}", lagged)
    out = out.withColumn(f"diff_{lag}", F.col(value) - F.col(f"{value}_lag_{lag}"))
    return out.withColumn(f"pct_diff_{lag}", safe_divide(f"diff_{lag}", f"{value}_lag_{lag}"))


def running_sum(df: DataFrame, value: str, out: str, order_by: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Running total in row order; a row frame, so ties in ``order_by`` are not merged."""
    w = _window(order_by, by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def first_value(df: DataFrame, value: str, out: str, order_by: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The value of the first row in ``order_by`` order, on every row."""
    w = _window(order_by, by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out, F.first(value).over(w))


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: ``slope``, ``intercept`` and ``fitted`` on every row.

    Slope and intercept are null with fewer than two distinct ``x`` values.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    out = df.withColumn("slope", F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).over(w))
    out = out.withColumn("intercept", F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).over(w))
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))
