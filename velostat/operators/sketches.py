"""Distinct counts and heavy hitters per key, each from one grouped pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, key: str) -> DataFrame:
    """Number of distinct non-null ``key`` per ``group``, as ``estimate``.

    Pairs are made unique first, so a large group is counted from many tasks."""
    return df.select(group, key).distinct().groupBy(group).agg(F.count(key).alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float = 0.01) -> DataFrame:
    """Keys whose ``weight`` sum is at least ``share`` of the total, with that sum as ``estimate``.

    Weights may be negative. The sums have one row per key; the total is taken from them, not from
    another pass over ``df``."""
    sums = df.groupBy(key).agg(F.sum(weight).alias("estimate")).where(F.col("estimate").isNotNull())
    # The total of partial sums is one row.
    total = sums.groupBy().agg(F.sum("estimate").alias("_total"))
    return sums.join(F.broadcast(total), F.col("estimate") >= share * F.col("_total")).where(F.col(key).isNotNull()).select(key, "estimate")
