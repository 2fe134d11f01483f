"""Quartiles in bounded memory, distinct shops per month, and the products that carry at least one
percent of units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import month_start
from velostat.operators.sketches import distinct_per_group, heavy_hitters
from velostat.plans.lines import approx_line_value_quartiles
from velostat.plans.wide import valid_current_lines

__all__ = ["approx_line_value_quartiles", "approx_shops_per_month", "approx_top_products"]


def approx_shops_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying shops per month."""
    v = valid_current_lines(spark, data_dir).select(month_start("order_date").alias("year_month"), "customer_id")
    est = distinct_per_group(v, "year_month", "customer_id")
    return est.select("year_month", F.col("estimate").alias("shops"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of all units sold."""
    v = valid_current_lines(spark, data_dir).select("product_id", "quantity")
    hot = heavy_hitters(v, "product_id", "quantity", share)
    return hot.select("product_id", F.col("estimate").cast("double").alias("quantity_est"))
