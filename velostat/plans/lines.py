"""Distribution of order-line and order values: quartiles, High/Medium/Low bands and tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.operators.ordinal import exact_quantiles, global_ntile
from velostat.plans.sales import order_value_of
from velostat.plans.wide import VALID_LINES_CTE as _V
from velostat.plans.wide import valid_current_lines
from velostat.session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def _one_row(spark: SparkSession, names: list[str], values: list[float | None]) -> DataFrame:
    return spark.range(1).select(*[F.lit(v).cast("double").alias(n) for n, v in zip(names, values)])


def line_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact type-7 quartiles of order-line value."""
    v = valid_current_lines(spark, data_dir)
    return _one_row(spark, ["q25", "q50", "q75"], exact_quantiles(v, "total_price", QUARTILES))


def band(value: Column, q25: float | None, q75: float | None) -> Column:
    """``High`` above the third quartile, ``Medium`` above the first, else ``Low`` (strict)."""
    return F.when(value > F.lit(q75), "High").when(value > F.lit(q25), "Medium").otherwise("Low")


def with_quartile_band(df: DataFrame, value: str, name: str = "band") -> DataFrame:
    q25, _, q75 = exact_quantiles(df, value, QUARTILES)
    return df.withColumn(name, band(F.col(value), q25, q75))


def line_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line labelled High, Medium or Low by the quartiles of line value."""
    v = valid_current_lines(spark, data_dir).select("order_id", "order_line", "total_price")
    return with_quartile_band(v, "total_price")


def order_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order labelled High, Medium or Low by the quartiles of order value."""
    ensure_checkpoint_dir(spark)
    orders = order_value_of(valid_current_lines(spark, data_dir)).checkpoint()  # for the quartiles and for the labels
    return with_quartile_band(orders, "total_price")


def line_value_tiles(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """All lines split into ``n`` equal-count tiles by value (ties by order id and line)."""
    v = valid_current_lines(spark, data_dir).select("order_id", "order_line", "total_price")
    return global_ntile(v, n, ["total_price", "order_id", "order_line"], "total_price")


def approx_line_value_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of line value from a bounded-memory sketch (rank error about 1 / ``accuracy``)."""
    v = valid_current_lines(spark, data_dir)
    q = F.percentile_approx("total_price", list(QUARTILES), accuracy)
    return v.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.

LINE_VALUE_QUARTILES_SQL = _V + """
SELECT quantile_cont(total_price, 0.25) AS q25, quantile_cont(total_price, 0.5) AS q50,
       quantile_cont(total_price, 0.75) AS q75
FROM v"""
LINE_VALUE_BANDS_SQL = _V + """
, q AS (SELECT quantile_cont(total_price, 0.25) AS q25, quantile_cont(total_price, 0.75) AS q75 FROM v)
SELECT order_id, order_line, total_price,
       CASE WHEN total_price > q75 THEN 'High' WHEN total_price > q25 THEN 'Medium' ELSE 'Low' END AS band
FROM v, q"""
ORDER_SIZE_BANDS_SQL = _V + """
, o AS (SELECT order_id, SUM(quantity) AS total_quantity, SUM(total_price) AS total_price FROM v GROUP BY order_id),
q AS (SELECT quantile_cont(total_price, 0.25) AS q25, quantile_cont(total_price, 0.75) AS q75 FROM o)
SELECT order_id, total_quantity, total_price,
       CASE WHEN total_price > q75 THEN 'High' WHEN total_price > q25 THEN 'Medium' ELSE 'Low' END AS band
FROM o, q"""
LINE_VALUE_TILES_SQL = _V + """
SELECT order_id, order_line, total_price,
       CAST(ntile(3) OVER (ORDER BY total_price, order_id, order_line) AS INTEGER) AS tile
FROM v"""
