"""Data-quality reports over the delivered order lines: repeats, late deliveries, rejects and a
count of each kind of dirt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import month_number
from velostat.operators.joins import broadcast_if_small, star_join
from velostat.operators.orderlines import KEY, ORDERLINE_COLUMNS, has_key, rejected_lines, spread
from velostat.plans.wide import CURRENT_VERSIONS_CTE
from velostat.sources.tables import read_bikes, read_bikeshops, read_orderlines


def duplicate_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once (equal in every column) with their number of copies."""
    ol = spread(read_orderlines(spark, data_dir), "source_file", "row_index")
    copies = ol.groupBy(*ORDERLINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.select("source_file", "row_index", "order_id", "order_line", "copies")


def months_late() -> F.Column:
    """Whole months between the order month and the load month, minus the normal one month."""
    return (month_number("loaded_at") - month_number("order_date") - 1).cast("int")


def late_orderlines_of(distinct_rows: DataFrame) -> DataFrame:
    late = distinct_rows.where(F.col("order_date").isNotNull()).withColumn("months_late", months_late())
    return late.where(F.col("months_late") >= 1)


def late_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded one or more months after the month following their order month."""
    late = late_orderlines_of(read_orderlines(spark, data_dir).distinct())
    return late.select("source_file", "row_index", "order_id", "order_line", "order_date", "loaded_at", "months_late")


def join_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with its product and shop, which are null where there is no match."""
    bikes, shops = read_bikes(spark, data_dir), read_bikeshops(spark, data_dir)
    joined = star_join(read_orderlines(spark, data_dir), [(bikes, [("product_id", "bike_id")]), (shops, [("customer_id", "bikeshop_id")])])
    parts = {name: F.get(F.split("description", " - "), F.lit(k)) for k, name in enumerate(("category_1", "category_2", "frame_material"))}
    parts |= {name: F.get(F.split("location", ", "), F.lit(k)) for k, name in enumerate(("city", "state"))}
    return joined.withColumns(parts | {"total_price": F.col("price") * F.col("quantity")}).select(*JOINED_COLUMNS)


def orderline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept out of the wide table, each with the first reason it failed."""
    return rejected_lines(read_orderlines(spark, data_dir), read_bikes(spark, data_dir), read_bikeshops(spark, data_dir))


JOINED_COLUMNS = [
    "order_date", "order_id", "customer_id", "product_id", "order_line", "quantity", "price", "total_price", "source_file",
    "row_index", "loaded_at", "model", "category_1", "category_2", "frame_material", "bikeshop_name", "city", "state",
]

QUALITY_CHECKS = [
    "raw_rows",
    "repeated_rows",
    "resent_keys",
    "null_order_date",
    "null_customer_id",
    "null_product_id",
    "null_quantity",
    "negative_quantity",
    "unknown_customer",
    "unknown_product",
    "late_rows",
]


def orderline_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check with the number of rows (or keys) it finds; zero when clean.

    One shuffle brings all rows of a line together. There they are grouped into distinct rows with their number
    of copies, and these into lines, so every check comes from sums over the lines. Re-sent keys are non-null
    ``(order_id, order_line)`` pairs with more than one distinct row.
    """
    # Rows without an order number are dealt by their row number instead of all to one task.
    dealt = read_orderlines(spark, data_dir).withColumn("_order", F.coalesce("order_id", "row_index"))
    ol = spread(dealt, "_order", "order_line")
    copies = ol.groupBy("_order", *ORDERLINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    shops = broadcast_if_small(read_bikeshops(spark, data_dir).select(F.col("bikeshop_id").alias("_shop")))
    bikes = broadcast_if_small(read_bikes(spark, data_dir).select(F.col("bike_id").alias("_bike")))
    flagged = copies.join(shops, copies["customer_id"] == F.col("_shop"), "left").join(
        bikes, copies["product_id"] == F.col("_bike"), "left"
    )
    found = {
        "null_order_date": F.col("order_date").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_shop").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_bike").isNull(),
        "late_rows": F.col("order_date").isNotNull() & (months_late() >= 1),
    }
    lines = flagged.groupBy("_order", *KEY).agg(
        F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("_versions"), *[F.count_if(c).alias(name) for name, c in found.items()]
    )
    resent = has_key(lines) & (F.col("_versions") > 1)
    counts = lines.withColumns({"repeated_rows": F.col("raw_rows") - F.col("_versions"), "resent_keys": resent.cast("long")}).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS]
    )
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("row_count")) for c in QUALITY_CHECKS])))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.

_MONTHS_LATE = (
    "CAST((12 * year(loaded_at) + month(loaded_at)) - (12 * year(order_date) + month(order_date)) - 1 AS INTEGER)"
)
DUPLICATE_ORDERLINES_SQL = """
SELECT source_file, row_index, order_id, order_line, copies FROM (
  SELECT source_file, row_index, order_id, order_line, order_date, customer_id, product_id, quantity, loaded_at,
         count(*) AS copies
  FROM orderlines
  GROUP BY source_file, row_index, order_id, order_line, order_date, customer_id, product_id, quantity, loaded_at
  HAVING count(*) > 1)"""
LATE_ORDERLINES_SQL = f"""
SELECT source_file, row_index, order_id, order_line, order_date, loaded_at, {_MONTHS_LATE} AS months_late
FROM (SELECT DISTINCT * FROM orderlines)
WHERE order_date IS NOT NULL AND {_MONTHS_LATE} >= 1"""
ORDERLINE_REJECTS_SQL = "WITH" + CURRENT_VERSIONS_CTE + """,
nk AS (SELECT DISTINCT source_file, row_index, order_id, order_line, order_date, customer_id, product_id,
              quantity, loaded_at
       FROM orderlines WHERE order_id IS NULL OR order_line IS NULL),
rc AS (SELECT c.source_file, c.row_index, c.order_id, c.order_line,
              CASE WHEN c.order_date IS NULL THEN 'null order_date'
                   WHEN c.quantity IS NULL THEN 'null quantity'
                   WHEN c.customer_id IS NULL THEN 'null customer_id'
                   WHEN s.bikeshop_id IS NULL THEN 'unknown customer'
                   WHEN c.product_id IS NULL THEN 'null product_id'
                   WHEN b.bike_id IS NULL THEN 'unknown product'
                   WHEN b.price IS NULL THEN 'null price' END AS reason
       FROM cur c LEFT JOIN bikes b ON c.product_id = b.bike_id LEFT JOIN bikeshops s ON c.customer_id = s.bikeshop_id)
SELECT source_file, row_index, order_id, order_line, 'null key' AS reason FROM nk
UNION ALL SELECT * FROM rc WHERE reason IS NOT NULL"""
ORDERLINE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM orderlines),
f AS (SELECT d.*, s.bikeshop_id AS shop, b.bike_id AS bike FROM d
      LEFT JOIN bikeshops s ON d.customer_id = s.bikeshop_id LEFT JOIN bikes b ON d.product_id = b.bike_id)
SELECT * FROM (VALUES
  ('raw_rows', (SELECT count(*) FROM orderlines)),
  ('repeated_rows', (SELECT count(*) FROM orderlines) - (SELECT count(*) FROM d)),
  ('resent_keys', (SELECT count(*) FROM (SELECT order_id, order_line FROM d
                                         WHERE order_id IS NOT NULL AND order_line IS NOT NULL
                                         GROUP BY ALL HAVING count(*) > 1))),
  ('null_order_date', (SELECT count(*) FROM d WHERE order_date IS NULL)),
  ('null_customer_id', (SELECT count(*) FROM d WHERE customer_id IS NULL)),
  ('null_product_id', (SELECT count(*) FROM d WHERE product_id IS NULL)),
  ('null_quantity', (SELECT count(*) FROM d WHERE quantity IS NULL)),
  ('negative_quantity', (SELECT count(*) FROM d WHERE quantity < 0)),
  ('unknown_customer', (SELECT count(*) FROM f WHERE customer_id IS NOT NULL AND shop IS NULL)),
  ('unknown_product', (SELECT count(*) FROM f WHERE product_id IS NOT NULL AND bike IS NULL)),
  ('late_rows', (SELECT count(*) FROM d WHERE order_date IS NOT NULL AND {_MONTHS_LATE} >= 1))
) AS t(check_name, row_count)"""

JOIN_ORDERLINES_SQL = """
SELECT o.order_date, o.order_id, o.customer_id, o.product_id, o.order_line, o.quantity, b.price, b.price * o.quantity AS total_price,
       o.source_file, o.row_index, o.loaded_at, b.model, string_split(b.description, ' - ')[1] AS category_1,
       string_split(b.description, ' - ')[2] AS category_2, string_split(b.description, ' - ')[3] AS frame_material,
       s.bikeshop_name, string_split(s.location, ', ')[1] AS city, string_split(s.location, ', ')[2] AS state
FROM orderlines o LEFT JOIN bikes b ON b.bike_id = o.product_id LEFT JOIN bikeshops s ON s.bikeshop_id = o.customer_id"""
