"""The wide table of valid current order lines, and the job that writes it.

Every sales report reads this table: order lines joined to their product and shop, the product
description split into two category levels and the frame material, the shop location split into
city and state, and the line value ``price * quantity``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.operators.orderlines import (
    NULL_KEY,
    current_versions,
    null_key_rows,
    valid_lines,
    wide_table,
    with_reject_reason,
)
from velostat.session import run_dir
from velostat.sources.tables import read_bikes, read_bikeshops, read_orderlines

REJECT_COLUMNS = ["source_file", "row_index", "order_id", "order_line", "reason"]


def valid_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table computed from the delivered tables in ``data_dir`` (lazy, nothing written)."""
    return wide_table(read_orderlines(spark, data_dir), read_bikes(spark, data_dir), read_bikeshops(spark, data_dir))


def write_wide_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the wide table and the rejected rows as Parquet below ``out_dir``; return the table.

    The current versions are written first and both outputs are derived from that table, so the
    versioning shuffle runs once and the lineage is cut there. The written table is read back and
    checked: its rows plus the rejected current versions must account for every current version.
    """
    orderlines = read_orderlines(spark, data_dir)
    bikes, shops = read_bikes(spark, data_dir), read_bikeshops(spark, data_dir)
    current_path = os.path.join(out_dir, "current_versions")
    wide_path, rejects_path = os.path.join(out_dir, "wide"), os.path.join(out_dir, "rejects")
    current_versions(orderlines).write.mode("errorifexists").parquet(current_path)
    current = spark.read.parquet(current_path)
    valid_lines(current, bikes, shops).write.mode("errorifexists").parquet(wide_path)
    null_keys = null_key_rows(orderlines).select(*REJECT_COLUMNS[:-1], F.lit(NULL_KEY).alias("reason"))
    failed = with_reject_reason(current, bikes, shops).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    null_keys.unionByName(failed).write.mode("errorifexists").parquet(rejects_path)
    written = spark.read.parquet(wide_path)
    rejected = spark.read.parquet(rejects_path)
    keys = current.count()
    wide_rows = written.count()
    rejected_keys = rejected.where(F.col("reason") != NULL_KEY).count()
    if wide_rows + rejected_keys != keys:
        raise RuntimeError(f"wide table check failed: {wide_rows} rows + {rejected_keys} rejected != {keys} keys")
    return written


def wrangle_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and verify the wide table in a new folder of the work area; return it."""
    return write_wide_table(spark, data_dir, run_dir(spark, "wide_table"))


# Reference SQL (DuckDB) for the wide table, used by the tests as an independent statement of
# what the table holds. Other reports' SQL starts from this common table expression ``v``.
CURRENT_VERSIONS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_line
                                 ORDER BY loaded_at DESC, source_file DESC, row_index DESC) AS rn
    FROM orderlines WHERE order_id IS NOT NULL AND order_line IS NOT NULL) t
  WHERE rn = 1)"""

VALID_LINES_CTE = (
    "WITH"
    + CURRENT_VERSIONS_CTE
    + """,
v AS (
  SELECT CAST(c.order_date AS DATE) AS order_date, c.order_id, c.customer_id, c.product_id,
         c.order_line, c.quantity, b.price, b.price * c.quantity AS total_price, b.model,
         string_split(b.description, ' - ')[1] AS category_1,
         string_split(b.description, ' - ')[2] AS category_2,
         string_split(b.description, ' - ')[3] AS frame_material,
         s.bikeshop_name,
         string_split(s.location, ', ')[1] AS city,
         string_split(s.location, ', ')[2] AS state
  FROM cur c
  JOIN bikes b ON c.product_id = b.bike_id
  JOIN bikeshops s ON c.customer_id = s.bikeshop_id
  WHERE c.order_date IS NOT NULL AND c.quantity IS NOT NULL AND b.price IS NOT NULL)"""
)

WRANGLE_ORDERLINES_SQL = VALID_LINES_CTE + "\nSELECT * FROM v"
