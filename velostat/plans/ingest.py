"""Ingestion jobs as reports: each loads its delivered table into the work area and returns the
loaded table (or the load log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.session import job_dir, run_dir
from velostat.sources.catalog import load_bikes, load_bikeshops
from velostat.sources.export import read_export_files
from velostat.sources.tables import read_bikes, read_bikeshops, read_orderlines, read_source_files, table_stamp
from velostat.sources.workbooks import ingest_files
from velostat.sources.xlsx import typed_layouts, workbook_cells


def ingest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into a typed table keyed by bike id, flagging incomplete products."""
    return load_bikes(spark, data_dir, run_dir(spark, "catalog"))


def ingest_bikeshops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop list into a typed table keyed by shop id, flagging incomplete shops."""
    return load_bikeshops(spark, data_dir, run_dir(spark, "shops"))


def ingest_order_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered order-line files incrementally and return the per-file load log.

    The job keeps its raw table, quarantine and log in a folder of their own for the tables of ``data_dir``,
    so a second run loads nothing new and returns the same log; a replaced table is loaded anew.
    """
    out = job_dir(spark, "orderline_ingest", table_stamp(spark, data_dir, "orderlines", "bikes", "bikeshops"))
    return ingest_files(
        spark, read_orderlines(spark, data_dir), read_bikes(spark, data_dir), read_bikeshops(spark, data_dir), out
    )


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV exports; typed rows and malformed records are stored apart."""
    out = f"{run_dir(spark, 'csv_exports')}/records"
    records = read_export_files(read_source_files(spark, data_dir, ".csv"))
    records.withColumn("accepted", F.col("malformed").isNull()).write.partitionBy("accepted").parquet(out)
    return spark.read.schema(records.schema).parquet(out).select(*records.columns)


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first sheet of every delivered workbook as one row per value.

    Beside these rows the job stores the files that could not be read, with the reason, and one typed table
    for each kind of workbook.
    """
    out = run_dir(spark, "workbooks")
    decoded = workbook_cells(read_source_files(spark, data_dir, ".xlsx"))
    decoded.write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    decoded.where("problem is not null").select("file_id", "problem").write.parquet(f"{out}/unreadable")
    cells = decoded.where("problem is null").drop("problem")
    for k, (_, table) in enumerate(typed_layouts(cells)):
        table.write.parquet(f"{out}/tables/{k}")
    return cells


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.

INGEST_BIKES_SQL = """
SELECT *, model IS NOT NULL AND description IS NOT NULL AND price IS NOT NULL AS is_complete FROM bikes"""
INGEST_BIKESHOPS_SQL = """
SELECT *, bikeshop_name IS NOT NULL AND location IS NOT NULL AS is_complete FROM bikeshops"""
INGEST_ORDER_WORKBOOKS_SQL = """
WITH r AS (
  SELECT o.*, (o.order_id IS NULL OR o.order_line IS NULL OR o.order_date IS NULL OR o.customer_id IS NULL
               OR o.product_id IS NULL OR o.quantity IS NULL OR b.bike_id IS NULL OR s.bikeshop_id IS NULL) AS rejected
  FROM orderlines o LEFT JOIN bikes b ON o.product_id = b.bike_id LEFT JOIN bikeshops s ON o.customer_id = s.bikeshop_id),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM orderlines) GROUP BY source_file)
SELECT r.source_file, max(loaded_at) AS loaded_at, count(*) AS rows_read, any_value(d.distinct_rows) AS distinct_rows,
       SUM(CASE WHEN rejected THEN 1 ELSE 0 END) AS rejected_rows,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM r JOIN d ON r.source_file = d.source_file
GROUP BY r.source_file"""
