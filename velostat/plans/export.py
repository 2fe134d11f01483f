"""Reports over the order-line export: typed ingest, date parsing, purchase statements and the
reconciliation of exported lines against the wide table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import parse_ymd
from velostat.functions.text import fill_template, trim_whitespace
from velostat.plans.wide import VALID_LINES_CTE as _V
from velostat.plans.wide import valid_current_lines
from velostat.session import run_dir
from velostat.sources.export import typed_export
from velostat.sources.tables import read_order_export


def typed_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with typed columns (lazy)."""
    return typed_export(read_order_export(spark, data_dir))


def write_typed_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Type the export, write it as Parquet below ``out_dir`` and return the written table.

    The written row count must equal the export's: typing never drops a row.
    """
    raw = read_order_export(spark, data_dir)
    path = os.path.join(out_dir, "order_export")
    typed_export(raw).write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if written.count() != raw.count():
        raise RuntimeError("typed export lost or gained rows")
    return written


def ingest_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text export into a new table of the work area and return it."""
    return write_typed_export(spark, data_dir, run_dir(spark, "order_export"))


def parse_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's order-date text beside the date it parses to (null when not a valid date)."""
    raw = read_order_export(spark, data_dir)
    return raw.select("line_no", F.col("order_date").alias("order_date_text"), parse_ymd("order_date").alias("order_date"))


PURCHASE_TEMPLATE = "Order Line: {order_id}.{order_line} sent to Customer: {name}"


def purchase_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A purchase-statement sentence for every exported line; missing values print as NA."""
    typed = typed_order_export(spark, data_dir)
    name = F.upper(trim_whitespace("bikeshop_name"))
    sentence = fill_template(PURCHASE_TEMPLATE, order_id="order_id", order_line="order_line", name=name)
    return typed.select("line_no", "bikeshop_name", "order_id", "order_line", sentence.alias("purchase_statement"))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each exported line against the wide table.

    ``unparsable`` (no usable key), ``missing`` (no current valid line with that key),
    ``quantity differs`` or ``match``. The wide table side is reduced to key and quantity before
    the join.
    """
    typed = typed_order_export(spark, data_dir)
    v = valid_current_lines(spark, data_dir).select(
        F.col("order_id").alias("_oid"), F.col("order_line").alias("_oline"), F.col("quantity").alias("_vq")
    )
    joined = typed.join(v, (typed["order_id"] == v["_oid"]) & (typed["order_line"] == v["_oline"]), "left")
    status = (
        F.when(F.col("order_id").isNull() | F.col("order_line").isNull(), "unparsable")
        .when(F.col("_oid").isNull(), "missing")
        .when(F.col("quantity").isNull() | (F.col("quantity") != F.col("_vq")), "quantity differs")
        .otherwise("match")
    )
    return joined.select("line_no", "order_id", "order_line", status.alias("status"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _field(c: str) -> str:
    t = _trimmed(c)
    return f"(CASE WHEN {t} IN ('NA', '') THEN NULL ELSE {t} END)"


def _whole(c: str) -> str:
    return f"TRY_CAST(regexp_extract({_field(c)}, '^([+-]?[0-9]+)([.]0*)?$', 1) AS BIGINT)"


def _ymd(c: str) -> str:
    t = _trimmed(c)
    return f"""(CASE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({t} AS DATE)
      WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN TRY_CAST(
           regexp_extract({t}, '^(\\d{{4}})', 1) || '-' || lpad(regexp_extract({t}, '^\\d{{4}}/(\\d{{1,2}})', 1), 2, '0')
           || '-' || lpad(regexp_extract({t}, '/(\\d{{1,2}})$', 1), 2, '0') AS DATE)
      WHEN regexp_full_match({t}, '\\d{{8}}') THEN TRY_CAST(
           substr({t}, 1, 4) || '-' || substr({t}, 5, 2) || '-' || substr({t}, 7, 2) AS DATE)
    END)"""


TYPED_EXPORT_CTE = f"""
te AS (
  SELECT line_no, {_whole('order_id')} AS order_id, {_whole('order_line')} AS order_line,
         {_ymd('order_date')} AS order_date, {_field('bikeshop_name')} AS bikeshop_name,
         {_field('model')} AS model, TRY_CAST({_field('quantity')} AS DOUBLE) AS quantity,
         TRY_CAST({_field('total_price')} AS DOUBLE) AS total_price
  FROM order_export)"""

INGEST_ORDER_EXPORT_SQL = "WITH" + TYPED_EXPORT_CTE + "\nSELECT * FROM te"
PARSE_EXPORT_DATES_SQL = f"SELECT line_no, order_date AS order_date_text, {_ymd('order_date')} AS order_date FROM order_export"
PURCHASE_STATEMENTS_SQL = "WITH" + TYPED_EXPORT_CTE + """
SELECT line_no, bikeshop_name, order_id, order_line,
       'Order Line: ' || COALESCE(CAST(order_id AS VARCHAR), 'NA') || '.' || COALESCE(CAST(order_line AS VARCHAR), 'NA')
       || ' sent to Customer: ' || COALESCE(upper(bikeshop_name), 'NA') AS purchase_statement
FROM te"""
EXPORT_RECONCILIATION_SQL = _V + "," + TYPED_EXPORT_CTE + """
SELECT te.line_no, te.order_id, te.order_line,
       CASE WHEN te.order_id IS NULL OR te.order_line IS NULL THEN 'unparsable'
            WHEN v.order_id IS NULL THEN 'missing'
            WHEN te.quantity IS NULL OR te.quantity != v.quantity THEN 'quantity differs'
            ELSE 'match' END AS status
FROM te LEFT JOIN v ON te.order_id = v.order_id AND te.order_line = v.order_line"""
