"""Incremental load of monthly order-line files into a raw table, with quarantine and a load log.

Each delivered row carries its file name (``source_file``), its sheet row number (``row_index``)
and the file's load time (``loaded_at``). A load run:

1. skips files already recorded in the load log (so a restart or a repeated delivery changes
   nothing);
2. checks every new row and gives a rejected row the first reason it fails;
3. writes the checked rows once, into a folder of their own for this run (``batch=<id>``) and split
   by ``accepted``: accepted rows form the raw table, rejected rows with their reason the
   quarantine;
4. appends one log row per file, naming the run's batch. The log append is the commit: readers
   take only batches that the log names, so a run that stopped half-way leaves nothing visible
   and its files are simply loaded again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from velostat.operators.joins import broadcast_if_small
from velostat.operators.orderlines import ORDERLINE_COLUMNS, spread

LOG_COLUMNS = [
    "source_file",
    "loaded_at",
    "rows_read",
    "distinct_rows",
    "rejected_rows",
    "first_order_date",
    "last_order_date",
]

# Checks on a delivered row, in order; the first that fails is the row's quarantine reason.
REQUIRED = ["order_id", "order_line", "order_date", "customer_id", "product_id", "quantity"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return _read_or_none(spark, os.path.join(out_dir, "load_log"))


def committed(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Rows of ``table`` (``raw`` or ``quarantine``) from batches the load log names."""
    log = load_log(spark, out_dir)
    rows = _read_or_none(spark, os.path.join(out_dir, "rows"))
    if log is None or rows is None:
        return None
    batches = broadcast_if_small(log.select("batch").distinct())
    kept = rows.join(batches, "batch", "left_semi").where(F.col("accepted") == (table == "raw"))
    return kept.drop("accepted", *(["reason"] if table == "raw" else []))


def reject_reason() -> Column:
    """First failing check of a row joined to the product (``_bike``) and shop (``_shop``) ids."""
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    reason = reason.when(F.col("_bike").isNull(), F.lit("unknown product")).when(
        F.col("_shop").isNull(), F.lit("unknown customer")
    )
    return reason


def ingest_files(
    spark: SparkSession,
    delivered: DataFrame,
    bikes: DataFrame,
    bikeshops: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Load the files of ``delivered`` not yet in the log below ``out_dir``; return the whole log."""
    log = load_log(spark, out_dir)
    new = delivered.select(*ORDERLINE_COLUMNS)
    if log is not None:
        new = new.join(broadcast_if_small(log.select("source_file").distinct()), "source_file", "left_anti")
        if new.isEmpty():
            return log.select(*LOG_COLUMNS)
    new = spread(new, "source_file", "row_index")
    product = broadcast_if_small(bikes.select(F.col("bike_id").alias("_bike")))
    shop = broadcast_if_small(bikeshops.select(F.col("bikeshop_id").alias("_shop")))
    checked = new.join(product, new["product_id"] == F.col("_bike"), "left").join(
        shop, new["customer_id"] == F.col("_shop"), "left"
    )
    reason = reject_reason()
    batch = "b" + uuid.uuid4().hex  # a letter first, so partition discovery keeps it text
    flagged = checked.select(
        *ORDERLINE_COLUMNS, reason.alias("reason"), reason.isNull().alias("accepted"), F.lit(batch).alias("batch")
    )
    rows_path = os.path.join(out_dir, "rows")
    flagged.write.mode("append").partitionBy("batch", "accepted").parquet(rows_path)
    written = spark.read.parquet(rows_path).where(F.col("batch") == batch)
    distinct = spread(written, "source_file", "row_index").groupBy(*ORDERLINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.count("reason").alias("rejected")
    )
    summary = distinct.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("rejected").alias("rejected_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    summary.withColumn("batch", F.lit(batch)).write.mode("append").parquet(os.path.join(out_dir, "load_log"))
    return load_log(spark, out_dir).select(*LOG_COLUMNS)
