"""Fixed schemas and readers for the delivered tables.

Every reader passes an explicit schema, so a file with a drifted type fails at read time instead of
silently changing a column, and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BIKES_SCHEMA = T.StructType(
    [
        T.StructField("bike_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

BIKESHOPS_SCHEMA = T.StructType(
    [
        T.StructField("bikeshop_id", T.LongType()),
        T.StructField("bikeshop_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

ORDERLINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_line", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ORDER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_line", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("bikeshop_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("total_price", T.StringType()),
    ]
)

SOURCE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "bikes": BIKES_SCHEMA,
    "bikeshops": BIKESHOPS_SCHEMA,
    "orderlines": ORDERLINES_SCHEMA,
    "order_export": ORDER_EXPORT_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bikes")


def read_bikeshops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bikeshops")


def read_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orderlines")


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_export")


def read_source_files(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    """Delivered files whose name ends in ``ending``, in any case."""
    files = read_table(spark, data_dir, "source_files")
    return files.where(F.lower("file_name").endswith(ending))


def table_stamp(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A text that changes when a file of the named tables is added, replaced or removed.

    It comes from the files' names, sizes and times, which are listed without reading the files."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in names])
    sums = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("all"))
    found = sums.first()
    return f"{found.n}-{found.all % 2**64:016x}"
