"""Load the product catalog and the shop list into typed tables keyed by their id.

The load fails when the id column has a null or a repeated value, since every order line is
joined to these tables by that id; incomplete rows are kept and flagged instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.sources.tables import read_bikes, read_bikeshops


class LoadError(ValueError):
    """A delivered table breaks a rule its consumers rely on."""


def check_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``LoadError`` when ``key`` has a null or a repeated value (one distributed aggregate)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(key).alias("filled"), F.count_distinct(key).alias("distinct")
    ).first()
    if row["filled"] != row["rows"]:
        raise LoadError(f"{row['rows'] - row['filled']} rows have a null {key}")
    if row["distinct"] != row["filled"]:
        raise LoadError(f"{row['filled'] - row['distinct']} repeated values of {key}")


def _load(df: DataFrame, key: str, required: list[str], path: str) -> DataFrame:
    check_unique_key(df, key)
    complete = None
    for c in required:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    df.withColumn("is_complete", complete).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_bikes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed catalog with ``is_complete`` (model, description and price all known), written below
    ``out_dir`` and read back."""
    return _load(read_bikes(spark, data_dir), "bike_id", ["model", "description", "price"], os.path.join(out_dir, "bikes"))


def load_bikeshops(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed shop list with ``is_complete`` (name and location known), written and read back."""
    return _load(
        read_bikeshops(spark, data_dir), "bikeshop_id", ["bikeshop_name", "location"], os.path.join(out_dir, "bikeshops")
    )
