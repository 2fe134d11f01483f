"""Reports over many order lines give each task a bounded share; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from velostat.operators import orderlines
from velostat.plans import quality
from velostat.sources.tables import BIKES_SCHEMA, BIKESHOPS_SCHEMA, ORDERLINES_SCHEMA
from velostat.sources.workbooks import ingest_files

DAY, LOADED = dt.datetime(2014, 3, 1), dt.datetime(2014, 4, 2)


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """200 lines, the first ten delivered twice, one sent again later and one without an order number."""
    monkeypatch.setattr(orderlines, "LINES_PER_TASK", 10)
    rows = [("march.xlsx", i, i, 1, DAY, 2, 3, 1.0, LOADED) for i in range(200)]
    rows += rows[:10] + [("april.xlsx", 1, 5, 1, DAY, 2, 99, -1.0, LOADED), ("april.xlsx", 2, None, 1, None, 2, 3, None, LOADED)]
    tables = {
        "orderlines": spark.createDataFrame(rows, ORDERLINES_SCHEMA),
        "bikes": spark.createDataFrame([(3, "Alpha", "Road - Elite Road - Carbon", 10.0)], BIKES_SCHEMA),
        "bikeshops": spark.createDataFrame([(2, "Shop", "Town, State")], BIKESHOPS_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_found_in_bounded_shares(spark, folder):
    found = quality.duplicate_orderlines(spark, folder)
    assert "REPARTITION_BY_NUM" in plan(found) and ", 22)" in plan(found)
    assert sorted((r.row_index, r.copies) for r in found.collect()) == [(i, 2) for i in range(10)]


def test_quality_report_shuffles_the_lines_once(spark, folder):
    report = quality.orderline_quality_report(spark, folder)
    assert plan(report).count("Exchange hashpartitioning") == 1
    counts = {r.check_name: r.row_count for r in report.collect()}
    assert counts == {
        "raw_rows": 212, "repeated_rows": 10, "resent_keys": 1, "null_order_date": 1, "null_customer_id": 0, "null_product_id": 0,
        "null_quantity": 1, "negative_quantity": 1, "unknown_customer": 0, "unknown_product": 1, "late_rows": 0,
    }


def test_a_load_writes_bounded_shares(spark, folder):
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("orderlines", "bikes", "bikeshops")]
    log = {r.source_file: r for r in ingest_files(spark, *tables, f"{folder}/out").collect()}
    assert (log["march.xlsx"].rows_read, log["march.xlsx"].distinct_rows, log["march.xlsx"].rejected_rows) == (210, 200, 0)
    assert (log["april.xlsx"].rows_read, log["april.xlsx"].distinct_rows, log["april.xlsx"].rejected_rows) == (2, 2, 2)
    assert len(spark.read.parquet(f"{folder}/out/rows").inputFiles()) > 10
