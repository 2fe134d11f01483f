"""Order-line versioning and the incremental merge, on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

from velostat.operators.orderlines import rejected_lines, wide_table
from velostat.plans.ingest import ingest_order_workbooks
from velostat.sources.tables import BIKES_SCHEMA, BIKESHOPS_SCHEMA, ORDERLINES_SCHEMA
from velostat.sources.workbooks import ingest_files

T0 = dt.datetime(2011, 2, 5, 8, 0)
T1 = dt.datetime(2011, 3, 5, 8, 0)
T2 = dt.datetime(2011, 4, 5, 8, 0)
D = dt.datetime(2011, 1, 10)


def _tables(spark):
    # Made-up catalog, shops and deliveries covering repeats, re-sends, ties and rejects.
    bikes = spark.createDataFrame(
        [(1, "Alpha One", "Road - Elite Road - Carbon", 1000.0), (2, "Beta Two", "Mountain - Trail - Aluminum", None)],
        BIKES_SCHEMA,
    )
    shops = spark.createDataFrame([(10, "Shop Ten", "Town, State"), (11, None, None)], BIKESHOPS_SCHEMA)
    rows = [
        ("f0.xlsx", 1, 100, 1, D, 10, 1, 2.0, T0),
        ("f0.xlsx", 1, 100, 1, D, 10, 1, 2.0, T0),  # exact repeat
        ("f0.xlsx", 2, 100, 2, D, 10, 1, 1.0, T0),
        ("f0.xlsx", 3, 101, 1, D, 11, 1, 1.0, T0),
        ("f0.xlsx", 4, 102, 1, D, 10, 2, 1.0, T0),  # product without a price
        ("f0.xlsx", 5, None, 1, D, 10, 1, 1.0, T0),  # null key
        ("f1_rev1.xlsx", 1, 100, 1, D, 10, 1, 5.0, T1),  # newer version replaces the first
        ("f1_rev1.xlsx", 2, 100, 2, D, 99, 1, 1.0, T1),  # newer version with an unknown shop removes the key
        ("f2.xlsx", 7, 101, 1, D, 10, 1, 3.0, T1),  # same load time as f1: the greater file name wins
        ("f3.xlsx", 1, 103, 1, None, 10, 1, 1.0, T2),  # null order date
    ]
    delivered = spark.createDataFrame(rows, ORDERLINES_SCHEMA)
    return delivered, bikes, shops


def test_current_versions_and_rejects(spark):
    delivered, bikes, shops = _tables(spark)
    wide = {(r.order_id, r.order_line): r for r in wide_table(delivered, bikes, shops).collect()}
    assert set(wide) == {(100, 1), (101, 1)}
    assert wide[(100, 1)].quantity == 5.0 and wide[(100, 1)].total_price == 5000.0
    assert wide[(101, 1)].quantity == 3.0 and wide[(101, 1)].bikeshop_name == "Shop Ten"
    assert wide[(100, 1)].category_2 == "Elite Road" and wide[(100, 1)].state == "State"
    reasons = {(r.order_id, r.order_line): r.reason for r in rejected_lines(delivered, bikes, shops).collect()}
    assert reasons == {
        (100, 2): "unknown customer",
        (102, 1): "null price",
        (None, 1): "null key",
        (103, 1): "null order_date",
    }


def test_ingest_files_skips_loaded_files(spark, tmp_path):
    delivered, bikes, shops = _tables(spark)
    out = str(tmp_path / "ingest")
    first = {r.source_file: r for r in ingest_files(spark, delivered, bikes, shops, out).collect()}
    assert first["f0.xlsx"].rows_read == 6 and first["f0.xlsx"].distinct_rows == 5
    # Only the null key is rejected at load: shop 11 and product 2 exist, whatever they lack.
    assert first["f0.xlsx"].rejected_rows == 1
    assert first["f1_rev1.xlsx"].rejected_rows == 1
    second = {r.source_file: r for r in ingest_files(spark, delivered, bikes, shops, out).collect()}
    assert first == second


def test_catalog_load_fails_on_bad_keys(spark, tmp_path):
    import pytest

    from velostat.sources.catalog import LoadError, check_unique_key

    # Made-up catalog rows with a repeated id, then with a missing id.
    repeated = spark.createDataFrame([(1, "A", "x - y - z", 1.0), (1, "B", "x - y - z", 2.0)], BIKES_SCHEMA)
    with pytest.raises(LoadError):
        check_unique_key(repeated, "bike_id")
    missing = spark.createDataFrame([(None, "A", "x - y - z", 1.0)], BIKES_SCHEMA)
    with pytest.raises(LoadError):
        check_unique_key(missing, "bike_id")
    check_unique_key(spark.createDataFrame([(1, None, None, None)], BIKES_SCHEMA), "bike_id")
