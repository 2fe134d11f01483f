"""The bounded-memory reports against exact answers computed from the same wide table."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from velostat.functions.dates import month_start
from velostat.plans import approx
from velostat.plans.wide import valid_current_lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_quartiles_within_one_percent_of_rank(spark, folder):
    values = sorted(r[0] for r in valid_current_lines(spark, folder).select("total_price").collect())
    n = len(values)
    row = approx.approx_line_value_quartiles(spark, folder).first()
    for p, q in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
        lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
        assert hi >= lo, "the estimate must be one of the values"
        assert min(abs(r - p * n) for r in (lo, hi)) <= 0.01 * n or lo <= p * n <= hi
    assert row.q25 <= row.q50 <= row.q75


def test_approx_shops_per_month(spark, folder):
    v = valid_current_lines(spark, folder)
    exact = {
        r.year_month: r.n
        for r in v.groupBy(month_start("order_date").alias("year_month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {r.year_month: r.shops for r in approx.approx_shops_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_top_products(spark, folder):
    v = valid_current_lines(spark, folder)
    sums = {r.product_id: r.s for r in v.groupBy("product_id").agg(F.sum("quantity").alias("s")).collect()}
    total = sum(sums.values())
    got = {r.product_id: r.quantity_est for r in approx.approx_top_products(spark, folder).collect()}
    assert {p for p, s in sums.items() if s >= 0.01 * total} <= set(got)
    assert all(sums[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - sums[p]) <= 0.001 * total for p in got)
