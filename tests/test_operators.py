"""Operators on small tables built in the test, including null and tie cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from velostat.functions.dates import parse_ymd
from velostat.functions.text import concat_or_null, fill_template, remove_first, split_pieces, trim_whitespace
from velostat.operators.columns import clean_names, drop_matching, reorder_columns
from velostat.operators.distributions import boxplot_outliers, boxplot_stats, histogram, kernel_density
from velostat.operators.joins import left_join
from velostat.operators.periods import linear_trend, period_change, running_sum
from velostat.operators.sketches import distinct_per_group, heavy_hitters
from velostat.plans.lines import with_quartile_band


def test_left_join_null_keys_match_and_duplicates_fan_out(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k long, a string")
    right = spark.createDataFrame([(1, "p"), (1, "q"), (None, "r")], "rk long, b string")
    out = sorted(left_join(left, right, [("k", "rk")]).collect(), key=lambda r: (r.k is None, r.k or 0, r.b or ""))
    assert [(r.k, r.a, r.b) for r in out] == [(1, "x", "p"), (1, "x", "q"), (2, "y", None), (None, "z", "r")]


def test_left_join_suffixes_clashing_names(spark):
    left = spark.createDataFrame([(1, "l")], "k long, name string")
    right = spark.createDataFrame([(1, "r")], "k2 long, name string")
    out = left_join(left, right, [("k", "k2")])
    assert out.columns == ["k", "name_x", "name_y"]


def test_split_and_text_helpers(spark):
    df = spark.createDataFrame([("a - b",), ("a - b - c - d",), ("Road -Trail - Carbon",), (None,)], "s string")
    rows = df.select(*[p.alias(f"p{i}") for i, p in enumerate(split_pieces("s", " - ", 3))]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", None), ("a", "b", "c"), ("Road -Trail", "Carbon", None), (None, None, None)]

    df = spark.createDataFrame([("a", None)], "x string, y string")
    row = df.select(
        concat_or_null(["x", "y"], " ").alias("c"),
        fill_template("{x}-{y}", x="x", y="y").alias("t"),
    ).first()
    assert row.c is None and row.t == "a-NA"

    # A tab in front and a no-break space at the end, which a plain trim would keep.
    df = spark.createDataFrame([("\t Bad  Habit \u00a0", "Bad "), ("abc", ""), ("abc", None)], "s string, n string")
    rows = df.select(trim_whitespace("s").alias("t"), remove_first(F.col("s"), F.col("n")).alias("r")).collect()
    assert rows[0].t == "Bad  Habit"
    assert rows[0].r == "\t  Habit \u00a0"
    assert rows[1].r == "abc" and rows[2].r is None


def test_parse_ymd_layouts(spark):
    df = spark.createDataFrame(
        [("2011-01-07",), ("2011/1/7",), ("20110107",), ("2011-13-01",), ("2011-02-30",), ("NA",), ("",), (" 2011-01-07 ",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    d = dt.date(2011, 1, 7)
    assert got == [d, d, d, None, None, None, None, d, None]


def test_period_change(spark):
    df = spark.createDataFrame([(2011, 100.0), (2012, 150.0), (2013, 120.0)], "year int, sales double")
    rows = period_change(df, "sales", ["year"]).orderBy("year").collect()
    assert [r.sales_lag_1 for r in rows] == [100.0, 100.0, 150.0]
    assert [r.diff_1 for r in rows] == [0.0, 50.0, -30.0]
    assert [round(r.pct_diff_1, 6) for r in rows] == [0.0, 0.5, -0.2]
    df = spark.createDataFrame([(1, 0.0), (2, 10.0)], "year int, sales double")
    assert [r.pct_diff_1 for r in period_change(df, "sales", ["year"]).orderBy("year").collect()] == [None, None]


def test_running_sum_and_trend(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "x int, y double")
    assert [r.c for r in running_sum(df, "y", "c", ["x"]).orderBy("x").collect()] == [1.0, 3.0, 6.0, 16.0]
    row = linear_trend(df, "x", "y").first()
    assert row.slope == pytest.approx(2.8) and row.intercept == pytest.approx(-3.0)
    one = spark.createDataFrame([(1, 5.0)], "x int, y double")
    assert linear_trend(one, "x", "y").first().slope is None


def test_quartile_bands(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 6)], "v double")
    assert [r.band for r in with_quartile_band(df, "v").orderBy("v").collect()] == ["Low", "Low", "Medium", "Medium", "High"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(i),) for i in range(5)], "price double")
    rows = histogram(df, "price", 3).orderBy("bin").collect()
    assert [(r.xmin, r.xmax, r["count"]) for r in rows] == [(-1.0, 1.0, 2), (1.0, 3.0, 2), (3.0, 5.0, 1)]
    same = spark.createDataFrame([(7.0,), (7.0,)], "price double")
    rows = histogram(same, "price", 30).collect()
    assert [(r.bin, r.xmin, r.xmax, r["count"]) for r in rows] == [(1, 6.5, 7.5, 2)]


def test_histogram_by_group_fills_empty_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 4.0), (None, 2.0)], "g string, price double")
    rows = histogram(df, "price", 3, by="g").collect()
    assert len(rows) == 6 and sum(r["count"] for r in rows) == 3


def test_boxplot(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 10]], "g string, price double")
    row = boxplot_stats(df, "price", "g").first()
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 4.75)
    assert (row.lower_whisker, row.upper_whisker) == (1.0, 4.75)
    assert [r.price for r in boxplot_outliers(df, "price", "g").collect()] == [10.0]


def test_kernel_density_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(100, 10, 300)
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("solo", 50.0)], "g string, price double")
    rows = kernel_density(df, "price", "g", points=512).where("g = 'a'").orderBy("point").collect()
    xs = np.array([r.x for r in rows])
    ys = np.array([r.density for r in rows])
    assert len(rows) == 512
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.02)
    assert kernel_density(df, "price", "g").where("g = 'solo'").count() == 0


MODEL_CASES = [
    ("CAAD Disc Ultegra", "CAAD12", "Disc Ultegra", {"ultegra", "disc"}),
    ("Supersix Evo Hi-Mod Utegra", "Supersix Evo", "Hi-Mod Ultegra", {"ultegra"}),
    ("Syapse Carbon Tiagra", "Synapse", "Carbon Tiagra", set()),
    ("Beast of the East 1", "Beast of the East", "1", set()),
    ("Bad Habit Black", "Bad Habit", "Black", {"black"}),
    ("Fat CAAD1", "Fat CAAD1", "", set()),
    ("Scalpel 29 Carbon Team", "Scalpel", "29 Carbon Team", {"team"}),
    ("Synapse Dura Ace", "Synapse", "Dura Ace", set()),
    ("Trail Trail Shredder", "Trail", "Trail Shredder", {"red"}),
]
FLAGS = ["black", "red", "hi_mod", "team", "ultegra", "dura_ace", "disc"]


def test_heavy_hitters_match_exact_sums(spark):
    rng = np.random.default_rng(11)
    products = np.arange(1, 401)
    weights = 1.0 / products**1.1
    picks = rng.choice(products, size=20000, p=weights / weights.sum())
    rows = [(int(p), float(rng.integers(1, 5))) for p in picks]
    df = spark.createDataFrame(rows, "product_id long, quantity double")
    got = {r.product_id: r.estimate for r in heavy_hitters(df, "product_id", "quantity").collect()}
    totals: dict[int, float] = {}
    for p, q in rows:
        totals[p] = totals.get(p, 0.0) + q
    total = sum(totals.values())
    assert got == {p: s for p, s in totals.items() if s >= 0.01 * total}


def test_distinct_per_group(spark):
    rows = [("m1", i % 50) for i in range(1000)] + [("m2", i) for i in range(5000)] + [("m2", None)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = {r.g: r.estimate for r in distinct_per_group(df, "g", "k").collect()}
    assert got == {"m1": 50, "m2": 5000}


def test_columns_are_found_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["order.id", "total.price", "Order.date", "model"])
    assert clean_names(df).columns == ["order_id", "total_price", "Order_date", "model"]
    assert drop_matching(df, "^order|PRICE$").columns == ["model"]
    assert reorder_columns(df, contains=["date", "order"], names=["model"]).columns == ["Order.date", "order.id", "model", "total.price"]
    with pytest.raises(ValueError):
        clean_names(df, "[a-zA-Z]+", "x")
