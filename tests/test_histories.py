"""Forecast, segments, baskets and the report refresh against plain versions, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from velostat.plans.baskets import bought_together, shared_baskets
from velostat.plans.history import seasonal_forecast
from velostat.plans.segments import category_shares, segment_shops, share_vectors


def _month(t: int) -> dt.date:
    return dt.date(2012 + (t + 3) // 12, (t + 3) % 12 + 1, 15)


def test_forecast_equals_a_plain_least_squares_fit(spark):
    rng = np.random.default_rng(1)
    for n in (13, 40):
        rows = [("grows", _month(t), 100.0 + 10 * t) for t in range(n)]
        rows += [(None, _month(t), float(rng.integers(1, 900))) for t in range(n) if rng.random() < 0.6]
        df = spark.createDataFrame(rows, "category_2 string, order_date date, total_price double")
        got = {(r.category_2, r.year_month): r.forecast for r in seasonal_forecast(df).collect()}
        assert len(got) == 24
        design = np.array([[t, *(float((t + 3) % 12 == k) for k in range(12))] for t in range(n + 12)])
        for series in ("grows", None):
            sales = np.zeros(n)
            for t in range(n):
                sales[t] = sum(r[2] for r in rows if r[0] == series and r[1] == _month(t))
            fit = np.linalg.lstsq(design[:n], sales, rcond=None)[0]
            for t in range(n, n + 12):
                assert math.isclose(got[series, _month(t).replace(day=1)], float(design[t] @ fit), abs_tol=1e-6)
        assert math.isclose(got["grows", _month(n).replace(day=1)], 100 + 10 * n, abs_tol=1e-6)
    short = spark.createDataFrame([("a", _month(t), 1.0) for t in range(12)], df.schema)
    assert seasonal_forecast(short).count() == 0
    assert seasonal_forecast(short.where("false")).count() == 0


def test_segments_are_near_the_best_split(spark):
    rng = np.random.default_rng(4)
    for shops, categories in ((8, 3), (7, 2)):
        rows = [(s, "Road" if c else None, f"c{c}", float(rng.integers(0, 9))) for s in range(shops) for c in range(categories)]
        rows.append((99, "Road", "c0", -5.0))  # returns only: no vector
        v = spark.createDataFrame(rows, "customer_id long, category_1 string, category_2 string, quantity double")
        vectors = {r.customer_id: np.array(r.mix) for r in share_vectors(category_shares(v)).collect()}
        assert 99 not in vectors and all(math.isclose(x.sum(), 1) for x in vectors.values())
        segments = {r.customer_id: r.segment for r in segment_shops(share_vectors(category_shares(v))).collect()}
        ids = sorted(vectors)
        points = np.array([vectors[i] for i in ids])

        def loss(split):
            split = np.array(split)
            return sum(((points[split == s] - points[split == s].mean(axis=0)) ** 2).sum() for s in set(split.tolist()))

        best = min(loss(s) for s in itertools.product(range(1, 5), repeat=len(ids)) if s[0] == 1)
        assert set(segments.values()) <= {1, 2, 3, 4}
        assert loss([segments[i] for i in ids]) <= 1.1 * best + 1e-9
    same = v.where("customer_id = 1").limit(1)
    assert segment_shops(share_vectors(category_shares(same))).count() <= 1
    assert segment_shops(share_vectors(category_shares(v.where("false")))).count() == 0


def test_large_baskets_are_paired_block_by_block(spark):
    orders = {1: list(range(1, 41)), 2: [3, 17, 40], 3: [3], 4: [17, 3, 3]}
    rows = [(o, p) for o, products in orders.items() for p in products]
    v = spark.createDataFrame(rows, "order_id long, product_id long")
    expected: dict = {}
    for products in orders.values():
        for pair in itertools.combinations(sorted(set(products)), 2):
            expected[pair] = expected.get(pair, 0) + 1
    baskets = v.groupBy("order_id").agg({"product_id": "collect_set"}).selectExpr("sort_array(`collect_set(product_id)`) AS products")
    for block in (7, 40, 256):
        got = {(r.product_id_1, r.product_id_2): r.baskets for r in shared_baskets(baskets, block).collect()}
        assert got == expected
    lift = {(r.product_id_1, r.product_id_2): r.lift for r in bought_together(v).collect()}
    assert lift[3, 17] == 3 * 4 / (4 * 3) and lift[1, 2] == 4.0
