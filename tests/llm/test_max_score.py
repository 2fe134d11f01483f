"""Highest inner products against all products, on delivered and on made-up vectors."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from velostat.llm import max_score
from velostat.llm.max_score import HIGHEST_PRODUCTS_SQL, highest_products
from velostat.llm.queries import highest_inner_products


def plain(table, query_ids, k, scale):
    values = {i: np.floor(scale * np.array(v)).astype(int) for i, v in table.items()}
    out = []
    for q in query_ids:
        scores = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_delivered_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
    found = sorted(map(tuple, highest_inner_products(spark, folder).collect()))
    assert found == sorted(con.execute(HIGHEST_PRODUCTS_SQL).fetchall())


def test_many_shards_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(max_score, "SHARD_ROWS", (10, 60))
    monkeypatch.setattr(max_score, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    good = {i: rng.integers(-2, 3, 6).astype(float).tolist() for i in range(300)} | {i: [1.0, -2.0, 3.0, 4.0, 0.0, 1.0] for i in range(400, 600)}
    bad = {700: None, 701: [1.0, None, 1.0, 1.0, 1.0, 1.0], 702: [float("nan")] * 6, 703: [float("-inf")] * 6, 704: [1.0], 705: []}
    df = spark.createDataFrame([*good.items(), *bad.items(), (None, [1.0] * 6), (10, good[10])], "vec_id long, embedding array<double>")
    df = df.selectExpr("*", "'x' as shard", "1 as score", "2 as id", "3 as vector")
    queries = df.where("vec_id % 5 = 0 or vec_id is null or vec_id > 699")
    for scale in (1, 300, 60_000):  # sums in single precision, double precision and whole numbers
        found = sorted(map(tuple, highest_products(df, queries, 7, scale).collect()))
        assert found == plain(good, [i for i in good if i % 5 == 0], 7, scale)
    assert [r["rank"] for r in highest_products(df.where("vec_id < 3"), df.where("vec_id = 0")).collect()] == [1, 2]
    assert highest_products(df.where("false"), queries).count() == 0
    assert highest_products(df, queries.where("false")).count() == 0
