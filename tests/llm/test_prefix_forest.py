"""Nearest neighbours against brute force: recall on delivered vectors, odd rows made up for the test."""

from __future__ import annotations

import os

import numpy as np

from velostat.llm.prefix_forest import nearest_neighbours
from velostat.llm.queries import nearest_vectors


def plain(table, query_ids, k):
    ids = np.array(sorted(table))
    values = np.array([table[i] for i in ids], float)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    out = {}
    for q in query_ids:
        cosine = np.round(values @ values[np.searchsorted(ids, q)], 12)
        order = [i for i in np.lexsort((ids, -cosine)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(cosine[i])) for i in order]
    return out


def test_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    expected = plain({r.vec_id: r.embedding for r in rows}, [r.vec_id for r in rows if r.vec_id % 50 == 0], 5)
    found: dict[int, list] = {}
    for r in nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(expected) and all(len(f) == 5 for f in found.values())
    assert np.mean([i in {j for j, _ in found[q]} for q, e in expected.items() for i, _ in e]) >= 0.9


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=4).tolist() for i in range(40)} | {i: [1.0, 2.0, 3.0, 4.0] for i in range(100, 160)}
    bad = {200: None, 201: [0.0] * 4, 202: [1.0, None, 1.0, 1.0], 203: [float("nan")] * 4, 204: [float("inf"), 1.0, 1.0, 1.0], 205: [1.0], 206: []}
    df = spark.createDataFrame([*good.items(), *bad.items(), (None, [1.0] * 4), (7, good[7])], "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 5 = 0 or vec_id is null or vec_id >= 200")
    found: dict[int, list] = {}
    for r in nearest_neighbours(df, queries, 5, share=1.0, shard_rows=30, block_queries=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["vec_id"], round(r["score"], 12)))
    assert found == plain(good, [i for i in good if i % 5 == 0], 5)
    few = nearest_neighbours(df.where("vec_id < 3"), df.where("vec_id = 0")).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert nearest_neighbours(df.where("false"), queries).count() == 0
