"""Vector codes against a plain version that measures all distances, on made-up vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from velostat.llm.part_codes import code_vectors, codebooks_digest, reassign, closest
from velostat.llm.queries import part_codes


def plain(rows, parts, entries, rounds):
    """rows: (id, label, vector), sorted. Codes, errors and codebooks."""
    values = np.floor(256 * np.array([r[2] for r in rows], float)).astype(int).reshape(len(rows), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        squares = ((values[:, :, None] - books) ** 2).sum(axis=3)
        nearest = squares.argmin(axis=2)
        for p in range(parts if k < rounds else 0):
            for e in range(books.shape[1]):
                if (nearest[:, p] == e).any():
                    books[p, e] = values[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    return nearest, squares.min(axis=2).sum(axis=1), books


def same(found, rows, expected):
    nearest, errors, _ = expected
    assert sorted((r.vec_id, r.code, r.error) for r in found) == sorted((r[0], bytes(c.astype(np.uint8)).hex(), int(e)) for r, c, e in zip(rows, nearest, errors))


def test_delivered_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    rows = sorted((r.vec_id, r.label, r.embedding) for r in table)
    expected = plain(rows, 16, 64, 2)
    found = part_codes(spark, folder).collect()
    same(found, rows, expected)
    sums: dict = {}
    for r, e in zip(rows, expected[1]):
        sums[r[1]] = sums.get(r[1], 0) + int(e)
    label = {r[0]: r[1] for r in rows}
    assert all(r.label_error == sums[label[r.vec_id]] for r in found)
    assert {r.codebooks_sha256 for r in found} == {codebooks_digest(expected[2])}


def test_ties_repeats_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    # Few different values, so that many distances are equal.
    good = [(i, None if i % 3 else 1, rng.integers(-2, 3, 8).astype(float).tolist()) for i in range(300)]
    good += [(500 + i, 2, [1.0] * 8) for i in range(200)] + [good[7], good[7]]
    bad = [(900, 1, None), (901, 1, [1.0] * 7 + [None]), (902, 1, [float("nan")] * 8), (903, 1, [float("inf")] * 8), (904, 1, [1.0]), (None, 1, [1.0] * 8)]
    df = spark.createDataFrame(good + bad, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' as code", "1 as error", "2 as id", "3 as vector")
    for rounds in (0, 1, 4):
        rows = sorted(good, key=lambda r: (r[0], r[2]))
        coded, books = code_vectors(df, parts=4, entries=20, rounds=rounds, kept=3)
        expected = plain(rows, 4, 20, rounds)
        same(coded.collect(), rows, expected)
        assert (books == expected[2]).all()
    few, _ = code_vectors(df.where("vec_id < 3"), parts=4, entries=20)
    assert [r.error for r in few.collect()] == [0, 0, 0]
    assert code_vectors(df.where("false"))[0].collect() == []
    with pytest.raises(ValueError):
        code_vectors(df, parts=3)


def test_bounds_hold_while_entries_move():
    rng = np.random.default_rng(5)
    values, entries = rng.integers(-50, 50, (2000, 3)), rng.integers(-50, 50, (40, 3))
    near, bounds = closest(values, entries, 4)
    for step in (0, 1, 3, 30):
        new = entries + rng.integers(-step, step + 1, entries.shape)
        reassign(values, new, np.sqrt(((new - entries) ** 2).sum(axis=1)) * (1 + 1e-12), near, bounds)
        entries = new
        squares = ((values[:, None] - entries) ** 2).sum(axis=2)
        assert (near[:, 0] == squares.argmin(axis=1)).all()
        others = np.ones_like(squares, bool)
        np.put_along_axis(others, near, False, axis=1)
        assert (np.where(others, np.sqrt(squares), np.inf).min(axis=1) >= bounds[:, -1] - 1e-9).all()
