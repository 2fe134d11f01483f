"""Divergence of sources against plain SQL, on delivered documents and on rows made up for the test."""

from __future__ import annotations

import os

import duckdb

from velostat.llm.queries import source_divergences
from velostat.llm.source_divergence import SOURCE_DIVERGENCE_SQL, shares, source_divergence

import numpy as np


def test_delivered_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    found = source_divergences(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_odd_documents(spark):
    rows = [("en", f"s{i % 3}", f"Apple b{i % 2}anana Äpfel ÄPFEL x-{'kiwi ' * i}") for i in range(40)]
    rows += [("en", "s0", "same words")] * 12  # repeated rows
    rows += [(None, "a", None), (None, None, ""), ("de", "one", "zu wenig"), ("de", "two", None), ("fr", "only", "seul " * 100_000)]
    rows += [("fr", "only", "seul")] * 10 + [("fr", "Émile", "\x7f[]@`{}0123"), ("fr", "Zoé", "ab")]
    df = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as sources", "3 as counts", "4 as value")
    con = duckdb.connect()
    documents = df.select("lang", "source", "text").toPandas()
    con.register("documents", documents)
    expected = sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert sorted(map(tuple, source_divergence(df).collect())) == expected
    # The same from stripes that are handed on after almost every document.
    assert sorted(map(tuple, source_divergence(df, stripe_entries=5).collect())) == expected
    assert source_divergence(df.where("false")).collect() == []


def test_shares_of_large_counts_are_exact():
    counts = np.array([0, 1, 10**12, 3 * 10**14])
    assert shares(counts, 4 * 10**14, 50_000).tolist() == [1 + 10**9 * (int(c) + 2) // (4 * 10**14 + 100_000) for c in counts]
