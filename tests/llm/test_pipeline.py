"""The stages of the corpus pipeline on a delivered table."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_filter_and_pack(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).checkpoint()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    docs, ids = documents, [{r.doc_id for r in documents.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == documents.schema.simpleString()
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(b <= a for a, b in zip(ids, ids[1:]))
    wrong = [i for i in labels if (i in ids[1]) != bool(labels[i])]
    assert len(wrong) < 0.05 * len(labels)
    assert ids[2] == ids[1]
    items = [r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    assert not [r.doc_id for r in docs.collect() if any(t in r.text for t in items)]
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == ids[-1]


def test_stages_take_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Made up for the test: nulls, an empty text, repeated rows and columns with the names that operators use.
    text = " ".join(f"word{i} and then some more of it" for i in range(30))
    rows = [(1, text, 0.1), (1, text, 0.1), (2, text, 0.2), (3, None, 0.3), (4, "", None), (None, "a text without an id", 0.5), (None, None, 0.6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _score double").selectExpr("*", "'x' as component_id", "1 as first", "2 as score")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.where("false"), folder).count() == 0
        kept[name] = sorted((r.doc_id or 0, r._score or 0) for r in found.collect())
    assert len(kept["line dedup"]) == len(kept["benchmark decontamination"]) == len(rows)
    # The empty texts are near duplicates of each other; rows without an id stay.
    assert kept["near duplicates"] == [(0, 0.5), (0, 0.6), (1, 0.1), (3, 0.3)]
    assert corpus_pipeline.pack(spark, docs, folder).count() == len(rows)
