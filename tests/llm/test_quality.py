"""The quality classifier on held-out rows, and on odd made-up ones."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from velostat.llm.quality import fit_quality, score_quality
from velostat.llm.queries import quality_scores


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert np.mean(good[:, None] > bad[None]) > 0.95
    assert np.mean(scored.predicted == scored.quality) > 0.93


def test_odd_rows(spark):
    # Made up for the test: good texts are prose, bad ones symbols.
    texts = [(i, "a plain line of words that go on" if i % 2 else "### $$$ %%% ### $$$") for i in range(60)]
    documents = spark.createDataFrame([(i, t, 7.0) for i, t in [*texts, (60, None), (61, ""), (None, "words"), (62, "word " * 200_000)]], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None), (None, 1), (1, 0)], "doc_id long, quality int")
    scored = score_quality(documents.repartition(3), fit_quality(documents, labels)).collect()
    assert len(scored) == 64 and scored[0].__fields__ == ["doc_id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == r.doc_id % 2 for r in scored if r.doc_id is not None and r.doc_id < 60)
    for few, expected in ((labels.where("false"), 0.5), (labels.where("quality = 1"), 1.0), (labels.where("quality = 0 and doc_id <> 1"), 0.0)):
        model = fit_quality(documents, few)
        assert score_quality(documents, model).where(F.abs(F.col("score") - expected) > 0.01).count() == 0
    assert score_quality(documents.where("false"), fit_quality(documents.where("false"), labels)).count() == 0
