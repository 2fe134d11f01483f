"""Repeated passages against a brute-force version, and the index against plain search."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from velostat.llm.fm_index import FMIndex
from velostat.llm.substring_dedup import common_runs, drop_repeated_passages


def plain(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_index_finds_first_places():
    rng = np.random.default_rng(1)
    for symbols, length in ((2, 3), (5, 2), (40, 4), (1, 7)):
        text = np.append(rng.integers(1, symbols + 1, 500), 0)
        places = np.arange(500 - length)
        runs = [tuple(text[p : p + length]) for p in places]
        assert FMIndex(text, length).earliest(text, places, length).tolist() == [runs.index(r) for r in runs]


def test_passages_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}é" for i in range(60)] + ["a"] * 30
    passages = [rng.choice(words, int(n)).tolist() for n in rng.integers(5, 40, 12)]
    docs = []
    for i in range(120):  # made-up texts that share passages
        parts = [passages[int(rng.integers(12))] if rng.random() < 0.5 else rng.choice(words, int(rng.integers(0, 30))).tolist() for _ in range(4)]
        docs.append((500 - i, "\n ".join(" ".join(p) for p in parts)))
    docs += [(600, None), (601, ""), (602, "same " * 3000), (603, " \t"), (604, docs[0][1]), (605, "x\x1cy z\xa0q " * 30)]
    df = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, n_words string").repartition(3)
    expected = plain(docs, 8)
    for common, stride in ((1024, 64), (10, 1), (2, 1)):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in drop_repeated_passages(df, 8, common, stride).collect()}
        assert found == expected
    assert drop_repeated_passages(df.where("false")).count() == 0
    assert drop_repeated_passages(df.where("doc_id = 602")).first().n_removed == 2999


def test_repeated_rows_lose_what_the_first_loses(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, first), (1, first), (2, f"{second} {first}"), (2, f"{second} {first}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for common in (1024, 1):
        found = drop_repeated_passages(df, 20, common, stride=1).collect()
        assert sorted((r.doc_id, r.text) for r in found) == [(1, first), (1, first), (2, second), (2, second)]


def test_one_passage_in_many_contexts(spark):
    rng = np.random.default_rng(9)
    passage = [f"p{i}" for i in range(70)]
    docs = []
    for i in range(400):  # made-up texts around the same passage, some with a part of it or a changed word
        own = [f"w{n}" for n in rng.integers(0, 5000, 60)]
        part = passage[int(rng.integers(0, 30)) :] if i % 5 == 0 else passage
        part = [*part[:30], f"x{i % 3}", *part[31:]] if i % 7 == 0 else part
        docs.append((i, " ".join([*own[:20], *part, *own[20:]])))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = drop_repeated_passages(df, 20, common=60, stride=4).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == plain(docs, 20)
    rows = df.selectExpr("doc_id", "cast(text as binary) as text")
    assert common_runs(rows, 20, 60, 4).count() >= 55
