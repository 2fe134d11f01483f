"""Leaked test items against a plain search for their words, on made-up texts."""

from __future__ import annotations

import numpy as np

from velostat.llm.contamination import ItemIndex, find_leaks, plain_words, question_and_answer


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 40

    def make(n):
        return " ".join(rng.choice(words, n))

    items = [(i, f"{make(int(rng.integers(6, 40)))}? {make(8)}.") for i in range(60)]
    items += [(60, None), (61, ""), (62, "Short one"), (63, items[5][1]), (5, items[5][1])]
    docs, expected = [], set()
    for d in range(150):
        text = make(int(rng.integers(0, 400)))
        if d % 5 == 0:  # made-up leaks, in another case and with other punctuation
            k = int(rng.integers(60))
            text = f"{text}\n{items[k][1].upper().replace('?', ' !')} {make(int(rng.integers(0, 90)))}"
            expected |= {(d, k)} | ({(d, 63)} if k == 5 else set())
        docs.append((d, text, 0.5))
    docs += [(200, None, 0.1), (201, "", 0.1), (202, "SHORT, one", 0.1), (203, items[5][1] * 200, 0.1)]
    expected |= {(202, 62), (203, 5), (203, 63)}
    df = spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected)
    parts = find_leaks(df, bench, max_index_bytes=2_000)  # several parts give the same scores
    assert sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in parts.collect()) == sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in found)
    assert find_leaks(df.where("false"), bench).count() == 0
    assert find_leaks(df, bench.where("false")).count() == 0


def test_skipped_items_would_not_have_reached_the_threshold():
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(60)] + ["the", "of"] * 20
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(70)]
    index = ItemIndex(items, 5)
    postings: dict[int, dict[int, float]] = {}
    for term, (begin, end) in enumerate(zip(index.starts[index.first_cut[:-1]], index.starts[index.first_cut[1:]])):
        postings[term] = dict(zip(index.items[begin:end].tolist(), index.weights[begin:end].tolist()))
    assert np.allclose([sum(p.get(i, 0) for p in postings.values()) for i in range(70)], 1)
    for threshold in (0.3, 0.5, 0.8):
        for _ in range(200):
            terms = np.unique(rng.integers(0, len(index.terms), 25))
            plain = {i: sum(postings[t].get(i, 0) for t in terms.tolist()) for i in range(70)}
            assert {i for i, _ in index.above(terms, threshold)} == {i for i, s in plain.items() if s >= threshold - 1e-9}


def test_parts_of_an_item():
    assert question_and_answer("What is it? A thing.") == ("What is it? ", "A thing.")
    assert question_and_answer("One here. Two there. Three.") == ("One here. Two there. ", "Three.")
    assert question_and_answer("Only one sentence.") == ("Only one sentence.", "")
    assert plain_words("A-b, É c!".encode()) == [b"a", b"b", "É".encode(), b"c"]
