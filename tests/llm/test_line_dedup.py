"""Line removal against a brute-force version with a plain edit distance, on made-up texts."""

from __future__ import annotations

import numpy as np

from velostat.llm.line_dedup import drop_repeated_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(docs, edits, min_chars):
    seen, out = [], {}
    for doc_id, text in sorted((d, t) for d, t in docs if t is not None):
        kept = []
        for line in text.split("\n"):
            long = len(line) >= min_chars
            near = long and any(len(s) >= min_chars and abs(len(line) - len(s)) <= edits and edit_distance(line, s) <= edits for s in seen)
            if not line or not (near or line in seen):
                kept.append(line)
            seen.append(line)
        out[doc_id] = ("\n".join(kept), len(text.split("\n")), len(text.split("\n")) - len(kept))
    return out


def test_lines_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    letters = list("abcdé 漢")
    bases = ["".join(rng.choice(letters, int(n))) for n in rng.integers(6, 24, 25)]

    def variant():
        line = list(bases[int(rng.integers(len(bases)))])
        for _ in range(int(rng.integers(0, 4))):
            at, kind = int(rng.integers(len(line) + 1)), int(rng.integers(3))
            line[at : at + (kind > 0)] = [str(rng.choice(letters))] * (kind < 2)
        return "".join(line)

    docs = [(i, "\n".join(variant() for _ in range(int(rng.integers(0, 7))))) for i in range(70)]
    docs += [(70, None), (71, ""), (72, "\n\n"), (73, "x" * 50 + "\n" + "x" * 51 + "\nend"), (74, "\n".join(f"line number {i} of many" for i in range(0, 90000, 11111)))]
    schema = "doc_id long, text string, id string, line int, n_lines string"
    df = spark.createDataFrame([(d, t, "a", d, "b") for d, t in docs] + [(None, docs[0][1], None, 0, None)], schema)
    for edits, chunk in ((1, 20_000), (2, 20_000), (2, 3)):
        found = drop_repeated_lines(df.repartition(3), edits, 8, chunk).collect()
        expected = plain(docs, edits, 8)
        assert len(found) == len(docs) + 1
        for r in found:
            if r.doc_id is None:
                assert r.text == docs[0][1]
            elif r.doc_id == 70:
                assert (r.text, r.n_lines, r.n_removed) == (None, 0, 0)
            else:
                assert (r.text, r.n_lines, r.n_removed) == expected[r.doc_id], r.doc_id


def test_repeated_rows_long_texts_and_empty_tables(spark):
    long = "\n".join(f"{i:07d} a line of its own {i * 7919:09d}" for i in range(30000))
    df = spark.createDataFrame([(1, long), (2, long + "\nlast"), (3, "one line of some length"), (3, "one line of some length")], "doc_id long, text string")
    found = drop_repeated_lines(df, 1).orderBy("doc_id").collect()
    assert found[1].text == "last" and found[1].n_removed == 30000
    assert [r.text for r in found[2:]] == ["one line of some length"] * 2
    assert drop_repeated_lines(df.where("false")).count() == 0


def test_short_lines_go_if_equal_and_empty_ones_stay(spark):
    df = spark.createDataFrame([(1, "Read on.\n\nRead on.\n\nRead in."), (2, "Read on.\nEnd")], "doc_id long, text string")
    found = drop_repeated_lines(df).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in found] == [("Read on.\n\n\nRead in.", 1), ("End", 1)]
