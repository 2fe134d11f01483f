"""Token counts and packing, compared with the tokenizer itself on made-up odd texts."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest

from velostat.llm.bin_completion import best_fit_decreasing, pack_counts, pack_documents
from velostat.llm.encoding import default_tokenizer
from velostat.llm.id_matrices import packed_matrices
from velostat.llm.token_counts import count_tokens

# Made up for the test: white space of every kind, special strings, long and empty texts.
TEXTS = [
    "", None, " ", "a", "two words", "  lead and  double ", "tab\t x \n\n y ", "line.\nnext line.\n", "line.\n then", "it's we'll 12 345",
    "x <|endoftext|> y<|endoftext|>", "<|endoftext|>", "é ü 漢字 🙂 a", "nbsp  x   y \x1c z", "word " * 5000, "z" * 3000, "two words", "end. \n", "a\x85 b",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "made", i) for i, t in enumerate(TEXTS)] + [(3, "a", "made", 0), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length long")


def whole_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(documents):
    texts = {i: t for i, t in enumerate(TEXTS)} | {None: "no id here"}
    rows = count_tokens(documents.repartition(3), default_tokenizer()).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        ids = whole_ids(texts[r.doc_id])
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (len(ids), len((texts[r.doc_id] or "").encode()), len(ids) > 1024)


def test_packing_keeps_every_token_once(documents):
    capacity = 100
    known = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = pack_documents(known, default_tokenizer(), capacity).collect()
    by_doc = {k: sorted(g, key=lambda r: r.piece) for k, g in itertools.groupby(sorted(rows, key=lambda r: r.doc_id), key=lambda r: r.doc_id)}
    assert len(by_doc) == len(TEXTS)
    for doc_id, pieces in by_doc.items():
        ids = np.array([*whole_ids(TEXTS[doc_id]), 0], "<u4")
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == capacity for p in pieces[1:])
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= capacity


def test_bin_completion_beats_best_fit_and_matches_brute_force():
    counts = {700: 9, 698: 9, 650: 9}
    assert sum(n for _, n in best_fit_decreasing(counts, 2048)) == 11
    assert sum(n for _, n in pack_counts(counts, 2048)) == 9
    # Five pieces fill a sequence exactly: 600 + 4 x 362.
    assert sum(n for _, n in pack_counts({600: 3000, 362: 12000}, 2048)) == 3000

    def fewest(items, rooms):
        if not items:
            return len(rooms)
        best = 99
        for room in {*rooms, 10}:
            if items[0] <= room:
                rest = list(rooms)
                if room in rest:
                    rest.remove(room)
                best = min(best, fewest(items[1:], [*rest, room - items[0]]))
        return best

    rng = np.random.default_rng(4)
    for _ in range(25):
        items = sorted(rng.integers(1, 11, 7).tolist(), reverse=True)
        counts = {n: items.count(n) for n in items}
        plan = pack_counts(counts, 10)
        packed = [n for lengths, times in plan for n in lengths * times]
        assert sorted(packed, reverse=True) == items and all(sum(lengths) <= 10 for lengths, _ in plan)
        assert sum(times for _, times in plan) == fewest(items, [])


def test_mixed_fits_save_sequences():
    # Made-up lengths of which some fit in threes; the first figure is what plain best fits need.
    for low, high, plain, most in ((500, 1100, 8449, 8060), (450, 1000, 7697, 7460), (400, 1000, 7321, 7300)):
        lengths, times = np.unique(np.random.default_rng(1).integers(low, high, 20_000), return_counts=True)
        counts = dict(zip(lengths.tolist(), times.tolist()))
        assert sum(n for _, n in best_fit_decreasing(counts, 2048)) == plain
        plan = pack_counts(counts, 2048, nodes=100)
        packed: dict[int, int] = {}
        for filling, n in plan:
            assert sum(filling) <= 2048
            for length in filling:
                packed[length] = packed.get(length, 0) + n
        assert packed == counts and sum(n for _, n in plan) <= most


def test_matrices_round_trip(documents):
    known = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packed_matrices(known, default_tokenizer(), 64, block_tokens=500).collect()
    parts: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        ids, places = (np.frombuffer(b, "<u2").tolist() for b in (r.ids, r.position_ids))
        assert len(ids) == len(places) == 64 and r.cumulative_lengths[-1] == r.n_tokens
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts.setdefault(doc_id, {})[start] = ids[a:b]
            assert places[a:b] == list(range(b - a))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, pieces in parts.items():
        assert [i for start in sorted(pieces) for i in pieces[start]] == [*whole_ids(TEXTS[doc_id]), 50256]
    assert len(parts) == len(TEXTS)


def test_empty_tables(documents):
    none = documents.where("false")
    assert count_tokens(none, default_tokenizer()).count() == 0
    assert pack_documents(none, default_tokenizer()).count() == 0
    assert packed_matrices(none, default_tokenizer()).count() == 0
