"""Fingerprints and groups of near duplicates against plain definitions, on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from velostat.llm.components import connected_components
from velostat.llm.simhash import at_anchors, near_duplicates, piece_masks


def plain_fingerprint(text, shingle=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(values[a], values[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(5)
    for distance in (0, 1, 3, 4, 6):
        a = rng.integers(-(2**63), 2**63 - 1, 300)
        flips = [sum(1 << int(b) for b in rng.choice(64, distance, replace=False)) for _ in a]
        b = (a.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
        row, anchor, home = at_anchors(a, distance)
        other, visited, _ = at_anchors(b, distance)
        met = set(zip(row[home].tolist(), anchor[home].tolist())) & set(zip(other.tolist(), visited.tolist()))
        assert {r for r, _ in met} == set(range(300))


def test_pieces_share_out_all_bits():
    for pieces in (1, 2, 5, 7):
        masks = [m % 2**64 for m in piece_masks(pieces)]
        assert sum(masks) == 2**64 - 1 and sum(m.bit_count() for m in masks) == 64


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"W{i}é" for i in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b\x0bc d", "A  B C\nD", "a\x1cb c d"]
    for _ in range(12):  # made-up groups of near copies: one word of many changed
        base = rng.choice(words, 250).tolist()
        for k in range(8):
            copy = list(base)
            if k:
                copy[int(rng.integers(250))] = "other"
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (1000, None, 2), (None, "x", 3)], "doc_id long, text string, node long")
    values = {i: plain_fingerprint(t) for i, t, _ in rows}
    label = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(label.values())) < len(texts) - 20
    for chunk in (2, 20_000):
        found = near_duplicates(df.repartition(3), chunk=chunk).collect()
        assert len(found) == len(rows) + 1
        for r in found:
            assert (r.fingerprint, r.component_id) == (f"{values[r.doc_id]:016x}", label[r.doc_id])
    assert near_duplicates(df.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
