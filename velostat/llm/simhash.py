"""Near duplicates by SimHash fingerprints and anchor points.

Two fingerprints of 64 bits that differ in at most k bits differ in at most one bit in at least one
of ``k // 2 + 1`` blocks. In each block the anchors are the words of a covering code: blocks are cut
into parts of 15, 7, 3 and 1 bits, and a part's anchors are the words of the perfect Hamming code of
that length, which cover every value of the part within one bit. Each fingerprint lives at its nearest
anchor, and is copied to every anchor where a fingerprint one bit away may live. So each pair of near
fingerprints meets at an anchor, where the distance over all 64 bits is compared.

Equal fingerprints are one node from the start. What leaves an anchor is a spanning forest of its
links, never all pairs. Crowded anchors are divided: of k + 1 pieces of two near fingerprints one is
equal, so each fingerprint goes to one part of the anchor for each of its pieces. Parts that are still
crowded are cut into pairs of chunks that go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.components import connected_components
from velostat.session import ensure_checkpoint_dir

SEED = 42
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, shingle: int) -> bytes:
    """SimHash of a text as 8 bytes: words lower-cased in A-Z, ``shingle`` words to a hash."""
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    set_bits = sum(np.unpackbits(hashes[at : at + 65536], axis=1).sum(axis=0, dtype=np.int64) for at in range(0, last, 65536))
    return np.packbits(set_bits * 2 > last).tobytes()


def fingerprints(documents: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit integer) of every document."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join([fingerprint(t, shingle) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["doc_id", "bits"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(tasks, "doc_id long, bits long")


def _parts(width: int) -> list[int]:
    parts = []
    for size in (15, 7, 3, 1):
        while width >= size:
            parts.append(size)
            width -= size
    return parts


def nearest_anchor(values: np.ndarray, width: int) -> np.ndarray:
    """The code word that covers each value of ``width`` bits, part by part.

    The syndrome of a Hamming code, the XOR of the places of the set bits, names the bit to flip."""
    out = values.copy()
    at = 0
    for size in _parts(width):
        if size > 1:
            syndrome = np.zeros_like(values)
            for place in range(size):
                syndrome ^= np.where(values >> np.uint64(at + place) & np.uint64(1), np.uint64(place + 1), np.uint64(0))
            flip = np.where(syndrome > 0, np.uint64(1) << (np.uint64(at) + np.maximum(syndrome, np.uint64(1)) - np.uint64(1)), np.uint64(0))
            out ^= flip
        at += size
    return out


def at_anchors(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, lives there) for every anchor that each fingerprint goes to, without repeats."""
    blocks = max_distance // 2 + 1
    width = -(-64 // blocks)
    rows, anchors, homes = [], [], []
    for block in range(blocks):
        low = block * width
        size = min(width, 64 - low)
        value = bits.view(np.uint64) >> np.uint64(low) & np.uint64((1 << size) - 1)
        label = np.int64(block) << np.int64(width if width < 58 else 58)
        home = nearest_anchor(value, size)
        near = np.stack([home, *(nearest_anchor(value ^ np.uint64(1 << i), size) for i in range(size))], axis=1)
        near.sort(axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, place = np.nonzero(new)
        chosen = near[row, place]
        rows.append(row)
        anchors.append(chosen.astype(np.int64) + label)
        homes.append(chosen == home[row])
    return tuple(np.concatenate(x) for x in (rows, anchors, homes))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes with the smallest node they reach over the links (a, b), where that is another node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            other = label != np.arange(len(nodes))
            return nodes[other], nodes[label[other]]
        label = new


def piece_masks(pieces: int) -> list[int]:
    """Masks, as signed 64-bit integers, that deal the 64 bits to ``pieces`` pieces in turn.

    So every piece has bits of each block, also of those in which the fingerprints at an anchor differ."""
    masks = [sum(1 << bit for bit in range(piece, 64, pieces)) for piece in range(pieces)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _more_than(rows: DataFrame, chunk: int) -> DataFrame:
    """``anchor`` and ``chunks`` of the anchors with over ``chunk`` rows."""
    sizes = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > chunk)
    return sizes.select("anchor", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")).checkpoint()


def _forest_at_anchors(max_distance: int):
    """For a group of rows (unit, lives there, bits, node): spanning forests of the near pairs."""

    def forest(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows["home"].to_numpy()
        unit, bits, node = (rows[c].to_numpy() for c in ("unit", "bits", "node"))
        order = np.argsort(unit, kind="stable")
        unit, bits, node, home = unit[order], bits[order], node[order], home[order]
        at = np.flatnonzero(home)
        first, end = np.searchsorted(unit, unit[at], "left"), np.searchsorted(unit, unit[at], "right")
        total = np.cumsum(end - first)
        nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        done = 0
        while done < len(at):
            upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS_AT_ONCE)))
            sizes = (end - first)[done:upto]
            left = np.repeat(at[done:upto], sizes)
            right = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[done:upto], sizes)
            near = (np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= max_distance) & (left != right)
            node_part, root_part = spanning_forest(node[left[near]], node[right[near]])
            nodes.append(node_part)
            roots.append(root_part)
            done = upto
        a, b = spanning_forest(np.concatenate(nodes), np.concatenate(roots))
        return pd.DataFrame({"a": a, "b": b})

    return forest


def near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    chunk: int = 20_000,
    rows_per_group: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links. Null and empty texts, and
    texts of white space alone, have the fingerprint zero and are linked like any other. A text with
    fewer than ``shingle`` words is one shingle. Rows with a null id are left out; repeated rows give
    repeated results. Anchors with more than ``chunk`` fingerprints are divided, and a task compares the
    anchors of about ``rows_per_group`` documents at a time; neither changes the result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle, id_col, text_col).where("doc_id is not null").checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                bits = part.column(0).to_numpy()
                row, anchor, home = at_anchors(bits, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, home, bits[row], part.column(1).to_numpy()[row])], ["anchor", "home", "bits", "node"])

    spreaded = distinct.mapInArrow(spread, "anchor long, home boolean, bits long, node long")
    # Only crowded anchors are listed; most rows find none and stay as they are.
    pieces = [F.xxhash64("anchor", F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(piece_masks(max_distance + 1))]
    parts_of = F.when(F.col("chunks").isNull(), F.array("anchor")).otherwise(F.array(*pieces))
    divided = spreaded.join(_more_than(spreaded, chunk), "anchor", "left").select(F.explode(parts_of).alias("anchor"), "home", "bits", "node")
    cut = divided.join(_more_than(divided, chunk), "anchor", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    # A fingerprint that lives at the anchor meets every chunk of visitors; as a visitor it is in one.
    living = cut.where("home").select("anchor", F.lit(True).alias("home"), "bits", "node", own.alias("i"), F.explode(every).alias("j"))
    visiting = cut.select("anchor", F.lit(False).alias("home"), "bits", "node", F.explode(every).alias("i"), own.alias("j"))
    units = living.unionByName(visiting).select(F.xxhash64("anchor", "i", "j").alias("unit"), "home", "bits", "node")
    parts = max(16, marked.count() // rows_per_group)
    links = units.groupBy(F.pmod("unit", F.lit(parts)).alias("part")).applyInPandas(_forest_at_anchors(max_distance), "a long, b long")
    labelled = distinct.join(connected_components(links), "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(labelled, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")
