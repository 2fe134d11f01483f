"""Packed id matrices for training: fixed-length rows of token ids with their segment bounds.

Each task packs the documents of its own input partition, so nothing is shuffled. It gathers a block
of pieces of bounded size, sorts them by length and gives each one to the open sequence with the
least room that still holds it (best-fit decreasing). A segment tree over the possible amounts of
room finds that sequence in a few steps, however many are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.encoding import token_ids

SCHEMA = (
    "sequence_id long, n_tokens int, ids binary, position_ids binary, cumulative_lengths array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class RoomTree:
    """How many open sequences have each amount of room; finds the least room of at least n."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, n: int) -> int | None:
        """The smallest amount of room >= n that an open sequence has, or None."""
        node, count = n + self.leaves, self.count
        if count[node]:
            return n
        while node > 1:
            if not node & 1 and count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``; equal lengths keep their order."""
    tree = RoomTree(capacity)
    having: dict[int, list[int]] = {}  # room -> open sequences with that room
    sequences: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room = tree.least(n)
        if room is None:
            room, chosen = capacity, len(sequences)
            sequences.append([])
        else:
            chosen = having[room].pop()
            tree.add(room, -1)
        sequences[chosen].append(i)
        if room > n:
            having.setdefault(room - n, []).append(chosen)
            tree.add(room - n, 1)
    return sequences


def packed_matrices(
    documents: DataFrame,
    tokenizer: str,
    seq_len: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
    block_tokens: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per packed sequence; the ``ids`` column read row by row is the id matrix.

    ``ids`` holds exactly ``seq_len`` little-endian unsigned 16-bit ids, padded with ``pad_id`` after
    ``n_tokens``; ``position_ids`` has the same form and starts again at 0 with each segment.
    ``cumulative_lengths`` has the bounds of the segments from 0 to ``n_tokens``. Segment k holds the
    tokens of ``doc_ids[k]`` from its token ``starts[k]`` on. Each document ends with ``end_id``;
    documents longer than ``seq_len`` are cut into pieces and nothing is lost. Null and empty texts
    are one token long, repeated rows are packed each time, and an empty table gives no rows.

    A task packs up to ``block_tokens`` tokens at a time. Vocabularies over 65,536 ids are refused.
    """
    if not 0 < seq_len <= 1 << 16:
        raise ValueError("seq_len must lie between 1 and 65,536")

    def pack(block: list[tuple[int | None, int, np.ndarray]], first: int) -> pa.RecordBatch:
        lengths = np.array([len(ids) for _, _, ids in block], np.int64)
        columns: list[list] = [[] for _ in range(7)]
        for k, members in enumerate(best_fit_decreasing(lengths, seq_len)):
            sizes = lengths[members]
            n = int(sizes.sum())
            ids = np.full(seq_len, pad_id, "<u2")
            ids[:n] = np.concatenate([block[i][2] for i in members])
            places = np.concatenate([np.arange(m, dtype="<u2") for m in (*sizes, seq_len - n)])
            row = (first + k, n, ids.tobytes(), places.tobytes(), [0, *np.cumsum(sizes).tolist()], [block[i][0] for i in members], [block[i][1] for i in members])
            for column, value in zip(columns, row):
                column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        block: list[tuple[int | None, int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), token_ids(tokenizer, batch.column(1).to_pylist())):
                wide = np.append(np.frombuffer(encoded, "<u4"), np.uint32(end_id))
                if wide.max() >= 1 << 16:
                    raise ValueError("an id does not fit 16 bits")
                ids = wide.astype("<u2")
                block += [(doc_id, at, ids[at : at + seq_len]) for at in range(0, len(ids), seq_len)]
                size += len(ids)
                if size >= block_tokens:
                    packed = pack(block, first)
                    first += packed.num_rows
                    yield packed
                    block, size = [], 0
        if block:
            yield pack(block, first)

    rows = documents.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return rows.mapInArrow(tasks, SCHEMA)
