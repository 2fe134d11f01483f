"""Approximate nearest neighbours with a forest of sorted hash strings.

A vector's hash string in a tree is a long row of bits, each telling the side of a random plane. Vectors
at a small angle share long prefixes. A tree is the sorted array of its strings, so all vectors with a
given prefix lie next to each other. A search finds the longest prefix that the query shares with any
string of a tree and then shortens the prefix in all trees at once, taking in the vectors it covers,
until enough of them are gathered; their cosines are then computed exactly.

The table is dealt into shards of bounded size, each with its own forest, and every block of queries
visits every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 17):
        self.vectors = vectors
        self.norms = np.sqrt((vectors**2).sum(axis=1))
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One whole number of ``BITS`` bits for each vector and tree."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share the longest prefixes with it: all rows down to the first
        prefix length that gives at least ``least`` of them."""
        strings = self.strings(queries)
        trees = range(strings.shape[1])
        bounds = np.empty((2, BITS + 1, *strings.shape), np.int64)  # of the rows with each prefix length
        for length in range(BITS + 1):
            first = strings >> (BITS - length) << (BITS - length)
            for t in trees:
                bounds[0, length, :, t] = np.searchsorted(self.sorted[:, t], first[:, t])
                bounds[1, length, :, t] = np.searchsorted(self.sorted[:, t], first[:, t] + (1 << (BITS - length)))
        covered = (bounds[1] - bounds[0]).sum(axis=2)
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            # No longer prefix covers enough rows, even if the trees had none in common.
            length = int(np.flatnonzero(covered[:, q] >= least).max(initial=0))
            while True:
                for t in trees:
                    seen[self.order[bounds[0, length, q, t] : bounds[1, length, q, t], t]] = True
                if length == 0 or np.count_nonzero(seen) >= least:
                    break
                length -= 1
            yield np.flatnonzero(seen)

    def nearest(self, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the largest cosines, and those as large as the last of them."""
        rough = self.vectors[rows] @ query / self.norms[rows]
        if len(rows) > k:
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.sqrt(query @ query)]
        exact = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query**2).sum()))
        return rows, exact


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 24,
    share: float = 0.5,
    shard_rows: int = 8192,
    block_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine, in double precision) of the
    ``k`` nearest rows found for each query, the query's own id left out. Equal scores go by id.

    In each shard at least ``share`` of the distinct vectors are compared exactly: half of them find over
    nine in ten of the true neighbours even where directions are close to random. A smaller share does
    for vectors in clear groups. Of equal vectors a shard keeps the ``k + 1`` smallest ids, since no other
    can be among the ``k`` nearest. Vectors that are null, zero, of another length than most, or hold
    null or non-finite numbers take no part, as do null ids. A repeated id is returned once.
    """

    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col(vector_col).cast("array<double>")
        fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"))

    table, asked = usable(vectors), usable(queries)
    sizes = {r["width"]: r["n"] for r in table.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "width").limit(1).collect()}
    width, n = next(iter(sizes.items()), (0, 0))
    table, asked = (df.where(F.size("vector") == width) for df in (table, asked))
    shards = max(1, -(-n // shard_rows))
    blocks = max(1, -(-asked.count() // block_queries))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    rows = table.select(own(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector").union(
        asked.select(every(shards).alias("shard"), own(blocks).alias("block"), F.lit(True), "id", "vector")
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, values = group.column("id").to_numpy(), _matrix(group.column("vector"), width) + 0.0
        order = np.argsort(ids, kind="stable")
        order = order[~asks[order]]
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])[: len(order)]]
        out: list[tuple[np.ndarray, ...]] = []
        if len(order) and asks.any():
            _, first, same = np.unique(np.ascontiguousarray(values[order]).view(f"V{8 * width}").ravel(), return_index=True, return_inverse=True)
            by_vector = np.argsort(same, kind="stable")  # ids stay in order within equal vectors
            starts = np.searchsorted(same[by_vector], np.arange(len(first) + 1))
            forest = PrefixForest(values[order][first], trees)
            least = int(np.ceil(share * len(first)))
            for query, query_id, found in zip(values[asks], ids[asks], forest.candidates(values[asks], max(least, k + 1))):
                near, score = forest.nearest(query, found, k + 1)
                sets = [ids[order][by_vector[starts[r] : min(starts[r + 1], starts[r] + k + 1)]] for r in near]
                vec_id, score = np.concatenate(sets), np.repeat(score, [len(s) for s in sets])
                other = vec_id != query_id
                vec_id, score = vec_id[other], score[other]
                best = np.lexsort((vec_id, -score))[:k]
                out.append((np.full(len(best), query_id), vec_id[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = rows.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
