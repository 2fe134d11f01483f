"""Exact search for the largest inner products, by the MaxScore method.

Each component of the vectors is a term, and its list holds the component's value in every row. The rows
are dealt into shards, and within a shard into blocks that know the least and the greatest value of each
list. For a query these give bounds on what a list can add to a score. The lists that can add most are
essential: a row with the least values in all of them cannot reach the best scores found so far,
whatever the other lists add. Essential lists are read for the whole block; the others are looked up only
for rows that can still get among the best. Each shard gives its best rows, and the best of those remain.

A shard holds its own part of the table in memory, once, and the queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.whole_vectors import matrix, whole_vectors

BLOCK_ROWS = 8192
PROBED = 8  # lists looked up between two comparisons with the bounds
SHARD_ROWS = (4096, 1 << 18)
FOUND = "query_id long, vec_id long, score long"


class ScoreLists:
    """The rows of a shard, in order of their ids, as one list of values for each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = int(np.abs(vectors).max(initial=0))
        self.blocks: dict[type, list[tuple[np.ndarray, ...]]] = {}

    def _blocks(self, queries: np.ndarray) -> tuple[type, list[tuple[np.ndarray, ...]]]:
        """Blocks of a number type in which all sums for these queries are exact."""
        reach = self.vectors.shape[1] * self.largest * int(np.abs(queries).max(initial=0))
        kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        if kind not in self.blocks:
            self.blocks = {kind: []}
            for at in range(0, len(self.ids), BLOCK_ROWS):
                lists = np.ascontiguousarray(self.vectors[at : at + BLOCK_ROWS].T.astype(kind))
                self.blocks[kind].append((self.ids[at : at + BLOCK_ROWS], lists, lists.min(axis=1), lists.max(axis=1)))
        return kind, self.blocks[kind]

    @staticmethod
    def reaching(lists: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a block that score at least ``least``, with their scores."""
        ends = np.sort([query * low, query * high], axis=0)
        order = np.argsort(ends[0] - ends[1], kind="stable")
        most = np.append(np.cumsum(ends[1][order][::-1])[::-1], 0)  # that the lists from each place on can add
        hopeless = np.flatnonzero(np.cumsum(ends[0][order]) + most[1:] < least)
        done = int(hopeless[0]) + 1 if len(hopeless) else len(order)
        score = query[order[:done]] @ lists[order[:done]]
        rows = np.flatnonzero(score + most[done] >= least)
        score = score[rows]
        while done < len(order) and len(rows):
            more = order[done : done + PROBED]
            done += len(more)
            values = lists[more] if len(rows) == lists.shape[1] else lists[more[:, None], rows]
            score = score + query[more] @ values
            still = score + most[done] >= least
            rows, score = rows[still], score[still]
        return rows, score

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The ``k`` highest scores of each query, the smaller id first among equals, without its own id."""
        kind, blocks = self._blocks(queries)
        tops = [(np.empty(0, np.int64), np.empty(0, kind)) for _ in query_ids]
        for ids, *block in blocks:
            for q, (query_id, query) in enumerate(zip(query_ids, queries.astype(kind))):
                top_ids, top = tops[q]
                rows, score = self.reaching(*block, query, top[-1] if len(top) == k else -np.inf)
                other = ids[rows] != query_id
                found, score = np.append(top_ids, ids[rows][other]), np.append(top, score[other])
                first = np.lexsort((found, -score))[:k]
                tops[q] = found[first], score[first]
        counts = [len(t) for t, _ in tops]
        columns = [np.repeat(query_ids, counts), *(np.concatenate(c).astype(np.int64) for c in zip(*tops))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def search_shards(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each shard. Batches are sorted by ``shard``; a shard's own rows come before the
    queries (``asks``), and both in order of ``id``."""
    shard, held, lists = None, [], None
    for batch in batches:
        place = 2 * batch.column("shard").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(place)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(place)]):
            if begin == end:
                continue
            if shard != place[begin] // 2:
                shard, held, lists = place[begin] // 2, [], None
            part = batch.slice(begin, end - begin)
            ids, vectors = part.column("id").to_numpy(), matrix(part.column("vector"), width)
            if place[begin] % 2 == 0:
                held.append((ids, vectors))
            elif held:
                if lists is None:
                    ids_held, vectors_held = (np.concatenate(c) for c in zip(*held))
                    new = np.append(True, ids_held[1:] != ids_held[:-1])
                    held, lists = [()], ScoreLists(ids_held[new], vectors_held[new])
                yield lists.best(ids, vectors, k)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows with the highest inner
    product for each query, its own id left out. Equal scores go by id.

    Components are compared as ``floor(scale * x)``, so scores are whole numbers and exact. Vectors that
    are null, of another length than most, or hold null or non-finite numbers take no part, as do null
    ids. Of rows with the same id one counts, that with the smallest vector. With fewer than ``k`` other
    rows all are returned, and none for an empty table. Other columns are not read.
    """
    spark = vectors.sparkSession
    table, width, n = whole_vectors(vectors, scale, id_col, vector_col)
    asked = whole_vectors(queries, scale, id_col, vector_col)[0].where(F.size("vector") == width)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-n // SHARD_ROWS[1]), min(spark.sparkContext.defaultParallelism, n // SHARD_ROWS[0]))
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = table.select(own.alias("shard"), F.lit(False).alias("asks"), "id", "vector").union(
        asked.select(every.alias("shard"), F.lit(True), "id", "vector")
    )
    sorted_rows = rows.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id", "vector")
    found = sorted_rows.mapInArrow(lambda batches: search_shards(batches, width, k), FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# Reference SQL (DuckDB): every query against every row.
HIGHEST_PRODUCTS_SQL = """
WITH e AS (
  SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[]) AS BIGINT) AS score
  FROM e q JOIN e c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY rank <= 5"""
