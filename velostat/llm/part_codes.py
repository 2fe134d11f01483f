"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are improved in rounds: every part is assigned to its nearest entry, then every entry moves
to the mean of its parts. Most parts keep their entry, and bounds show this without measuring all
distances: with each part the table keeps its closest entries in order, a lower bound on the distance to
each of them, and one outer bound for all other entries. When the entries move, the bounds shrink by the
distances moved. Only the distance to the part's own entry is measured again; where another bound lies
below it, the kept entries are measured too, and where the outer bound does, all entries are. Distances are
whole numbers, so equal ones are told apart from near ones. The number of entries kept adapts to how many
had to be looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.whole_vectors import matrix, whole_vectors
from velostat.operators.joins import broadcast_if_small
from velostat.session import ensure_checkpoint_dir, run_dir

CODED = "id long, label int, vector array<int>, near binary, bounds binary"


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``values`` to its entries (or to all, if they are the same for each row)."""
    return ((values[:, None, :] - entries) ** 2).sum(axis=2)


def below(distance: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are not above the given ones."""
    with np.errstate(over="ignore"):
        half = distance.astype(np.float16)
    return np.where(half > distance, np.nextafter(half, np.float16(-np.inf)), half)


def closest(values: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept`` closest entries of each row, the lower index first among equals, and the distances to
    them and to the next one."""
    squares = distances(values, entries)
    order = np.argsort(squares, axis=1, kind="stable")[:, : kept + 1]
    bounds = np.full((len(values), kept + 1), np.inf)
    bounds[:, : order.shape[1]] = np.sqrt(np.take_along_axis(squares, order, axis=1))
    return order[:, :kept], bounds


def reassign(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> int:
    """Correct ``near`` and ``bounds`` in place after the entries moved; ``near[:, 0]`` is then the nearest
    entry again. Returns how many entries have to be kept for 99 in 100 parts to do without the others."""
    kept = near.shape[1]
    bounds[:, :kept] -= moved[near]
    bounds[:, kept] -= moved.max()
    own = np.sqrt(((values - entries[near[:, 0]]) ** 2).sum(axis=1))
    needed = 1 + (bounds[:, 1:] <= own[:, None] * (1 + 1e-12)).sum(axis=1)
    unsure = np.flatnonzero(needed > 1)
    bounds[:, 0] = own
    if len(unsure):
        squares = distances(values[unsure], entries[near[unsure]])
        order = np.lexsort((near[unsure], squares), axis=1)
        near[unsure] = np.take_along_axis(near[unsure], order, axis=1)
        bounds[unsure, :kept] = np.sqrt(np.take_along_axis(squares, order, axis=1))
        far = unsure[bounds[unsure, kept] <= bounds[unsure, 0] * (1 + 1e-12)]
        if len(far):
            near[far], bounds[far] = closest(values[far], entries, kept)
    return int(np.quantile(needed, 0.99, method="higher")) if len(needed) else kept


def _coded(batch: pa.RecordBatch, near: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    rows = [pa.array([r.tobytes() for r in c], pa.binary()) for c in (near.astype(np.uint8), bounds)]
    return pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "label", "vector")] + rows, ["id", "label", "vector", "near", "bounds"])


def first_assignment(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, kept: int) -> Iterator[pa.RecordBatch]:
    parts, _, size = codebooks.shape
    for batch in batches:
        values = matrix(batch.column("vector"), parts * size).reshape(-1, parts, size).astype(np.int64)
        found = [closest(values[:, p], codebooks[p], kept) for p in range(parts)]
        near, bounds = (np.stack(c, axis=1) for c in zip(*found))
        yield _coded(batch, near, below(bounds))


def _alike(batches: Iterator[pa.RecordBatch], parts: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows that keep the same number of entries, with their parts, entries and bounds."""
    for batch in batches:
        sizes = np.fromiter((len(n) for n in batch.column("near").to_pylist()), np.int64, batch.num_rows)
        for one in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == one)))
            near, bounds = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t).reshape(rows.num_rows, parts, -1) for c, t in (("near", np.uint8), ("bounds", np.float16)))
            yield rows, matrix(rows.column("vector"), parts * size).reshape(-1, parts, size).astype(np.int64), near.astype(np.int64), bounds.astype(float)


def next_assignment(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, moved: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, size = codebooks.shape
    for rows, values, near, bounds in _alike(batches, parts, size):
        needed = [reassign(values[:, p], codebooks[p], moved[p], near[:, p], bounds[:, p]) for p in range(parts)]
        kept = min(near.shape[2], max(2, *needed))
        # The bounds of entries that are no longer kept become part of the outer one.
        bounds[:, :, kept] = bounds[:, :, kept:].min(axis=2)
        yield _coded(rows, near[:, :, :kept], below(bounds[:, :, : kept + 1]))


def part_sums(batches: Iterator[pa.RecordBatch], parts: int, entries: int, size: int) -> Iterator[pa.RecordBatch]:
    """For each entry, the sum and number of the parts assigned to it in this task."""
    sums = np.zeros((parts * entries, size + 1), np.int64)
    for _, values, near, _ in _alike(batches, parts, size):
        entry = (near[:, :, 0] + np.arange(parts) * entries).ravel()
        flat = np.concatenate([values.reshape(-1, size), np.ones((entry.size, 1), np.int64)], axis=1)
        for c in range(size + 1):
            # Sums of whole numbers below 2**53 are exact.
            sums[:, c] += np.bincount(entry, flat[:, c], len(sums)).astype(np.int64)
    used = np.flatnonzero(sums[:, -1])
    columns = [np.repeat(used, size + 1), np.tile(np.arange(size + 1), len(used)), sums[used].ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["entry", "place", "total"])


def _moved_entries(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of their parts, rounded down; entries without parts stay."""
    parts, entries, size = codebooks.shape
    sums = coded.mapInArrow(lambda batches: part_sums(batches, parts, entries, size), "entry long, place long, total long")
    totals = np.zeros((parts * entries, size + 1), np.int64)
    for entry, place, total in sums.groupBy("entry", "place").agg(F.sum("total")).collect():
        totals[entry, place] = total
    used = totals[:, -1] > 0
    out = codebooks.reshape(-1, size).copy()
    out[used] = totals[used, :-1] // totals[used, -1:]
    return out.reshape(codebooks.shape)


def code_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    kept: int = 8,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` of every vector, and the codebooks.

    Components become ``floor(scale * x)`` and vectors are cut into ``parts`` equal parts. The codebook of
    a part starts as that part of the ``entries`` (at most 256) smallest ids and takes ``rounds`` rounds;
    then all parts are assigned once more. Equal distances go to the lower entry. ``error`` sums the
    squared distances of a vector's parts to their entries.

    Vectors that are null, of another length than most, or hold null or non-finite numbers are left out,
    as are null ids; repeated rows are coded each, and of equal ids the smaller vector comes first. An
    empty table gives no rows. ``kept`` closest entries are stored with each part at first.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    label = F.col(label_col).cast("int").alias("label")
    table, width, n = whole_vectors(vectors.select(id_col, vector_col, label), scale, id_col, vector_col, keep=("label",))
    if width % parts or not 0 < entries <= 256:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts with {entries} entries each")
    if not n or not width:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long"), np.empty((parts, 0, 0), np.int64)
    first = np.array([r.vector for r in table.orderBy("id", "vector").limit(entries).collect()], np.int64)
    codebooks = first.reshape(-1, parts, width // parts).transpose(1, 0, 2)
    base = run_dir(spark, "part_codes")
    kept = min(kept, len(first))
    step = table.mapInArrow(lambda batches, books=codebooks: first_assignment(batches, books, kept), CODED)
    for k in range(rounds):
        step.write.parquet(f"{base}/{k}")
        coded = spark.read.parquet(f"{base}/{k}")
        new = _moved_entries(coded, codebooks)
        # Rounded up, since bounds must not be too high.
        moved = np.sqrt(((new - codebooks) ** 2).sum(axis=2)) * (1 + 1e-12)
        codebooks = new
        step = coded.mapInArrow(lambda batches, books=codebooks, moved=moved: next_assignment(batches, books, moved), CODED)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values, near, _ in _alike(batches, parts, width // parts):
            entry = codebooks[np.arange(parts), near[:, :, 0]]
            codes = [r.tobytes().hex() for r in near[:, :, 0].astype(np.uint8)]
            columns = [rows.column("id"), rows.column("label"), pa.array(codes, pa.string()), pa.array(((values - entry) ** 2).sum(axis=(1, 2)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return step.mapInArrow(finish, "vec_id long, label int, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(spark: SparkSession, coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors with the same label; nulls are one label."""
    path = run_dir(spark, "part_codes")
    coded.write.parquet(path)
    written = spark.read.parquet(path)
    sums = written.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return written.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
