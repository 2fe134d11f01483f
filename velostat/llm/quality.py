"""Text quality from pooled word vectors and a small network.

Words get vectors by random indexing: each word has a fixed, sparse random sign pattern, and its vector
is the sum of the patterns of the words around it in all documents. Words are hashed into a fixed number of
rows, so the table of vectors has the same size for any vocabulary. A document is the mean of its words'
vectors, their spread around it, and how far neighbouring words are alike. A network with one hidden layer
turns that into a score, and a temperature fitted on labelled rows held back from training makes the score
a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.session import ensure_checkpoint_dir

ROWS = 1 << 14  # hashed words
WIDTH = 32
POOLED = 2 * WIDTH + 2
SLICES = 16  # of the table of vectors, summed by tasks of their own
POOLED_WORDS = 1 << 16  # at a time
SIGNS = 4  # nonzero places in a word's own pattern
WINDOW = 2
CACHED_WORDS = 300_000
_WORD = re.compile(r"\w+|[^\w\s]+")


class _Rows(dict):
    """Row of each word met so far; starts anew when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        row = self[word] = zlib.crc32(word.encode()) % ROWS
        return row


_ROW_OF = _Rows()


def word_rows(text: str | None) -> np.ndarray:
    """Rows of a text's words and runs of punctuation."""
    words = _WORD.findall(text or "")
    return np.fromiter(map(_ROW_OF.__getitem__, words), np.int32, len(words))


def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each word's own random pattern."""
    rng = np.random.default_rng(20)
    return rng.integers(0, WIDTH, (ROWS, SIGNS)), rng.choice([-1.0, 1.0], (ROWS, SIGNS))


def context_sums(texts: list[np.ndarray]) -> np.ndarray:
    """Sum of the patterns of the neighbours of each word, over texts read as one."""
    places, signs = _patterns()
    sums = np.zeros(ROWS * WIDTH)
    rows = np.concatenate(texts) if texts else np.empty(0, np.int32)
    for at in range(0, len(rows), 1 << 19):
        part = rows[at : at + (1 << 19)]
        for lag in range(1, WINDOW + 1):
            for word, other in ((part[lag:], part[:-lag]), (part[:-lag], part[lag:])):
                where = word[:, None].astype(np.int64) * WIDTH + places[other]
                sums += np.bincount(where.ravel(), signs[other].ravel(), ROWS * WIDTH)
    return sums.reshape(ROWS, WIDTH)


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean and spread of a text's word vectors, and the mean likeness of words one and two apart."""
        rows = word_rows(text)
        sums = np.zeros(POOLED)
        for at in range(0, len(rows), POOLED_WORDS):
            v = self.vectors[rows[max(0, at - 2) : at + POOLED_WORDS]]
            new = v[min(at, 2) :]
            sums[:WIDTH] += new.sum(axis=0)
            sums[WIDTH : 2 * WIDTH] += np.einsum("ij,ij->j", new, new)
            for lag in (1, 2):
                ahead = v[max(lag, min(at, 2)) :]
                sums[-lag] += np.einsum("ij,ij->", ahead, v[len(v) - len(ahead) - lag : len(v) - lag])
        sums /= max(1, len(rows))
        sums[WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(sums[WIDTH : 2 * WIDTH] - sums[:WIDTH] ** 2, 0))
        return sums.astype(np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = np.append((pooled - self.centre) / self.scale, np.ones((len(pooled), 1)), axis=1)
        hidden = np.append(np.maximum(x @ self.first, 0), np.ones((len(x), 1)), axis=1)
        return hidden @ self.second

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -40, 40)))


def fit_network(model: QualityModel, pooled: np.ndarray, label: np.ndarray, hidden: int = 24, epochs: int = 60) -> QualityModel:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.default_rng(21)
    order = rng.permutation(len(pooled))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    model.centre, model.scale = pooled[used].mean(axis=0), pooled[used].std(axis=0) + 1e-6
    weights = [rng.normal(0, 0.3, (pooled.shape[1] + 1, hidden)), rng.normal(0, 0.3, hidden + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    x = np.append((pooled - model.centre) / model.scale, np.ones((len(pooled), 1)), axis=1)
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            step += 1
            raw = x[batch] @ weights[0]
            active = np.append(np.maximum(raw, 0), np.ones((len(batch), 1)), axis=1)
            error = (1 / (1 + np.exp(-np.clip(active @ weights[1], -40, 40))) - label[batch]) / max(1, len(batch))
            slopes = [x[batch].T @ (np.outer(error, weights[1][:-1]) * (raw > 0)), active.T @ error]
            for w, slope, (mean, square) in zip(weights, slopes, moments):
                slope = slope + 1e-4 * w
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.first, model.second = weights
    if len(held):
        logits, truth = model.logits(pooled[held]), label[held]
        options = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.clip(-(2 * truth - 1) * logits / t, -40, 40)).mean() for t in options]
        model.temperature = float(options[int(np.argmin(loss))])
    return model


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Context sums over all documents. Each task folds its texts into one table of fixed size; the tables are
    added up slice by slice, first within groups of tasks and then over the groups."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, WIDTH))
        for batch in batches:
            total += context_sums([word_rows(t) for t in batch.column(0).to_pylist()])
        parts = [part.astype("<f4").tobytes() for part in np.split(total, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts)], ["slice", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), "<f4").astype(float) for s in group.column("sums"))
        return pa.table({"slice": group.column("slice")[:1].cast(pa.int32()), "sums": [total.astype("<f4").tobytes()]})

    tables = documents.select("text").mapInArrow(sums, "slice int, sums binary").withColumn("task", F.spark_partition_id())
    groups = max(1, int(documents.rdd.getNumPartitions() ** 0.5))
    within = tables.groupBy("slice", F.col("task") % groups).applyInArrow(add, "slice int, sums binary")
    vectors = np.zeros((SLICES, ROWS // SLICES, WIDTH), np.float32)
    for row in within.groupBy("slice").applyInArrow(add, "slice int, sums binary").collect():  # 2 MB in all
        vectors[row.slice] = np.frombuffer(row.sums, "<f4").reshape(-1, WIDTH)
    return vectors.reshape(ROWS, WIDTH)


def fit_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 8000) -> QualityModel:
    """Word vectors from all documents, and a network fitted on at most ``max_documents`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out, and of several
    labels of one id the largest counts. The labelled documents are those with the smallest hashes of their
    ids; repeated rows of one count as often as they occur. With labels of one kind only, or none, every
    score is that share of good labels (or a half).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").checkpoint()
    vectors = word_vectors(documents)
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.maximum(norm, 1e-6)
    empty = np.zeros(POOLED)
    model = QualityModel(vectors, empty, empty + 1, np.zeros((POOLED + 1, 1)), np.zeros(2))
    rows = _pooled(sample, model, "quality int").collect()
    if not rows:
        return model
    label = np.array([r.quality for r in rows], float)
    if label.min() == label.max():
        model.second = np.array([0.0, 6.0 if label[0] else -6.0])
        return model
    return fit_network(model, np.array([r.pooled for r in rows]), label)


def _pooled(sample: DataFrame, model: QualityModel, kept: str) -> DataFrame:
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.pooled(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, pa.list_(pa.float32()))], [kept.split()[0], "pooled"])

    return sample.mapInArrow(pool, f"{kept}, pooled array<float>")


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The documents with a quality score from 0 to 1; 1 means that a good label is likelier.

    The score depends on the whole text alone. Null and empty texts get the score of a text without
    words. All columns are kept, but one already named ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop(score_col)
    names = rows.columns
    at = names.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = np.array([shared.value.pooled(t) for t in batch.column(at).to_pylist()]).reshape(-1, POOLED)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(pooled), pa.float64())], [*names, score_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(score, f"{fields}, `{score_col}` double")
