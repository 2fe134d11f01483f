"""Removal of passages that occur earlier in the corpus, word for word.

Every window of words is assigned to one of the short word runs in it, its anchor: the one with the smallest
hash among those that are not common in the corpus. Equal windows have equal anchors, and neighbouring
windows mostly share one, so a text turns into a few stretches with an anchor each. Only stretches whose
anchor occurs more than once are looked at again: their words go to the shard of the anchor. A shard builds
an FM-index over its stretches in corpus order and searches all their windows backwards; windows that occur
earlier are reported as intervals.

A passage that very many documents share has common runs only, whatever stands around it, so its stretches
are the same everywhere. Of these the first goes to a shard and the others are covered as a whole.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.fm_index import FMIndex
from velostat.session import ensure_checkpoint_dir, run_dir

RUN = 8  # words in a hashed run
FILTER_SLICES = 64
MAX_FILTER_BITS = 1 << 30
SALTS = 32
STRETCHES = "anchor long, doc_id long, start int, windows int, words binary"


COMMON = 1 << 62  # added to the hash of a common run


def run_hashes(words: list[bytes], run: int, begins: np.ndarray | None = None) -> np.ndarray:
    """A hash below ``COMMON`` of each run of ``run`` words, or of those that begin at ``begins``."""
    if begins is not None:  # only the words of these runs
        words, begins = [words[k] for k in (begins[:, None] + np.arange(run)).ravel()], np.arange(len(begins)) * run
    word = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    out = np.zeros(len(word) - run + 1 if begins is None else len(begins), np.uint64)
    for k in range(run):
        out = (out ^ (word[k : len(word) - run + 1 + k] if begins is None else word[begins + k])) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out >> np.uint64(2)).astype(np.int64)


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    bit = hashes % (8 * len(marks))
    return marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(words: list[bytes], window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the hashes at all places where an anchor stands.

    Windows with common runs only are told apart by two of them; their anchors are at least ``COMMON``, and
    their places are not given."""
    run = min(RUN, window)
    hashes = run_hashes(words, run)
    hashes[marked(common, hashes)] += COMMON
    span = window - run + 1
    of_window = _sliding(hashes, span, np.minimum)
    low = np.full(span - 1, -1, np.int64)
    reached = _sliding(np.concatenate([low, of_window, low]), span, np.maximum)
    places = hashes[(reached == hashes) & (hashes < COMMON)]
    often = of_window >= COMMON
    if often.any():
        greatest = _sliding(hashes, span, np.maximum)[often]
        of_window[often] = COMMON + (of_window[often] - COMMON ^ (greatest - COMMON) * 31 % COMMON)
    return of_window, places


def repeated_intervals(rows: pa.Table, window: int) -> pa.Table:
    """Intervals of words covered by windows that occur earlier among the stretches of a shard.

    The same words at the same place are one stretch, however often the row was repeated."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start, windows = (rows.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
    numbers: dict[bytes, int] = {}
    met: dict[bytes, tuple[int, int]] = {}
    text: list[int] = []
    begins, kept = [], []
    same = np.zeros(len(windows), bool)
    for k, (words, *place) in enumerate(zip(rows.column("words").to_pylist(), doc_id.tolist(), start.tolist())):
        if words in met:
            same[k] = met[words] != tuple(place)
        else:
            met[words] = tuple(place)
            kept.append(k)
            begins.append(len(text))
            text.extend([numbers.setdefault(w, len(numbers) + 1) for w in words.split()])
            text.append(0)
    whole = (doc_id[same], start[same].astype(np.int64), (start + windows + window - 1)[same].astype(np.int64))
    doc_id, start, windows = doc_id[kept], start[kept], windows[kept]
    symbols = np.array(text, np.int64)
    row = np.repeat(np.arange(len(windows)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = np.array(begins, np.int64)[row] + within
    gone = FMIndex(symbols, window).earliest(symbols, place, window) < place
    row, first = row[gone], (start[row] + within)[gone]
    new = np.append(True, (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1))[: len(row)]
    last = np.append(new[1:], True)[: len(row)]
    parts = (doc_id[row[new]], first[new].astype(np.int64), (first[last] + window).astype(np.int64))
    return pa.table({n: np.concatenate(c) for n, c in zip(("doc_id", "first", "end"), zip(whole, parts))})


def hash_marks(hashes: DataFrame, most_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """Bits of which each hash in the column ``anchor`` sets one; a fixed size at most."""
    bits = 1 << 20
    wanted = 16 * hashes.count()
    while bits < min(wanted, most_bits):
        bits *= 2
    size = bits // FILTER_SLICES

    def fill(group: pa.Table) -> pa.Table:
        place = group.column("anchor").to_numpy() % bits
        marks = np.zeros(size, bool)
        marks[place % size] = True
        return pa.table({"slice": [int(place[0] // size)], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    out = np.zeros((FILTER_SLICES, size // 8), np.uint8)
    slices = hashes.groupBy(F.floor(F.col("anchor") % bits / size)).applyInArrow(fill, "slice long, marks binary")
    for row in slices.toLocalIterator():
        out[row.slice] = np.frombuffer(row.marks, np.uint8)
    return out.ravel()


def common_runs(documents: DataFrame, window: int, common: int, stride: int) -> DataFrame:
    """Hashes of runs that occur about ``common`` times or more, from one place in ``stride``.

    The places are drawn anew in each document, since a passage may start at the same place in many. Which
    runs are found decides only how the work is dealt, not what is removed."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = min(RUN, window)
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split() if text else []
                if len(words) >= window:
                    steps = np.arange(0, len(words) - run + 1, stride)
                    begins = steps + np.random.default_rng(abs(doc_id)).integers(0, stride, len(steps))
                    found.append(run_hashes(words, run, begins[begins <= len(words) - run]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["anchor"])

    places = documents.mapInArrow(some, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    return places.where(F.col("n") >= max(2, common // stride)).select("anchor")


def repeated_passages(documents: DataFrame, window: int = 20, common: int = 1024, stride: int = 64, shard_stretches: int = 20_000) -> DataFrame:
    """``doc_id``, ``first`` and ``end``: words that belong to a window which also starts earlier.

    ``documents`` has ``doc_id`` and ``text`` (binary). Runs that occur about ``common`` times or more are
    no anchors beside rarer ones, so no anchor has many more stretches than that."""
    context = documents.sparkSession.sparkContext
    avoided = context.broadcast(hash_marks(common_runs(documents, window, common, stride).checkpoint(), 1 << 27))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = (t.split() for t in batch.column(1).to_pylist() if t)
            found = [anchors(words, window, avoided.value)[1] for words in split if len(words) >= window]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["anchor"])

    counts = documents.mapInArrow(places, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    repeated = context.broadcast(hash_marks(counts.where("n > 1").select("anchor").checkpoint()))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in STRETCHES.split(", ")]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split() if text else []
                if len(words) < window:
                    continue
                anchor = anchors(words, window, avoided.value)[0]
                begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                size = np.diff(np.append(begin, len(anchor)))
                key = anchor[begin]
                seen = (key >= COMMON) | marked(repeated.value, key)
                for k, s, n in zip(key[seen].tolist(), begin[seen].tolist(), size[seen].tolist()):
                    rows.append((k, doc_id, s, n, b" ".join(words[s : s + n + window - 1])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), kinds)], names)

    path = run_dir(documents.sparkSession, "repeated_passages")  # a table takes half the room of a checkpoint
    documents.mapInArrow(stretches, STRETCHES).write.parquet(path)
    found = documents.sparkSession.read.schema(STRETCHES).parquet(path)
    often = F.col("anchor") >= COMMON
    shared = found.where(often)
    firsts = shared.groupBy("anchor", "words").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"), F.count(F.lit(1)).alias("n")).checkpoint()
    # A shared passage may hold a large part of all rows, so they are dealt by document too.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    known = firsts.where("n > 1").select("words", "at", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    later = shared.withColumn("salt", salt).join(known, ["words", "salt"]).where("struct(doc_id, start) > struct(at.doc_id, at.start)")
    whole = later.select("doc_id", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("windows") + (window - 1)).cast("long").alias("end"))

    indexed = found.where(~often).union(firsts.select("anchor", "at.*", "words"))
    shards = max(8, indexed.count() // shard_stretches)
    intervals = indexed.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(lambda rows: repeated_intervals(rows, window), "doc_id long, first long, end long")
    return intervals.union(whole)


def drop_repeated_passages(documents: DataFrame, window: int = 20, common: int = 1024, stride: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``text`` (the words left, joined by spaces) and
    ``kept_sha256`` of every document.

    A word goes if a window of ``window`` words around it also starts earlier: in a document with a
    smaller id, or before it in the same one. Windows are judged on the input, not on what is left. Words
    are separated by ASCII white space and compared as they are. Null and empty texts have no words. Rows
    with a null id lose nothing and do not count as earlier; repeated rows each lose what the first loses.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = rows.where("doc_id is not null")
    gone = repeated_passages(known, window, common, stride).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("gone"))
    joined = rows.join(gone, "doc_id", "left").select("doc_id", "text", F.col("gone.first").alias("first"), F.col("gone.end").alias("end"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, first, end in zip(*(c.to_pylist() for c in batch.columns[1:])):
                words = (text or b"").split()
                left, at = [], 0
                for a, b in zip(first or (), end or ()):
                    left += words[at:a]
                    at = max(at, b)
                left += words[at:]
                kept = b" ".join(left)
                out.append((len(words), len(words) - len(left), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = zip(*out) if out else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))], ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
