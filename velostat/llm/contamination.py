"""Benchmark items that leaked into training texts, found by ranked retrieval.

The test items are the indexed collection and every passage of every training text is a query. An
item's BM25 score is divided by the score that it gives itself, so 1 means that all its words are
there, and one threshold suits items of every length. Block-max WAND skips most work: a passage is
dropped when the largest weights of its terms cannot reach the threshold. Its longest lists are never
searched for candidates, only for what they add to items of the rarer terms, and blocks of items are
dropped by the largest weights within each block before any posting is read. All items at or above the
threshold are kept and verified on word order.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 16
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _PUNCTUATION, bytes(range(97, 123)) + b" " * len(_PUNCTUATION))
_QUESTION_END = re.compile(r"\?\s|[.!:]\s(?=[^.!?:]*[.!?]?\s*\Z)")


def plain_words(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased and ASCII punctuation read as white space."""
    return (text or b"").translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut an item after its question mark, or else before its last sentence.

    An item of one sentence is all question."""
    cut = _QUESTION_END.search(text)
    return (text[: cut.end()], text[cut.end() :]) if cut else (text, "")


def shingles(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    """Runs of ``n`` words; fewer words are one run, no words none."""
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


class TermCounts(NamedTuple):
    """What the weights of an item depend on beside its own words, over all test items."""

    items: int
    mean_words: float
    having: dict[bytes, int]  # the number of items with each term


def count_terms(texts: Iterable[str]) -> TermCounts:
    known = [w for t in texts if (w := plain_words(t.encode()))]
    return TermCounts(len(known), sum(map(len, known)) / max(1, len(known)), Counter(t for w in known for t in set(w)))


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``begin`` up to its ``end``."""
    sizes = end - begin
    upto = sizes.cumsum()
    return np.arange(upto[-1] if len(upto) else 0) + (begin - upto + sizes).repeat(sizes)


class ItemIndex:
    """Inverted index of test items. The postings of a term are cut by blocks of items, and each cut knows
    its largest weight."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, counts: TermCounts | None = None, k1: float = 1.2, b: float = 0.75):
        counts = counts or count_terms(t for _, t in items if t)
        known = [(i, t, w) for i, t in items if t and (w := plain_words(t.encode()))]
        self.ids = [i for i, _, _ in known]
        self.parts = []
        for _, text, words in known:
            question, answer = question_and_answer(text)
            self.parts.append((shingles(words, shingle), set(plain_words(question.encode())), set(plain_words(answer.encode()))))
        self.longest = max((len(w) for _, _, w in known), default=1)
        having = Counter(t for _, _, w in known for t in set(w))
        self.terms = {t: k for k, (t, _) in enumerate(having.most_common())}  # those with the longest lists first
        postings: list[tuple[int, int, float]] = []
        for item, (_, _, words) in enumerate(known):
            room = k1 * (1 - b + b * len(words) / counts.mean_words)
            weights = {t: self._rarity(counts, t) * n * (k1 + 1) / (n + room) for t, n in Counter(words).items()}
            own = sum(weights.values())
            postings += [(self.terms[t], item, weight / own) for t, weight in weights.items()]
        postings.sort()
        columns = zip(*postings) if postings else ([], [], [])
        term, self.items, self.weights = (np.array(c, kind) for c, kind in zip(columns, (np.int64, np.int64, float)))
        #: A cut is named by its term and block; the last one is never asked for.
        self.blocks = len(known) // BLOCK_ITEMS + 1
        names, first = np.unique(term * self.blocks + self.items // BLOCK_ITEMS, return_index=True)
        self.cuts, self.cut_blocks, self.starts = np.append(names, -1), names % self.blocks, np.append(first, len(term))
        self.cut_most = np.append(np.maximum.reduceat(self.weights, first) if len(first) else [], 0.0)
        self.first_cut = np.searchsorted(names, np.arange(len(self.terms) + 1) * self.blocks)
        #: The largest weight of each term, and 0 for words that no item has.
        self.most = np.append(np.maximum.reduceat(self.cut_most[:-1], self.first_cut[:-1]) if len(first) else [], 0.0)

    @staticmethod
    def _rarity(counts: TermCounts, term: bytes) -> float:
        n = counts.having[term]
        return math.log(1 + (counts.items - n + 0.5) / (n + 0.5))

    def above(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for these distinct terms, in order, reaches ``threshold``.

        The longest lists that cannot reach it together hold no pivot: an item has to be in one of the
        others, so only their blocks are looked at. Postings are read only in blocks whose own largest
        weights can reach the threshold."""
        least = threshold - 1e-9
        sums = self.most[terms].cumsum()
        common = int(sums.searchsorted(least))
        pivots = terms[common:]
        cuts = _ranges(self.first_cut[pivots], self.first_cut[pivots + 1])
        at = self.cut_blocks[cuts]
        bounds = np.bincount(at, self.cut_most[cuts])
        able = bounds >= least - (sums[common - 1] if common else 0)
        blocks = able.nonzero()[0]
        if not len(blocks):
            return []
        if common:
            names = terms[:common, None] * self.blocks + blocks
            probed = self.cuts[:-1].searchsorted(names)
            probed[self.cuts[probed] != names] = len(self.cut_blocks)
            able[blocks] = still = bounds[blocks] + self.cut_most[probed].sum(axis=0) >= least
            if not still.any():
                return []
            blocks, probed = blocks[still], probed[:, still]
            cuts = np.append(cuts[able[at]], probed[probed < len(self.cut_blocks)])
        else:
            cuts = cuts[able[at]]
        read = _ranges(self.starts[cuts], self.starts[cuts + 1])
        block, place = np.divmod(self.items[read], BLOCK_ITEMS)
        scores = np.bincount(blocks.searchsorted(block) * BLOCK_ITEMS + place, self.weights[read])
        return [(int(blocks[p // BLOCK_ITEMS] * BLOCK_ITEMS + p % BLOCK_ITEMS), float(scores[p])) for p in (scores >= least).nonzero()[0]]

    def leaks(self, text: bytes | None, threshold: float, overlap: float, shingle: int) -> Iterator[tuple[int, float, float, int]]:
        """(item, score, shared shingles, first word of the passage) of each item found in a text."""
        words = plain_words(text)
        none = len(self.terms)
        terms = np.fromiter(map(self.terms.get, words, repeat(none)), np.int64, len(words))
        if not len(words) or not len(self.terms):
            return
        step = self.longest  # passages of two steps: each item lies whole in one of them
        sums = np.add.reduceat(self.most[terms], np.arange(0, len(terms), step))
        bounds = sums + np.append(sums[1:], 0)
        best: dict[int, tuple[int, float, float, int]] = {}
        for k in np.flatnonzero(bounds >= threshold - 1e-9).tolist():
            at = k * step
            own = np.unique(terms[at : at + 2 * step])
            own = own[own < none]
            if self.most[own].sum() < threshold - 1e-9:
                continue
            for item, score in self.above(own, threshold):
                passage = words[at : at + 2 * step]
                runs, question, answer = self.parts[item]
                there = set(passage)
                shared = len(runs & (shingles(passage, shingle) | ({tuple(passage)} if len(passage) < shingle else set()))) / len(runs)
                if len(next(iter(runs))) < shingle:  # a short item is one run of fewer words
                    n = len(next(iter(runs)))
                    shared = float(bool(runs & shingles(passage, n)))
                if shared < overlap or any(len(part & there) < overlap * len(part) for part in (question, answer)):
                    continue
                if item not in best or score > best[item][1] + 1e-9:  # the first of equally good passages
                    best[item] = (item, score, shared, at)
        yield from best.values()


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    overlap: float = 0.8,
    shingle: int = 5,
    max_index_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row per document and test item found in it: ``doc_id``, ``item_id``, ``score``,
    ``overlap`` and ``first_word`` (where the passage begins, in words).

    An item is found where its score reaches ``threshold`` of its own, at least ``overlap`` of its
    ``shingle``-word runs occur in the passage, and so do as many of the distinct words of its question
    and of its answer. Case and punctuation do not count. Null and empty texts and items match nothing;
    repeated documents each get their rows; an item id that comes with several texts can be found by
    any of them.

    The items are sent to every worker in parts of about ``max_index_bytes`` of text, and the documents are
    read once for each part. Weights come from all items, whatever the parts.
    """
    known = items.where(F.col("text").isNotNull()).select(F.col(item_col).cast("long").alias("item_id"), "text").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // max_index_bytes))
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int"))
    words = _item_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("items"), F.sum("words").alias("words"), F.collect_set("part").alias("parts"))
    whole = words.where("word is null").first()
    n_items, n_words = (whole["items"], whole["words"]) if whole else (0, 0)
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def leaks_of(part: int) -> DataFrame:
        own = known.where(F.col("part") == part).orderBy("item_id", "text").collect()
        having = {bytes(r["word"]): r["items"] for r in words.where(F.col("word").isNotNull() & F.array_contains("parts", part)).collect()}
        counts = TermCounts(n_items, n_words / max(1, n_items), having)
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in own], shingle, counts))

        def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in batches:
                found = [(at, own.ids[i], *rest) for at, text in enumerate(batch.column(1)) for i, *rest in own.leaks(text.as_py(), threshold, overlap, shingle)]
                at, item, score, shared, first = zip(*found) if found else ([],) * 5
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                columns = [pa.array(item, pa.int64()), pa.array(score, pa.float64()), pa.array(shared, pa.float64()), pa.array(first, pa.int64())]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "score", "overlap", "first_word"])

        return rows.mapInArrow(tasks, "doc_id long, item_id long, score double, overlap double, first_word long")

    return functools.reduce(DataFrame.union, map(leaks_of, range(parts)))


def _item_words(items: DataFrame) -> DataFrame:
    """``part`` and ``word`` for each distinct word of each item, and a row without a word for each item that
    has any, with their number (``words``)."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part, text in zip(*(c.to_pylist() for c in batch.columns)):
                if words := plain_words(text):
                    out += [(part, None, len(words)), *((part, w, None) for w in set(words))]
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.int64()))], ["part", "word", "words"])

    return items.select("part", F.col("text").cast("binary")).mapInArrow(tasks, "part int, word binary, words long")
