"""How the words of each source of documents differ from those of the other sources.

Every task folds whole documents into stripes: for each term, the number of documents that have it and
how often each source uses it. A task whose stripes outgrow its memory hands them on and starts again.
Stripes of the same term are merged, and each merged stripe at once gives its part of all divergences, so
the counts of single sources are never joined with each other.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.session import ensure_checkpoint_dir

#: Turns all ASCII characters but letters into spaces and capitals into small letters.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
STRIPES = "lang string, term binary, documents long, sources array<int>, counts array<long>"
PARTS = "lang string, source string, part string, item string, value long"
CELLS = 1 << 20  # of a table of terms and sources that is worked on at once


class Stripes:
    """Term counts of one language: in how many documents, and how often in each source."""

    def __init__(self) -> None:
        self.documents: Counter[bytes] = Counter()
        self.sources: dict[int, Counter[bytes]] = defaultdict(Counter)

    def add(self, source: int, terms: list[bytes]) -> int:
        """Count a document; the number of entries that this adds."""
        counts = self.sources[source]
        before = len(self.documents) + len(counts)
        self.documents.update(set(terms))
        counts.update(terms)
        return len(self.documents) + len(counts) - before

    def rows(self, lang: str) -> pa.RecordBatch:
        place = {term: i for i, term in enumerate(self.documents)}
        term = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in self.sources.values()])
        source = np.repeat(np.fromiter(self.sources, np.int32), [len(c) for c in self.sources.values()])
        count = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in self.sources.values()])
        order = np.argsort(term, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(term, minlength=len(place)))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(c[order])) for c in (source, count)]
        columns = [pa.array([lang] * len(place), pa.string()), pa.array(place, pa.binary()), pa.array(self.documents.values(), pa.int64()), *lists]
        return pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "sources", "counts"])


def fold(batches: Iterator[pa.RecordBatch], places: dict[str, dict[str, int]], most: int) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents of a task, handed on whenever they have over ``most`` entries."""
    stripes: dict[str, Stripes] = defaultdict(Stripes)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(TERM_BYTES).split()
            if terms:
                held += stripes[lang].add(places[lang][source], terms)
            if held > most:
                yield from (s.rows(name) for name, s in stripes.items())
                stripes.clear()
                held = 0
    yield from (s.rows(name) for name, s in stripes.items())


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, by long division so that nothing overflows."""
    whole = np.asarray(totals, np.int64) + 2 * terms
    rest, out = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def stripe_parts(batches: Iterator[pa.RecordBatch], totals: dict[str, tuple[list[str], np.ndarray, int]], top: int) -> Iterator[pa.RecordBatch]:
    """What the merged stripes of a task add to the divergence of each pair of sources, and the ``top``
    terms by which each source stands out from its language."""
    pairs: dict[str, np.ndarray] = {}
    best: dict[tuple[str, int], list[tuple[int, bytes]]] = defaultdict(list)
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in np.unique(langs):
            names, uses, terms = totals[lang]
            mine = np.flatnonzero(langs == lang)
            step = max(1, CELLS // len(names))
            for rows in (batch.take(pa.array(mine[at : at + step])) for at in range(0, len(mine), step)):
                counts = np.zeros((rows.num_rows, len(names)), np.int64)
                term = np.repeat(np.arange(rows.num_rows), rows.column("sources").value_lengths().to_numpy())
                np.add.at(counts, (term, rows.column("sources").flatten().to_numpy()), rows.column("counts").flatten().to_numpy())
                p, q = shares(counts, uses, terms), shares(counts.sum(axis=1), uses.sum(), terms)
                added = pairs.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                words = np.array(rows.column("term").to_pylist(), object)
                for s in range(len(names)):
                    added[s] += divergence(p[:, s, None], p).sum(axis=0)
                    ahead = np.flatnonzero((counts[:, s] > 0) & (p[:, s] > q))
                    value = divergence(p[ahead, s], q[ahead])
                    if len(value) > top:
                        far = value >= np.partition(value, -top)[-top]
                        ahead, value = ahead[far], value[far]
                    best[lang, s] = heapq.nsmallest(top, [*best[lang, s], *zip((-value).tolist(), words[ahead])])
    out = [(lang, totals[lang][0][s], "term", word.decode(), -value) for (lang, s), found in best.items() for value, word in found]
    for lang, added in pairs.items():
        names = totals[lang][0]
        out += [(lang, names[s], "pair", names[t], int(added[s, t])) for s in range(len(names)) for t in range(len(names)) if s != t]
    kinds = (pa.string(),) * 4 + (pa.int64(),)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, kinds)], [p.split()[0] for p in PARTS.split(", ")])


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10, stripe_entries: int = 1_000_000) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by falling value, then by item).

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty text, other columns are not
    read. Terms are runs of ASCII letters and all characters beyond ASCII, with capitals A to Z made small.
    A language keeps the terms that at least ``least_documents`` of its documents have; repeated rows are
    documents of their own. A term's share in a source or language is smoothed by two uses and stated in
    billionths, rounded down; the divergence of two shares is the square of their difference over their
    sum, rounded down.

    Part ``pair`` compares each source with every other source of its language over all kept terms, 0 if
    there are none; part ``term`` gives the ``top`` terms that a source uses more than its language does.
    An empty table gives no rows. The sources of a language are few enough for a table of all their
    pairs, as the result holds it; it is the only thing that a task keeps besides ``stripe_entries`` entries.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    rows = documents.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    groups = rows.select("lang", "source").distinct().checkpoint()
    names: dict[str, list[str]] = defaultdict(list)
    for lang, source in sorted(map(tuple, groups.collect())):
        names[lang].append(source)
    places = {lang: {source: i for i, source in enumerate(of)} for lang, of in names.items()}
    stripes = rows.mapInArrow(lambda batches: fold(batches, places, stripe_entries), STRIPES)
    merged = stripes.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("sources", "counts")).alias("of"))
    kept = merged.where(F.col("documents") >= least_documents).select("lang", "term", F.flatten("of.sources").alias("sources"), F.flatten("of.counts").alias("counts"))
    kept = kept.checkpoint()

    terms = {r.lang: r.n for r in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    uses = {lang: np.zeros(len(of), np.int64) for lang, of in names.items()}
    single = kept.select("lang", F.inline(F.arrays_zip("sources", "counts")))
    for lang, source, n in single.groupBy("lang", "sources").agg(F.sum("counts")).collect():
        uses[lang][source] = n
    totals = {lang: (names[lang], uses[lang], n) for lang, n in terms.items()}

    parts = kept.mapInArrow(lambda batches: stripe_parts(batches, totals, top), PARTS)
    other = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("item"))
    none = groups.join(other, (F.col("lang") == F.col("_lang")) & (F.col("source") != F.col("item")))
    parts = parts.union(none.select("lang", "source", F.lit("pair"), "item", F.lit(0).cast("long")))
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))


# Reference SQL (DuckDB) for the same result, from single uses of terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
g AS (SELECT DISTINCT lang, source FROM d),
u AS (SELECT n, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term FROM u GROUP BY ALL HAVING count(DISTINCT n) >= 10),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS c FROM u JOIN k USING (lang, term) GROUP BY ALL),
f AS (SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT *, CAST(1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER (PARTITION BY lang, source) + 2 * v) AS BIGINT) AS p FROM f JOIN v USING (lang)),
l AS (SELECT lang, term, sum(c) AS c FROM f GROUP BY ALL),
q AS (SELECT lang, term, CAST(1 + (1000000000::HUGEINT * (c + 2)) // (sum(c) OVER (PARTITION BY lang) + 2 * v) AS BIGINT) AS q FROM l JOIN v USING (lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, CAST(coalesce(pairs.value, 0) AS BIGINT) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term) WHERE c > 0 AND p > q)
SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""
