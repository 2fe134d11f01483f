"""Removal of repeated lines, exact or within a few edits, in DataFrame functions alone.

Equal lines are found by grouping on a 96-bit hash. For near lines, a line is cut into one more
segment than the edits allowed, so at least one segment of it survives in any near line, at nearly the
same place. Each line is listed under its segments, together with its length; each line then looks up
those of its own substrings that could be a segment of a line as long as itself or a little shorter.
Few lines find an entry that is not their own, and only for those is text brought together and the
banded edit distance taken. A line asks only whether an earlier near line exists, so a large group of
near lines never turns into all its pairs. Where very many different lines share a segment, they are
compared in pairs of chunks that go to different tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.session import ensure_checkpoint_dir

KEY_CHARS = 32
LETTERS = "aeionrst"  # counted in each line to dismiss most pairs that are not near
BROADCAST_ROWS = 500_000  # two or three whole numbers each


def _segment(length: Column, segments: int, k: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``k`` of a line: the last ones take the odd characters."""
    size = F.floor(length / segments).cast("int")
    before = segments - (length - size * segments)  # so many segments; the rest are longer by one
    return size * k + F.greatest(F.lit(0), k - before), size + (k >= before).cast("int")


def places_listed(edits: int) -> list[tuple[int, int, int]]:
    """(0, segment, 0) for each segment under which a line is listed."""
    return [(0, k, 0) for k in range(edits + 1)]


def places_asked(edits: int) -> list[tuple[int, int, int]]:
    """(characters less, segment, shift) of the substrings that a line looks up, to find each near line
    that is not longer than itself.

    Of two near lines some segment matches with at most k edits before it and ``edits - k`` after it,
    which leaves few places where it can stand."""
    return [
        (shorter, k, shift)
        for shorter in range(edits + 1)
        for k in range(edits + 1)
        for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1)
    ]


def keys(lines: DataFrame, edits: int, places: list[tuple[int, int, int]]) -> DataFrame:
    """``key`` and ``id`` of each line at each place: a hash of the segment's number, the length of the
    line that it belongs to, and its first ``KEY_CHARS`` characters.

    The places where one segment may start lie close together, so a short part of the line is cut out
    for each segment first and serves all of them."""
    reach = 2 * edits + 1

    def part_start(k: Column) -> Column:
        return F.greatest(_segment(F.col("length"), edits + 1, k)[0] - reach, F.lit(0))

    parts = [F.substring("line", part_start(F.lit(k)) + 1, F.lit(KEY_CHARS + reach + edits)) for k in range(edits + 1)]
    cut = lines.select("id", F.length("line").alias("length"), "line").select("id", "length", F.array(*parts).alias("parts"))
    each = F.array(*[F.struct(F.lit(a).alias("shorter"), F.lit(k).alias("k"), F.lit(b).alias("shift")) for a, k, b in places])
    rows = cut.select("id", "length", "parts", F.explode(each).alias("at"))
    other, k = F.col("length") - F.col("at.shorter"), F.col("at.k")
    start, size = _segment(other, edits + 1, k)
    text = F.substring(F.get("parts", k), start + F.col("at.shift") - part_start(k) + 1, F.least(size, F.lit(KEY_CHARS)))
    # 56 bits are enough to find candidates. The zeros left in keys and ids compress away in the shuffle.
    return rows.select(F.shiftleft(F.xxhash64(k, other, text), 8).alias("key"), "id")


def _sized(df: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcast if it is short; else joins on it shuffle."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _near_lines(lines: DataFrame, edits: int, chunk: int) -> DataFrame:
    """``id`` and ``check`` of each distinct line that has a near, unequal line before it.

    Keys with over ``chunk`` lines are cut into units: a line that asks is in one row of a square of units,
    and a line that is found in one column, so each pair meets in one unit."""
    listed, asked = keys(lines, edits, places_listed(edits)), keys(lines, edits, places_asked(edits))
    owners = listed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    hits = _sized(asked.join(owners, "key").where("id != low or id != high").select("key", "id").distinct())
    found = _sized(listed.join(hits.select("key").distinct(), "key", "left_semi").distinct())
    ids = _sized(hits.select("id").union(found.select("id")).distinct())
    texts = lines.join(ids, "id", "left_semi").groupBy("id", "check").agg(F.min(F.struct("doc_id", "place", "line")).alias("first"))
    counts = {f"n_{c}": F.length("first.line") - F.length(F.translate("first.line", c, "")) for c in LETTERS}
    texts = texts.withColumns(counts).checkpoint()
    crowded = hits.union(found).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > chunk)
    crowded = _sized(crowded.select("key", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))

    def in_units(rows: DataFrame, own: str, every: str) -> DataFrame:
        chunks = F.coalesce("chunks", F.lit(1))
        placed = rows.join(texts, "id").join(crowded, "key", "left").withColumn(own, F.pmod("id", chunks).cast("int"))
        return placed.withColumn(every, F.explode(F.sequence(F.lit(0), chunks - 1))).drop("chunks")

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        a, b = in_units(left, "row", "column").alias("a"), in_units(right, "column", "row").alias("b")
        same = (F.col("a.key") == F.col("b.key")) & (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
        earlier = F.struct("b.first.doc_id", "b.first.place") < F.struct("a.first.doc_id", "a.first.place")
        # An edit changes the counts of two letters by one at most.
        alike = sum((F.abs(F.col(f"a.n_{c}") - F.col(f"b.n_{c}")) for c in LETTERS), F.lit(0)) <= 2 * edits
        close = F.levenshtein("a.first.line", "b.first.line", edits) >= 0
        return a.join(b, same & earlier & alike & close, "left_semi").select("id", "check")

    return near(hits, found).union(near(found, hits)).distinct()


def drop_repeated_lines(
    documents: DataFrame,
    edits: int = 2,
    min_chars: int = 20,
    chunk: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without the lines that a text before them has already; adds ``n_lines`` and
    ``n_removed``.

    A line goes if an equal one starts earlier: in a document with a smaller id, or higher up in the same
    one. A line of at least ``min_chars`` characters also goes if another such line at most ``edits`` edits
    away starts earlier; in shorter ones a few edits make another word. Lines are judged on the input, not
    on what is left. Empty lines always stay. Every document stays too, with the empty text if all its
    lines went; a null text stays null, with no lines. Rows with a null id are returned unchanged and do
    not count as earlier. Repeated rows are the same text in the same place, so neither removes the other.
    All columns are kept; ones named ``n_lines`` or ``n_removed`` are replaced. ``chunk`` bounds how many
    different lines with a common segment one task compares; it does not change the result.
    """
    if min_chars <= 2 * edits:
        raise ValueError("min_chars must be over twice the number of edits")
    ensure_checkpoint_dir(documents.sparkSession)
    split = F.split(F.col(text_col), "\n", -1)
    lines = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.posexplode(split).alias("place", "line"))
    # 48 bits go along with the many keys of a line, the other 48 only with the line itself.
    wide, other = F.xxhash64("line"), F.hash("line").cast("long").bitwiseAND(0xFFFFFFFF)
    check = F.shiftleft(wide.bitwiseAND(0xFFFF), 32).bitwiseOR(other)
    lines = lines.where("line <> ''").withColumn("id", F.shiftrightunsigned(wide, 16)).withColumn("check", check)
    near = _near_lines(lines.where(F.length("line") >= min_chars), edits, chunk).withColumn("near", F.lit(True))
    place = F.struct("doc_id", "place")
    firsts = lines.groupBy("id", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    # Only lines that occur at several places, or near an earlier one, can lose an occurrence.
    # They are written first: only then can Spark split the partition of a very common line in the next join.
    repeated = firsts.join(near, ["id", "check"], "left").where("n > 1 or near").checkpoint()
    gone = lines.select("id", "check", "doc_id", "place").join(repeated, ["id", "check"]).where(F.col("near").isNotNull() | (place != F.col("first")))
    gone = gone.groupBy("doc_id").agg(F.collect_set("place").alias("_gone")).withColumnRenamed("doc_id", "_doc")

    kept = documents.drop("n_lines", "n_removed").join(gone, F.col(id_col) == F.col("_doc"), "left")
    kept = kept.withColumn("_lines", F.when(F.col("_gone").isNotNull(), split))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    columns = [text.alias(text_col) if c == text_col else F.col(c) for c in documents.columns if c not in ("n_lines", "n_removed")]
    n_lines = F.coalesce(F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return kept.select(*columns, n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"))
