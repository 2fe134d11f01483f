"""Joins of order lines to their dimensions.

Dimensions are broadcast only after their rows and bytes have been checked against bounds; above them the
join stays a shuffle join, where adaptive execution splits skewed partitions (one shop can place a
large share of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# What may be shipped to every executor. Numbers and dates count as 8 bytes, other values by their text.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 200_000_000

# Results of size checks, by plan and input files, so one process checks each table once.
_CHECKED: dict[tuple, bool] = {}


def _row_bytes(df: DataFrame) -> Column:
    sized = [f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    texts = [F.coalesce(F.octet_length(df[c].cast("string")), F.lit(0)).cast("long") for c in sized]
    return sum(texts, F.lit(8 * len(df.columns)).cast("long"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else leave
    it as is.

    The check reads the (dimension) table, stopping after ``max_rows + 1`` rows, so the
    broadcast size has a proven bound. The answer is remembered for the same plan over the same
    input files; a new file list (new files or another path) means a new check.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows, max_bytes)
    small = _CHECKED.get(key)
    if small is None:
        rows = df.select(_row_bytes(df).alias("size")).limit(max_rows + 1)
        n, size = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
        small = n <= max_rows and (size or 0) <= max_bytes
        _CHECKED[key] = small
    return F.broadcast(df) if small else df


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast_right: bool = True,
) -> DataFrame:
    """Left equi-join on differently named keys; null keys match null keys.

    The right keys are dropped and duplicate right keys fan out. Other column names that clash get
    ``suffixes``; left keys keep their names.
    """
    right_keys = {r for _, r in on}
    left_keys = {lft for lft, _ in on}
    added = [c for c in right.columns if c not in right_keys]
    clash = set(left.columns) & set(added)
    # The right side joins under names of its own, so no name is ambiguous.
    rhs = right.select(*[F.col(c).alias(f"_right_{c}") for c in right.columns])
    rhs = broadcast_if_small(rhs) if broadcast_right else rhs
    cond = None
    for lft, r in on:
        same = left[lft].eqNullSafe(rhs[f"_right_{r}"])
        cond = same if cond is None else cond & same
    kept = [left[c].alias(c + suffixes[0] if c in clash - left_keys else c) for c in left.columns]
    return left.join(rhs, cond, "left").select(*kept, *[rhs[f"_right_{c}"].alias(c + suffixes[1] if c in clash else c) for c in added])


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Enrich a fact table from several dimensions, one left join per dimension."""
    out = fact
    for dim, on in dimensions:
        out = left_join(out, dim, on)
    return out
