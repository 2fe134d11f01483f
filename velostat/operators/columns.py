"""Column selection, ordering and naming, resolved against the schema while the plan is built."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only numeric columns, in their order."""
    return df.select(*[_q(f.name) for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose name contains a match of ``pattern`` (case-insensitive)."""
    rx = re.compile(pattern, re.IGNORECASE)
    return df.select(*[_q(c) for c in df.columns if not rx.search(c)])


def reorder_columns(df: DataFrame, contains: Sequence[str] = (), names: Sequence[str] = ()) -> DataFrame:
    """Columns whose name contains each of ``contains`` (in turn, ignoring case), then ``names``,
    then every other column; the first mention of a column decides its place."""
    order: list[str] = []
    for part in contains:
        order += [c for c in df.columns if part.lower() in c.lower() and c not in order]
    order += [c for c in names if c not in order]
    order += [c for c in df.columns if c not in order]
    return df.select(*[_q(c) for c in order])


def clean_names(df: DataFrame, pattern: str = r"\.", replacement: str = "_") -> DataFrame:
    """Replace every match of ``pattern`` in every column name; name collisions are an error."""
    new = [re.sub(pattern, replacement, c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"renaming would repeat a column name: {new}")
    return df.toDF(*new)


def structure(df: DataFrame) -> DataFrame:
    """One row per column: ``position``, ``column_name``, ``data_type`` and the table's ``row_count``.

    Names and types come from the schema; the row count is a distributed count of the table.
    """
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(rows), "row_count")
