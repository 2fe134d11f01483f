"""Column-level text helpers.

All of them compile to built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces and the like),
# which Spark's own trim, stripping only the space character, leaves alone.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_pieces(c: str | Column, sep: str, n: int) -> list[Column]:
    """The first ``n`` pieces of ``c`` split at every exact ``sep``.

    Missing pieces are null and pieces after the ``n``-th are dropped; nothing is trimmed, and
    empty pieces between two separators count.
    """
    parts = F.split(_col(c), literal_pattern(sep), -1)
    return [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space, including tabs and other Unicode spaces."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def concat_or_null(cols: Sequence[str | Column], sep: str = "") -> Column:
    """Join values with ``sep``; any null value makes the result null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def na_text(c: str | Column) -> Column:
    """Text of a value for a sentence: whole numbers without a decimal point, null as ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def fill_template(template: str, **values: str | Column) -> Column:
    """Fill ``{name}`` slots of ``template`` with column values; a null value prints as ``NA``.

    The template is split once in Python; each row is built with ``concat`` on the executors.
    """
    parts: list[Column] = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(na_text(values[field]))
    return F.concat(*parts) if parts else F.lit("")


def remove_first(c: str | Column, needle: str | Column) -> Column:
    """``c`` with the first literal occurrence of ``needle`` removed; unchanged when absent.

    A null ``c`` or ``needle`` gives null.
    """
    text, pat = _col(c), _col(needle)
    pos = F.call_function("instr", text, pat)
    removed = F.concat(
        F.call_function("substring", text, F.lit(1), pos - 1),
        F.call_function("substring", text, pos + F.length(pat)),
    )
    return F.when(pat.isNull() | text.isNull(), F.lit(None).cast("string")).when(
        (pos > 0) & (F.length(pat) > 0), removed
    ).otherwise(text)


def contains_flag(c: str | Column, text: str) -> Column:
    """1.0 when ``c`` contains ``text`` (case-sensitive substring), 0.0 when not, null for null."""
    return _col(c).contains(text).cast("double")
