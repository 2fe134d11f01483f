"""Date helpers: year-month-day parsing, month buckets and calendar-sorting month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velostat.functions.text import trim_whitespace

# The accepted year-month-day layouts: dashed with two-digit month and day, slashed with one or
# two digits, and the compact eight-digit form.
_DASHED = r"^(\d{4})-(\d{2})-(\d{2})$"
_SLASHED = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"


def _iso(text: Column, pattern: str) -> Column:
    y = F.regexp_extract(text, pattern, 1)
    m = F.lpad(F.regexp_extract(text, pattern, 2), 2, "0")
    d = F.lpad(F.regexp_extract(text, pattern, 3), 2, "0")
    return F.concat_ws("-", y, m, d)


def parse_ymd(c: str | Column) -> Column:
    """Text to a calendar date; impossible dates (month 13, 30 February) and other text give null.

    Outer white space is ignored. ``try_to_date`` rejects impossible dates without failing the job
    under ANSI mode.
    """
    text = trim_whitespace(F.col(c) if isinstance(c, str) else c)
    iso = (
        F.when(text.rlike(_DASHED), _iso(text, _DASHED))
        .when(text.rlike(_SLASHED), _iso(text, _SLASHED))
        .when(text.rlike(_COMPACT), _iso(text, _COMPACT))
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_abbrev(c: str | Column) -> Column:
    """English three-letter month name; pair it with ``F.month`` to sort by calendar."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "MMM")


def month_number(c: str | Column) -> Column:
    """Months since year 0: ``12 * year + month``, for whole-month distances."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col)
