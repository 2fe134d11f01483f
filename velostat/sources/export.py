"""The order-line CSV export: every field arrives as text and is typed here.

Fields are trimmed of outer white space; ``NA`` and empty text are missing. Ids accept whole
numbers written with a decimal part (``123.0``); dates accept the three year-month-day layouts the
export uses. Unreadable values become null instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.dates import parse_ymd
from velostat.functions.text import trim_whitespace
from velostat.session import ship_package

MISSING_TEXT = ["NA", ""]
EXPORT_COLUMNS = ["line_no", "order_id", "order_line", "order_date", "bikeshop_name", "model", "quantity", "total_price"]


WHOLE_NUMBER = r"^([+-]?\d+)(?:\.0*)?$"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def missing_to_null(c: str | Column) -> Column:
    """Trimmed text, null when it is ``NA`` or empty."""
    t = trim_whitespace(F.col(c) if isinstance(c, str) else c)
    return F.when(~t.isin(*MISSING_TEXT), t)


def whole_number(c: Column) -> Column:
    """Text read as a number: whole values (also ``123.0``) as bigint, anything else null."""
    return F.regexp_extract(c, WHOLE_NUMBER, 1).try_cast("bigint")


def decimal_number(c: Column) -> Column:
    """Text read as a double; unreadable text is null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def typed_export(raw: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Type the text export: one row per input row, the columns of ``keep`` and then ``EXPORT_COLUMNS``."""
    f = {c: missing_to_null(c) for c in EXPORT_COLUMNS if c != "line_no"}
    return raw.select(
        *keep,
        whole_number(f["order_id"]).alias("order_id"),
        whole_number(f["order_line"]).alias("order_line"),
        parse_ymd(f["order_date"]).alias("order_date"),
        f["bikeshop_name"].alias("bikeshop_name"),
        f["model"].alias("model"),
        decimal_number(f["quantity"]).alias("quantity"),
        decimal_number(f["total_price"]).alias("total_price"),
    )


# ---------------------------------------------------------------------------------------------
# CSV files as delivered. Spark's own reader drops or shifts records that do not fit the header, and
# numbers none of them; here each file is split into records by one task and typed by Spark.

_QUOTED = re.compile(r'"((?:[^"]|"")*)"')
TEXT_FIELDS = [c for c in EXPORT_COLUMNS if c != "line_no"]
RECORDS = "file_id long, record_index long, " + ", ".join(f"{c} string" for c in TEXT_FIELDS) + ", malformed string"


def csv_records(text: str) -> Iterator[tuple[list[str] | None, str]]:
    """The fields of each record and its exact text without the last line break.

    Commas separate fields and line feeds, with or without a carriage return, end records; in double quotes
    both belong to the field, as do quotes written twice. A quote that is never closed takes the rest of the
    text, and the record has no fields. Empty lines are no records.
    """
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        end = len(text) if end < 0 else end
        line = text[at:end].removesuffix("\r")
        if '"' not in line:
            if line:
                yield line.split(","), line
            at = end + 1
            continue
        fields: list[str] | None = []
        begin = at
        while True:
            quoted = _QUOTED.match(text, at)
            if quoted is None and text.startswith('"', at):
                fields, end = None, len(text)
                break
            at = quoted.end() if quoted else at
            end = text.find("\n", at)
            end = len(text) if end < 0 else end
            comma = text.find(",", at, end)
            rest = text[at : comma if comma >= 0 else end]
            rest = rest if comma >= 0 else rest.removesuffix("\r")
            fields.append((quoted[1].replace('""', '"') if quoted else "") + rest)
            if comma < 0:
                break
            at = comma + 1
        whole = text[begin:end]
        yield fields, whole.removesuffix("\r") if fields is not None else whole.removesuffix("\n").removesuffix("\r")
        at = end + 1


def _records_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = (pa.int64(), pa.int64(), *(pa.string(),) * (len(names) - 2))
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            try:
                records = csv_records(content.as_py().decode("utf-8-sig"))
            except UnicodeDecodeError:
                continue
            header = next(records, ([], ""))[0] or []
            place = {name.strip(): i for i, name in reversed(list(enumerate(header)))}
            rows = []
            for index, (fields, text) in enumerate(records, 1):
                if fields is None or len(fields) != len(header):
                    rows.append((file_id, index, *(None,) * len(TEXT_FIELDS), text))
                else:
                    rows.append((file_id, index, *(fields[place[c]] if c in place else None for c in TEXT_FIELDS), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), kinds)], names)


def read_export_files(files: DataFrame) -> DataFrame:
    """One typed row per record of the CSV ``files`` (``file_id``, ``content``), numbered within its file.

    A record with another number of fields than the header, or with a quote that is never closed, keeps its
    text in ``malformed`` and has no other values. Columns may come in any order; others are left out. A
    file that is not UTF-8 gives no rows.
    """
    ship_package(files.sparkSession)
    records = files.select("file_id", "content").repartition("file_id").mapInArrow(_records_of_files, RECORDS)
    typed = typed_export(records.withColumnRenamed("malformed", "_malformed"), keep=("file_id", "record_index", "_malformed"))
    return typed.withColumn("malformed", F.col("_malformed")).drop("_malformed")
