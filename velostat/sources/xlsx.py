"""Read Excel workbooks (.xlsx) with Spark, whichever program wrote them.

Spark has no Excel source, so each workbook is decoded by one task with the standard zip and XML parsers.
A workbook cannot be split; parallelism is per file. ``first_sheet`` gives the cells of the sheet that the
workbook lists first: strings may be shared, written in place or split into runs, rows and cells may lack
references, tags may have prefixes, and dates may count from 1900 or 1904.

``read_workbooks`` loads a folder of order-line workbooks with their fixed columns. ``workbook_cells``
takes any workbooks and finds header names and column types by itself.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import posixpath
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, islice
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.session import ship_package
from velostat.sources.tables import ORDERLINES_SCHEMA

Value = str | float | dt.datetime

# Numbers of the built-in cell formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format text that are shown as they are or only colour it, and so do not make it a date.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
_LAST_SERIAL = 2_958_466  # the day after 9999-12-31

# Workbook headers and the columns they fill: the blank header holds the sheet row number.
HEADER_COLUMNS = {
    "": "row_index",
    "...1": "row_index",
    "order.id": "order_id",
    "order.line": "order_line",
    "order.date": "order_date",
    "customer.id": "customer_id",
    "product.id": "product_id",
    "quantity": "quantity",
}
_WHOLE = {"row_index", "order_id", "order_line", "customer_id", "product_id"}
CELLS = (
    "file_id long, row_index long, column_index int, column_name string, column_type string, text_value string,"
    " number_value double, date_value timestamp_ntz, problem string"
)


def _name(element: ElementTree.Element) -> str:
    """An element's name without its namespace."""
    return element.tag.rpartition("}")[2]


def _all(element: ElementTree.Element, name: str) -> Iterator[ElementTree.Element]:
    return (e for e in element.iter() if _name(e) == name)


def _text(element: ElementTree.Element) -> str:
    """Text of a string element; its runs are joined, and reading aids left out."""
    own = [e for e in element if _name(e) == "t"] + [t for run in element if _name(run) == "r" for t in run if _name(t) == "t"]
    return "".join(t.text or "" for t in own)


def _attribute(element: ElementTree.Element, name: str) -> str | None:
    return next((v for k, v in element.items() if k.rpartition("}")[2] == name), None)


def _serial_date(serial: float, since_1904: bool) -> dt.datetime | None:
    """The date that a number of days stands for, to the second; None beyond the calendar."""
    if not 0 <= serial < _LAST_SERIAL:
        return None
    if since_1904:
        start = dt.datetime(1904, 1, 1)
    else:  # the calendar from 1900 counts a 29 February that did not exist
        start = dt.datetime(1899, 12, 31) if serial < 60 else dt.datetime(1899, 12, 30)
    try:
        return start + dt.timedelta(seconds=round(serial * 86_400))
    except OverflowError:
        return None


class Workbook:
    """The parts of a workbook that are needed to read its first sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        links = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = {link.get("Id"): posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/") for link in links}
        kinds = {(link.get("Type") or "").rpartition("/")[2]: target[link.get("Id")] for link in links}
        self.sheet = next((target[_attribute(s, "id")] for s in _all(book, "sheet")), None)
        if self.sheet is None:
            raise ValueError("the workbook has no sheet")
        self.since_1904 = any(p.get("date1904") in ("1", "true") for p in _all(book, "workbookPr"))
        self.strings: list[str] = []
        if kinds.get("sharedStrings") in self.zip.namelist():
            with self.zip.open(kinds["sharedStrings"]) as file:
                for _, element in ElementTree.iterparse(file):
                    if _name(element) == "si":
                        self.strings.append(_text(element))
                        element.clear()
        self.dates = self._date_styles(kinds["styles"]) if kinds.get("styles") in self.zip.namelist() else []

    def _date_styles(self, path: str) -> list[bool]:
        """For each cell style, whether it shows a number as a date or time."""
        styles = ElementTree.fromstring(self.zip.read(path))
        own = {f.get("numFmtId"): _FORMAT_LITERALS.sub("", f.get("formatCode") or "") for f in _all(styles, "numFmt")}
        formats = [x.get("numFmtId") or "0" for group in _all(styles, "cellXfs") for x in group]
        return [bool(re.search("[dmyhs]", own[f], re.IGNORECASE)) if f in own else int(f) in DATE_FORMATS for f in formats]

    def value(self, cell: ElementTree.Element) -> Value | None:
        """A cell's value; None if it is empty, blank or an error."""
        kind = cell.get("t")
        raw = next((v.text for v in cell if _name(v) == "v"), None)
        if kind == "inlineStr":
            value: Value | None = next((_text(s) for s in cell if _name(s) == "is"), None)
        elif raw is None or kind == "e":
            return None
        elif kind == "s":
            value = self.strings[int(raw)]
        elif kind == "str":
            value = raw
        elif kind == "b":
            value = "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        elif kind == "d":
            value = dt.datetime.fromisoformat(raw.strip()).replace(tzinfo=None)
        else:
            value = float(raw)
            style = int(cell.get("s") or 0)
            if style < len(self.dates) and self.dates[style]:
                value = _serial_date(value, self.since_1904) or value
        return (value.strip() or None) if isinstance(value, str) else value

    def rows(self) -> Iterator[tuple[int, dict[int, Value]]]:
        """Row number and values by column number (both from 1) of each row that has values."""
        number = 0
        with self.zip.open(self.sheet) as file:
            for _, row in ElementTree.iterparse(file):
                if _name(row) != "row":
                    continue
                number = int(row.get("r") or number + 1)
                values, column = {}, 0
                for cell in row:
                    if _name(cell) != "c":
                        continue
                    column = _column_number(cell.get("r")) if cell.get("r") else column + 1
                    value = self.value(cell)
                    if value is not None:
                        values[column] = value
                row.clear()
                if values:
                    yield number, values


def _column_number(reference: str) -> int:
    """The column of a cell reference such as ``AB12``."""
    number = 0
    for letter in reference.upper():
        if not "A" <= letter <= "Z":
            break
        number = number * 26 + ord(letter) - 64
    return number


def _shown(value: Value) -> str:
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


# ---------------------------------------------------------------------------------------------
# Any workbook, as one row per cell.


def column_names(header: dict[int, Value], columns: set[int]) -> dict[int, str]:
    """Names of the columns; a blank or repeated one gets ``...`` and its place."""
    times = Counter(_shown(v) for v in header.values())
    names = {c: _shown(header[c]) if c in header else "" for c in columns}
    return {c: n if times[n] == 1 else f"{n}...{c}" for c, n in names.items()}


def sheet_cells(content: bytes) -> list[tuple]:
    """The values below the header of a workbook's first sheet: row, column, column name and type, and the
    value as text, number or date."""
    rows = Workbook(content).rows()
    _, header = next(rows, (0, {}))
    cells = [(row, column, value) for row, values in rows for column, value in values.items()]
    kinds: dict[int, set[type]] = {}
    for _, column, value in cells:
        kinds.setdefault(column, set()).add(type(value))
    names = column_names(header, set(kinds))
    types = {c: "text" if str in k else "number" if float in k else "date" for c, k in kinds.items()}
    return [(r, c, names[c], types[c], *(v if isinstance(v, t) else None for t in (str, float, dt.datetime))) for r, c, v in cells]


def _cells_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in CELLS.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.int32(), *(pa.string(),) * 3, pa.float64(), pa.timestamp("us"), pa.string())
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            try:
                rows = [(file_id, *cell, None) for cell in sheet_cells(content.as_py())]
            except (zipfile.BadZipFile, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError, OSError) as error:
                rows = [(file_id, *(None,) * 7, f"{type(error).__name__}: {error}")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), kinds)], names)


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per value of the first sheets of ``files`` (``file_id``, ``content``); a file that cannot be
    read gives one row with its ``problem`` alone."""
    ship_package(files.sparkSession)
    return files.select("file_id", "content").repartition("file_id").mapInArrow(_cells_of_files, CELLS)


def typed_layouts(cells: DataFrame) -> Iterator[tuple[list[str], DataFrame]]:
    """For each set of column names, one table with a typed column for each name.

    A column that is text in one file is text in all; there are as many layouts as kinds of workbooks.
    """
    per_file = cells.groupBy("file_id").agg(F.array_sort(F.collect_set("column_name")).alias("names"))
    types = cells.select("file_id", "column_name", "column_type").distinct().join(per_file, "file_id")
    found: dict[tuple[str, ...], dict[str, set[str]]] = {}
    for names, column, kind in types.select("names", "column_name", "column_type").distinct().collect():
        found.setdefault(tuple(names), {}).setdefault(column, set()).add(kind)
    for names, kinds in sorted(found.items()):
        own = cells.join(per_file.where(F.col("names") == F.array(*map(F.lit, names))).select("file_id"), "file_id", "left_semi")
        as_text = F.coalesce("text_value", F.col("number_value").cast("string"), F.col("date_value").cast("string"))
        value = {c: as_text if "text" in k or len(k) > 1 else F.col(f"{next(iter(k))}_value") for c, k in kinds.items()}
        columns = [F.first(F.when(F.col("column_name") == c, value[c]), ignorenulls=True).alias(c) for c in names]
        yield list(names), own.groupBy("file_id", "row_index").agg(*columns)


# ---------------------------------------------------------------------------------------------
# Order-line workbooks, with fixed columns.


def _number(value: Value | None) -> float | None:
    """A cell's number, also when it is stored as text."""
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def _header_columns(header: dict[int, Value]) -> dict[int, str | None]:
    return {c: HEADER_COLUMNS.get(_shown(header.get(c, ""))) for c in range(1, max(header, default=0) + 1)}


def _typed_frame(frame: pd.DataFrame) -> pd.DataFrame:
    for c in _WHOLE:
        frame[c] = frame[c].astype("Int64")
    frame["quantity"] = frame["quantity"].astype("float64")
    return frame


# Rows and number cells as most programs write them.
_PLAIN = re.compile(rb'<row(?: [^>]*[^/>])?>|<c r="([A-Z]+)\d+"(?: s="(\d+)")?><v>(-?\d{1,15}(?:\.\d+)?(?:[Ee]-\d+)?)</v></c>')
_ROW_END = b"</row>"
_PIECE_BYTES = 4_000_000
_ROWS_PER_FRAME = 20_000


def _plain_frame(piece: bytes, columns: dict[int, str | None], book: Workbook) -> pd.DataFrame | None:
    """The rows of a piece of a sheet, or None if it holds anything but rows of plain numbers."""
    found = _PLAIN.findall(piece)
    letters, styles, texts = (np.array(part) for part in zip(*found)) if found else (np.array([], "S1"),) * 3
    filled = letters != b""
    n_cells = int(filled.sum())
    if piece.count(b"<") != 4 * n_cells + 2 * (len(found) - n_cells):
        return None
    place = np.cumsum(~filled)[filled]
    letters, styles, numbers = letters[filled], styles[filled], texts[filled].astype("float64")
    kept, row = np.unique(place, return_inverse=True)
    values: dict[str, np.ndarray] = {}
    for column, target in columns.items():
        own = letters == _column_letters(column)
        if target is None or not own.any():
            continue
        shown_as_date = any(int(s or 0) < len(book.dates) and book.dates[int(s or 0)] for s in np.unique(styles[own]))
        if target in values or len(np.unique(row[own])) < own.sum() or (shown_as_date and target != "order_date"):
            return None
        values[target] = np.full(len(kept), np.nan)
        values[target][row[own]] = numbers[own]
    frame = pd.DataFrame({f.name: values.get(f.name, np.full(len(kept), np.nan)) for f in ORDERLINES_SCHEMA.fields})
    for c in _WHOLE:
        frame[c] = frame[c].where(frame[c] % 1 == 0)
    frame["order_date"] = _serial_dates(frame["order_date"].to_numpy(), book.since_1904)
    return frame


def _column_letters(number: int) -> bytes:
    letters = b""
    while number:
        number, last = divmod(number - 1, 26)
        letters = bytes([65 + last]) + letters
    return letters


def _serial_dates(serials: np.ndarray, since_1904: bool) -> np.ndarray:
    """``_serial_date`` for many numbers."""
    known = (serials >= 0) & (serials < _LAST_SERIAL)
    serials = np.where(known, serials, 0)
    start = np.datetime64("1904-01-01", "s") if since_1904 else np.where(serials < 60, np.datetime64("1899-12-31", "s"), np.datetime64("1899-12-30", "s"))
    dates = start + np.rint(serials * 86_400).astype("timedelta64[s]")
    return np.where(known & (dates < np.datetime64("10000-01-01", "s")), dates, np.datetime64("NaT")).astype("datetime64[us]")


def _sheet_pieces(book: Workbook) -> Iterator[bytes]:
    """The text of the first sheet up to the end of its first row, then the rest in pieces that end with a row."""
    with book.zip.open(book.sheet) as file:
        first, ending, rest = file.read(_PIECE_BYTES).partition(_ROW_END)
        yield first + ending
        while rest:
            end = rest.rfind(_ROW_END) + len(_ROW_END)
            if end >= len(_ROW_END):
                yield rest[:end]
                rest = rest[end:]
            block = file.read(_PIECE_BYTES)
            if not block:
                break
            rest += block
        if b"row" in rest:
            yield rest


def order_line_frames(name: str, content: bytes, loaded_at: dt.datetime) -> Iterator[pd.DataFrame]:
    """The rows of an order-line workbook in frames of bounded size, stamped with its name and load time.

    Pieces of plain numbers are read column by column. From the first piece that holds anything else, the
    XML parser reads the sheet's remaining rows one by one."""
    book = Workbook(content)
    rows = book.rows()
    number, header = next(rows, (0, {}))
    columns = _header_columns(header)
    pieces, done = _sheet_pieces(book), 0
    first = next(pieces)
    if first.count(b"<row ") == 1 and b'<row r="%d"' % number in first and first.endswith(_ROW_END) and b"<!" not in first:
        for piece in pieces:
            frame = _plain_frame(piece, columns, book)
            if frame is None:
                break
            done += len(frame)
            yield _typed_frame(frame.assign(source_file=name, loaded_at=loaded_at))
        else:
            return
    for some in batched(islice(rows, done, None), _ROWS_PER_FRAME):
        yield _typed_frame(_parsed_frame(some, columns, book).assign(source_file=name, loaded_at=loaded_at))


def _parsed_frame(
    rows: Iterable[tuple[int, dict[int, Value]]], columns: dict[int, str | None], book: Workbook
) -> pd.DataFrame:
    records = []
    for _, values in rows:
        record: dict[str, object] = {}
        for column, target in columns.items():
            value = values.get(column)
            if target is None or record.get(target) is not None:
                continue
            if target == "order_date":
                record[target] = _serial_date(value, book.since_1904) if isinstance(value, float) else value if isinstance(value, dt.datetime) else None
            else:
                number = _number(value)
                record[target] = number if target not in _WHOLE else int(number) if number is not None and number.is_integer() else None
        records.append(record)
    return pd.DataFrame.from_records(records, columns=ORDERLINES_SCHEMA.names)


def decode_workbook(name: str, content: bytes, loaded_at: dt.datetime) -> pd.DataFrame:
    """All rows of an order-line workbook in one frame."""
    return pd.concat(order_line_frames(name, content, loaded_at), ignore_index=True)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content, modified in zip(files["path"], files["content"], files["modificationTime"]):
            loaded_at = pd.Timestamp(modified).tz_localize(None) if pd.Timestamp(modified).tzinfo else pd.Timestamp(modified)
            yield from order_line_frames(os.path.basename(path), bytes(content), loaded_at.to_pydatetime())


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line rows of every ``.xlsx`` workbook in ``folder`` with the fixed order-line schema."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    # Spread the workbooks over tasks by path; a task holds only the files of its Arrow batch.
    per_file = files.repartition(F.col("path"))
    return per_file.mapInPandas(_decode_batches, schema=ORDERLINES_SCHEMA)
