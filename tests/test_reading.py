"""Typing of text exports, workbook cells and joins with clashing names, on rows made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from velostat.operators.distributions import bandwidths
from velostat.operators.joins import left_join
from velostat.operators.sketches import distinct_per_group, heavy_hitters
from velostat.sources import xlsx
from velostat.sources.export import csv_records, decimal_number, read_export_files, whole_number
from velostat.sources.tables import read_source_files
from velostat.sources.xlsx import decode_workbook, typed_layouts, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def test_numbers_in_text(spark):
    texts = ["12", "12.0", "12.", "-3", "1.0000001", "12d", "1.5", "x", "", None, "99999999999999999999", "NaN", "1e2", ".5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number(F.col("t")).alias("w"), decimal_number(F.col("t")).alias("d")).collect()
    assert [r.w for r in rows] == [12, 12, 12, -3, None, None, None, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [12, 12, 12, -3, 1.0000001, None, 1.5, None, None, None, 1e20, None, 100, 0.5]


def test_workbook_with_odd_cells():
    cells = '<row r="1"><c r="B1" t="inlineStr"><is><t>order.id</t></is></c><c r="C1" t="inlineStr"><is><t>quantity</t></is></c></row>'
    cells += '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="str"><v>77</v></c><c r="C2" t="e"><v>#N/A</v></c></row>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="r7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r7" Target="worksheets/data.xml"/></Relationships>')
        book.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')
    row = decode_workbook("a.xlsx", content.getvalue(), dt.datetime(2012, 1, 1)).iloc[0]
    assert (row.row_index, row.order_id) == (1, 77) and row.isna().quantity


def test_left_join_with_clashing_names(spark):
    left = spark.createDataFrame([(1, 5), (2, None)], "k int, id int")
    right = spark.createDataFrame([(1, "a")], "id int, name string")
    joined = left_join(left, right, [("k", "id")]).orderBy("k")
    assert joined.columns == ["k", "id", "name"]
    assert [tuple(r) for r in joined.collect()] == [(1, 5, "a"), (2, None, None)]


def test_heavy_hitters_with_returns(spark):
    rows = [("big", 15000.0), ("edge", 160.0), ("small", 20.0), ("back", -20.0), (None, 0.0)]
    df = spark.createDataFrame(rows * 1 + [("edge", 1.0), ("edge", -1.0)], "k string, w double")
    assert {r.k: r.estimate for r in heavy_hitters(df, "k", "w").collect()} == {"big": 15000.0, "edge": 160.0}
    months = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, None), (2, None)], "m int, c int")
    assert {r.m: r.estimate for r in distinct_per_group(months, "m", "c").collect()} == {1: 2, 2: 0}


def test_bandwidth_of_zeros_is_one(spark):
    zeros = spark.createDataFrame([("a", 0.0), ("a", 0.0)], "g string, v double")
    assert bandwidths(zeros, "v", "g").first().bandwidth == 1.0


def _book(files: dict[str, str]) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        for name, text in files.items():
            book.writestr(name, text)
    return content.getvalue()


def test_workbooks_of_different_writers(spark):
    # Made-up workbooks: one with prefixed tags, runs, shared strings and the first sheet stored second, one
    # with strings in place, no references and dates from 1904.
    main = f'xmlns:x="{MAIN}" xmlns:r="{LINKS}"'
    styles = '<x:numFmts><x:numFmt numFmtId="170" formatCode="yyyy\\-mm"/><x:numFmt numFmtId="171" formatCode="[Red]0&quot;d&quot;"/></x:numFmts>'
    styles += '<x:cellXfs><x:xf numFmtId="0"/><x:xf numFmtId="14"/><x:xf numFmtId="170"/><x:xf numFmtId="171"/></x:cellXfs>'
    rows = '<x:row r="2"><x:c r="A2" t="s"><x:v>2</x:v></x:c></x:row><x:row r="3"><x:c r="B3" t="s"><x:v>0</x:v></x:c><x:c r="C3" t="s"><x:v>0</x:v></x:c><x:c r="D3" t="s"><x:v>1</x:v></x:c></x:row>'
    rows += '<x:row r="5"><x:c r="A5"><x:v>1</x:v></x:c><x:c r="B5" s="1"><x:v>41000.5</x:v></x:c><x:c r="C5" t="b"><x:v>1</x:v></x:c><x:c r="D5" s="3"><x:v>7</x:v></x:c></x:row>'
    rows += '<x:row r="6"><x:c r="A6" t="e"><x:v>#N/A</x:v></x:c><x:c r="B6" s="2"><x:v>0.25</x:v></x:c><x:c r="D6" t="s"><x:v>1</x:v></x:c></x:row>'
    first = _book({
        "xl/workbook.xml": f'<x:workbook {main}><x:sheets><x:sheet name="a" r:id="r1"/><x:sheet name="b" r:id="r2"/></x:sheets></x:workbook>',
        "xl/_rels/workbook.xml.rels": '<R><Relationship Id="r2" Type="/worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="r1" Type="/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        '<Relationship Id="r3" Type="/styles" Target="styles.xml"/><Relationship Id="r4" Type="/sharedStrings" Target="sharedStrings.xml"/></R>',
        "xl/styles.xml": f"<x:styleSheet {main}>{styles}</x:styleSheet>",
        "xl/sharedStrings.xml": f"<x:sst {main}><x:si><x:t>note </x:t></x:si><x:si><x:r><x:t>un</x:t></x:r><x:r><x:t>its</x:t></x:r><x:rPh><x:t>no</x:t></x:rPh></x:si><x:si><x:t> </x:t></x:si></x:sst>",
        "xl/worksheets/sheet1.xml": f"<x:worksheet {main}><x:sheetData/></x:worksheet>",
        "xl/worksheets/sheet2.xml": f"<x:worksheet {main}><x:sheetData>{rows}</x:sheetData></x:worksheet>",
    })
    cells = '<row><c/><c t="inlineStr"><is><t>day</t></is></c></row><row><c><v>3</v></c><c s="1"><v>1.0</v></c></row>'
    second = _book({
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><workbookPr date1904="1"/><sheets><sheet r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<R><Relationship Id="r1" Type="/worksheet" Target="worksheets/s.xml"/><Relationship Id="r3" Type="/styles" Target="styles.xml"/></R>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/worksheets/s.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>',
    })
    files = spark.createDataFrame([(1, bytearray(first)), (2, bytearray(second)), (3, bytearray(first[:300])), (4, bytearray())], "file_id long, content binary")
    decoded = workbook_cells(files)
    assert {r.file_id for r in decoded.where("problem is not null").collect()} == {3, 4}
    found = sorted(tuple(r)[:-1] for r in decoded.where("problem is null").collect())
    day = dt.datetime
    assert found == [
        (1, 5, 1, "...1", "number", None, 1.0, None),
        (1, 5, 2, "note...2", "date", None, None, day(2012, 4, 1, 12)),
        (1, 5, 3, "note...3", "text", "TRUE", None, None),
        (1, 5, 4, "units", "text", None, 7.0, None),
        (1, 6, 2, "note...2", "date", None, None, day(1899, 12, 31, 6)),
        (1, 6, 4, "units", "text", "units", None, None),
        # Rows and cells without references are counted.
        (2, 2, 1, "...1", "number", None, 3.0, None),
        (2, 2, 2, "day", "date", None, None, day(1904, 1, 2)),
    ]
    tables = dict((tuple(names), sorted(map(tuple, table.collect()))) for names, table in typed_layouts(decoded.where("problem is null")))
    assert tables["...1", "day"] == [(2, 2, 3.0, day(1904, 1, 2))]
    assert tables["...1", "note...2", "note...3", "units"][0] == (1, 5, 1.0, day(2012, 4, 1, 12), "TRUE", "7.0")


def test_csv_records_as_delivered(spark):
    # Made-up export text with quotes, line breaks in fields and records that do not fit.
    text = 'model,order_id,remark,order_date\r\n"a ""b"", c",12.0,"two\r\nlines",2012/1/5\r\n\r\n,,,\nx,1\n1,2,3,4,5\r\n"NA",z,\'"\',20120230\nlast,"7","open\nto the end, "" too\n'
    files = [(1, ("\ufeff" + text).encode()), (2, "model\ncaf\u00e9".encode("latin-1")), (3, b""), (4, b"order_id\n5")]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in files], "file_id long, content binary")
    got = {(r.file_id, r.record_index): (r.model, r.order_id, r.order_date, r.malformed) for r in read_export_files(df).collect()}
    assert got == {
        (1, 1): ('a "b", c', 12, dt.date(2012, 1, 5), None),
        (1, 2): (None, None, None, None),
        (1, 3): (None, None, None, "x,1"),
        (1, 4): (None, None, None, "1,2,3,4,5"),
        (1, 5): (None, None, None, None),
        (1, 6): (None, None, None, 'last,"7","open\nto the end, "" too'),
        (4, 1): (None, 5, None, None),
    }


def test_delivered_csv_files_agree_with_the_standard_reader(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for file in read_source_files(spark, folder, ".csv").collect():
        text = bytes(file.content).decode("utf-8-sig")
        expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        got = list(csv_records(text))
        assert len(got) == len(expected)
        assert all(fields is None or fields == e for (fields, _), e in zip(got, expected))


def test_workbook_rows_are_the_same_however_they_are_read(monkeypatch):
    """Made-up sheets: plain numbers are read column by column, and the rows from the first odd cell on by the parser."""
    names = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{t}</t></is></c>' for c, t in zip("BCD", ("order.id", "order.date", "quantity")))
    plain = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="C{n}"><v>{n * 20.25}</v></c><c r="D{n}"><v>0.5</v></c></row>' for n in range(2, 50))
    odd = '<row r="50"/><row r="51"></row><row r="52"><c r="B52" t="str"><v>77</v></c></row><!-- <row></row> -->'
    parsed = []
    monkeypatch.setattr(xlsx, "_PIECE_BYTES", 700)
    monkeypatch.setattr(xlsx, "_parsed_frame", lambda rows, *more, read=xlsx._parsed_frame: parsed.extend(rows) or read(rows, *more))
    for sheet, n_parsed in ((plain, 0), (plain + odd + plain, 49)):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as book:
            book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="r7"/></sheets></workbook>')
            book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r7" Target="worksheets/data.xml"/></Relationships>')
            book.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{names}</row>{sheet}</sheetData></worksheet>')
        parsed.clear()
        found = xlsx.decode_workbook("a.xlsx", content.getvalue(), dt.datetime(2012, 1, 1))
        assert n_parsed <= len(parsed) <= n_parsed + 10
        book = xlsx.Workbook(content.getvalue())
        rows = list(book.rows())
        expected = xlsx._typed_frame(xlsx._parsed_frame(rows[1:], xlsx._header_columns(rows[0][1]), book))
        assert len(found) == len(rows) - 1
        for column in ("row_index", "order_id", "order_date", "quantity"):
            assert [None if pd.isna(v) else v for v in found[column]] == [None if pd.isna(v) else v for v in expected[column]]
