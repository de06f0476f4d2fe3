"""Readers and sinks: workbooks built here, CSV exports, the warehouse."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date

import pytest
from pyspark.sql import types as T

from carelake.plans.medications import read_typed_medications
from carelake.sources import (
    CONDITIONS_SCHEMA,
    SourceSpec,
    read_condition_workbooks,
    read_sources,
    read_workbooks,
    source_sizes,
)

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def workbook(sheet_rows: str, shared: list[str]) -> bytes:
    """A two-sheet workbook whose second sheet, 'Sheet1', holds ``sheet_rows``."""
    files = {
        "xl/workbook.xml": f'<workbook {_NS} {_R}><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
        f'<sheet name="Sheet1" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {_PKG}><Relationship Id="rId1" Type="{_WS}" '
        f'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="{_WS}" Target="/xl/worksheets/sheet2.xml"/>'
        "</Relationships>",
        "xl/styles.xml": f'<styleSheet {_NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {_NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
        "<is><t>ignore me</t></is></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_NS}><sheetData>{sheet_rows}</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in files.items():
            zf.writestr(name, body)
    return buf.getvalue()


HEADER = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c><c r="F1" t="s"><v>5</v></c></row>'
)
NAMES = ["START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"]


def test_workbooks_by_sheet_name(spark, scratch):
    # Made-up condition rows for the test, with a skipped cell and date serials.
    first = workbook(
        HEADER
        + '<row r="2"><c r="A2" s="1"><v>43831</v></c><c r="C2" t="s"><v>6</v></c>'
        '<c r="D2" t="inlineStr"><is><r><t>E-</t></r><r><t>1</t></r></is></c><c r="E2"><v>440001</v></c>'
        '<c r="F2" t="s"><v>7</v></c></row>'
        '<row r="4"><c r="A4" s="2"><v>43832.5</v></c><c r="B4" s="1"><v>43840</v></c>'
        '<c r="C4" t="s"><v>6</v></c><c r="E4"><v>12.0</v></c></row>',
        NAMES + ["P-1", "Lupus, mild"],
    )
    second = workbook(HEADER + '<row r="2"><c r="C2" t="s"><v>6</v></c></row>', NAMES + ["p-2"])
    os.makedirs(f"{scratch}/books/nested")
    with open(f"{scratch}/books/a.xlsx", "wb") as fh:
        fh.write(first)
    with open(f"{scratch}/books/nested/b.xlsx", "wb") as fh:
        fh.write(second)
    rows = sorted((tuple(r) for r in read_condition_workbooks(spark, f"{scratch}/books").collect()), key=repr)
    assert rows == sorted(
        [
            (date(2020, 1, 1), None, "P-1", "E-1", 440001, "Lupus, mild"),
            (date(2020, 1, 2), date(2020, 1, 10), "P-1", None, 12, None),
            (None, None, "p-2", None, None, None),
        ],
        key=repr,
    )
    text = read_workbooks(spark, f"{scratch}/books")
    assert text.columns == NAMES
    assert text.schema["CODE"].dataType == T.StringType()


def test_typed_csv_binds_by_header(spark, scratch):
    path = f"{scratch}/meds"
    os.makedirs(path)
    cols = ["STOP", "START", "PATIENT", "PAYER", "ENCOUNTER", "CODE", "DESCRIPTION", "BASE_COST",
            "PAYER_COVERAGE", "DISPENSES", "TOTALCOST", "REASONCODE", "REASONDESCRIPTION"]
    # Made-up dispensings for the test, with unreadable values on purpose.
    with open(f"{path}/part-1.csv", "w") as fh:
        fh.write(",".join(cols) + "\n")
        fh.write(',2020-01-02T03:04:05Z,P,Y,E,1,"Drug, 10 MG",1.50,x,12,,764081857.0,\n')
        fh.write("2020-01-09,unknown,P,Y,E,1,D,,0.00,12.5,3.00,bad,why\n")
    rows = read_typed_medications(spark, path).collect()
    assert str(rows[0]["START"]) == "2020-01-02 03:04:05" and rows[0]["STOP"] is None
    assert rows[0]["DESCRIPTION"] == "Drug, 10 MG" and float(rows[0]["BASE_COST"]) == 1.5
    assert rows[0]["PAYER_COVERAGE"] is None and rows[0]["DISPENSES"] == 12 and rows[0]["REASONCODE"] == 764081857.0
    assert rows[1]["START"] is None and str(rows[1]["STOP"]) == "2020-01-09 00:00:00"
    assert rows[1]["DISPENSES"] is None and rows[1]["REASONCODE"] is None


def test_source_bundle_sizes(spark, scratch):
    csv_dir, pq_dir = f"{scratch}/csv", f"{scratch}/pq"
    os.makedirs(csv_dir)
    with open(f"{csv_dir}/x.csv", "w") as fh:
        fh.write("A,B\n1,\n2,3\n")
    spark.range(5).write.parquet(pq_dir)
    sizes = source_sizes(read_sources(spark, {"x": SourceSpec(csv_dir), "y": SourceSpec(pq_dir, "parquet")}))
    assert sorted(tuple(r) for r in sizes.collect()) == [("x", 2, 2), ("y", 5, 1)]


def test_conditions_schema_is_typed():
    assert [f.dataType.simpleString() for f in CONDITIONS_SCHEMA.fields] == [
        "date", "date", "string", "string", "bigint", "string",
    ]


def test_declared_schema_checks_headers(spark, scratch):
    from carelake.sources import read_csv, text_schema

    path = f"{scratch}/x"
    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as fh:
        fh.write("B,A\n1,2\n")
    assert [tuple(r) for r in read_csv(spark, path, schema=text_schema(["B", "A"])).collect()] == [("1", "2")]
    with pytest.raises(Exception):
        read_csv(spark, path, schema=text_schema(["A", "B"])).collect()


def test_files_with_other_header_order_keep_their_columns(spark, scratch):
    """Made-up medication exports: the second file has START and STOP swapped and lacks a column."""
    from carelake.plans.medications import RAW_MEDICATION_COLUMNS, read_typed_medications
    from carelake.sources import read_csv_typed, text_schema

    path = f"{scratch}/two exports"
    os.makedirs(path)
    value = {"START": "2020-01-01", "STOP": "2021-01-01", "DISPENSES": "3"}
    swapped = ["STOP", "START", *[c for c in RAW_MEDICATION_COLUMNS[2:] if c != "REASONCODE"]]
    for name, header in (("a", list(RAW_MEDICATION_COLUMNS)), ("b", swapped), ("c", None)):
        with open(f"{path}/{name}.csv", "w") as fh:
            if header:
                fh.write(",".join(header) + "\n" + ",".join(value.get(c, "x") for c in header) + "\n")
    rows = read_typed_medications(spark, path).collect()
    assert [(r.START.year, r.STOP.year, r.DISPENSES) for r in rows] == [(2020, 2021, 3)] * 2
    typed = read_csv_typed(spark, path, text_schema(["STOP", "START"])).collect()
    assert [tuple(r) for r in typed] == [("2021-01-01", "2020-01-01")] * 2


def test_phonetic_guides_are_not_text():
    from xml.etree import ElementTree as ET

    from carelake.sources.workbooks import _text_of

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    plain = ET.fromstring(f'<si xmlns="{ns}"><t>Tokyo</t><rPh sb="0" eb="1"><t>toukyou</t></rPh></si>')
    runs = ET.fromstring(f'<si xmlns="{ns}"><r><t>Lu</t></r><r><t>pus</t></r><rPh><t>x</t></rPh></si>')
    assert _text_of(plain) == "Tokyo" and _text_of(runs) == "Lupus"


def test_workbook_cell_kinds(spark, scratch):
    # Made-up sheet for the test: 1904 dates, booleans, formula text, a custom date format.
    files = {
        "xl/workbook.xml": f'<workbook {_NS} {_R}><workbookPr date1904="1"/><sheets>'
        f'<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {_PKG}><Relationship Id="rId1" Type="{_WS}" '
        'Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {_NS}><numFmts count="1"><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
        '</numFmts><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {_NS}><sheetData>"
        '<row r="1"><c r="A1" t="inlineStr"><is><t>D</t></is></c><c r="B1" t="inlineStr"><is><t>B</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>F</t></is></c></row>'
        '<row r="2"><c r="A2" s="1"><v>0</v></c><c r="B2" t="b"><v>1</v></c>'
        '<c r="C2" t="str"><f>A1</f><v> spaced </v></c></row>'
        "</sheetData></worksheet>",
    }
    os.makedirs(f"{scratch}/k")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in files.items():
            zf.writestr(name, body)
    with open(f"{scratch}/k/one.xlsx", "wb") as fh:
        fh.write(buf.getvalue())
    typed = read_workbooks(spark, f"{scratch}/k", schema="D date, B boolean, F string").collect()
    assert [tuple(r) for r in typed] == [(date(1904, 1, 1), True, " spaced ")]
    text = read_workbooks(spark, f"{scratch}/k").collect()
    assert [tuple(r) for r in text] == [("1904-01-01", "TRUE", " spaced ")]


def test_long_whole_numbers_in_workbooks_stay_exact(spark, scratch):
    # Made-up codes for the test: one above 2^53, one above the largest bigint.
    cells = "".join(f'<row r="{r}"><c r="A{r}"><v>{v}</v></c></row>' for r, v in ((2, 2**53 + 1), (3, 2**64), (4, "1.5")))
    os.makedirs(f"{scratch}/n")
    with open(f"{scratch}/n/one.xlsx", "wb") as fh:
        fh.write(workbook(f'<row r="1"><c r="A1" t="s"><v>0</v></c></row>{cells}', ["CODE"]))
    codes = read_workbooks(spark, f"{scratch}/n", schema="CODE long").collect()
    assert [r[0] for r in codes] == [2**53 + 1, None, 1]
