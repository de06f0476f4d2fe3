"""A Spark source for spreadsheet workbooks (.xlsx).

Spark has no workbook reader, so workbooks are listed and loaded with the
``binaryFile`` source and decoded on the executors with ``mapInArrow``: each
task unzips its files and streams the sheet XML, emitting Arrow batches.  A
workbook cannot be split, so parallelism is one task per file; many files are
read by many tasks and nothing passes through the driver except the header
names of the chosen sheet.

The decoder handles sheets picked by name (not only the first sheet), shared and
inline strings, rich-text runs, skipped cells (null), booleans, numbers and
date serials (1900 and 1904 date systems).
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_BATCH_ROWS = 8192


class WorkbookError(ValueError):
    pass


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    """Text of a string item: its own <t>, or the <t> of each rich-text run.

    Phonetic guides (<rPh>) also hold <t> elements but are not part of the
    cell's text, so only direct and run-level <t> elements are read.
    """
    parts = [t.text or "" for t in node.findall(f"{_MAIN}t")]
    parts += [t.text or "" for t in node.findall(f"{_MAIN}r/{_MAIN}t")]
    return "".join(parts)


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> tuple[str, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rid = None
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL}id")
            break
    if rid is None:
        raise WorkbookError(f"no sheet named {sheet!r}")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/"), date1904
            return posixpath.normpath(posixpath.join("xl", target)), date1904
    raise WorkbookError(f"sheet {sheet!r} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    strings = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == f"{_MAIN}si":
                strings.append(_text_of(elem))
                elem.clear()
    return strings


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = set()
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.iter(f"{_MAIN}numFmt"):
            code = (f.get("formatCode") or "").lower()
            stripped = "".join(ch for ch in code.split(";")[0] if ch not in '"\\')
            if any(k in stripped for k in ("yy", "dd", "mmm", "m/d", "d/m")) and "h" not in stripped:
                custom.add(int(f.get("numFmtId")))
    xfs = root.find(f"{_MAIN}cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.iter(f"{_MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or fid in custom:
                out.add(i)
    return out


def _serial_to_date(serial: float, date1904: bool) -> date:
    epoch = date(1904, 1, 1) if date1904 else date(1899, 12, 30)
    return epoch + timedelta(days=int(serial))


def iter_sheet_rows(data: bytes, sheet: str) -> Iterator[list]:
    """Yield the rows of one sheet as lists of Python values.

    Strings stay strings, numbers are ints or floats, booleans bools, date-styled
    numbers ``datetime.date``; a skipped cell is None.  The first yielded row
    is the header.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        path, date1904 = _sheet_path(zf, sheet)
        strings = _shared_strings(zf)
        date_styles = _date_styles(zf)
        with zf.open(path) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                row: list = []
                for pos, c in enumerate(elem.iter(f"{_MAIN}c")):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        is_node = c.find(f"{_MAIN}is")
                        value = _text_of(is_node) if is_node is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = strings[int(v.text)]
                    elif kind in ("str", "e"):
                        value = v.text
                    elif kind == "b":
                        value = v.text == "1"
                    elif kind == "d":
                        value = date.fromisoformat(v.text[:10])
                    else:
                        # Long codes stay exact as whole numbers.
                        num = int(v.text) if v.text.lstrip("-").isdecimal() else float(v.text)
                        if int(c.get("s", "0")) in date_styles:
                            value = _serial_to_date(num, date1904)
                        else:
                            value = num
                    if idx >= len(row):
                        row.extend([None] * (idx + 1 - len(row)))
                    row[idx] = value
                elem.clear()
                yield row


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        return str(value)
    if isinstance(dtype, T.DateType):
        if isinstance(value, date):
            return value
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return _serial_to_date(value, False)
        try:
            return date.fromisoformat(str(value)[:10])
        except ValueError:
            return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if isinstance(value, bool):
            return int(value)
        if isinstance(value, (int, float)):
            return int(value) if value == value and abs(value) < 2**63 else None
        try:
            return int(str(value).strip())
        except ValueError:
            return None
    if isinstance(dtype, T.DoubleType):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return value


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return {
        T.StringType: pa.string(),
        T.DateType: pa.date32(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }[type(dtype)]


def _decoder(sheet: str, schema: T.StructType, by_header: bool):
    names = [f.name for f in schema.fields]
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch holds many workbooks: only one at a time is copied out of it.
            for content in batch.column("content"):
                rows = iter_sheet_rows(content.as_py(), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                if by_header:
                    where = {str(h): i for i, h in enumerate(header) if h is not None}
                    picks = [where.get(n) for n in names]
                else:
                    picks = list(range(len(names)))
                cols: list[list] = [[] for _ in names]
                for row in rows:
                    for j, (i, f) in enumerate(zip(picks, schema.fields)):
                        v = row[i] if i is not None and i < len(row) else None
                        cols[j].append(_convert(v, f.dataType))
                    if len(cols[0]) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, type=t.type) for c, t in zip(cols, arrow_schema)], schema=arrow_schema
                        )
                        cols = [[] for _ in names]
                if cols and cols[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=t.type) for c, t in zip(cols, arrow_schema)], schema=arrow_schema
                    )

    return decode


def _header_decoder(sheet: str):
    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content in batch.column("content"):
                header = next(iter_sheet_rows(content.as_py(), sheet), None) or []
                out.append([None if h is None else _convert(h, T.StringType()) for h in header])
            yield pa.RecordBatch.from_arrays([pa.array(out, type=pa.list_(pa.string()))], names=["header"])

    return headers


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("content")
    )


def read_workbooks(
    spark: SparkSession, path: str, sheet: str = "Sheet1", schema: T.StructType | str | None = None
) -> DataFrame:
    """Read the named sheet of every ``.xlsx`` workbook under ``path``.

    The sheet's first row is the header.  With a ``schema``, columns bind by
    header name and values convert to the schema's types (date cells and date
    serials to dates, numbers to integers); without one, the header names of
    the workbooks define string columns, and files whose headers differ raise.
    """
    # Ship the decoder with the task, so executors need not have this package
    # installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = _files(spark, path)
    if schema is None:
        headers = (
            files.mapInArrow(_header_decoder(sheet), "header array<string>")
            .distinct()
            .limit(2)
            .collect()
        )
        if not headers:
            return spark.createDataFrame([], T.StructType([]))
        if len(headers) > 1:
            raise WorkbookError("workbooks disagree on the header row")
        names = [h if h is not None else f"_c{i}" for i, h in enumerate(headers[0]["header"])]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        by_header = False
    else:
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        by_header = True
    return files.mapInArrow(_decoder(sheet, schema, by_header), schema)


CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("START", T.DateType()),
        T.StructField("STOP", T.DateType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("ENCOUNTER", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("DESCRIPTION", T.StringType()),
    ]
)


def read_condition_workbooks(spark: SparkSession, path: str, sheet: str = "Sheet1") -> DataFrame:
    """Condition episodes from every workbook under ``path``, typed."""
    return read_workbooks(spark, path, sheet, CONDITIONS_SCHEMA)


__all__ = ["CONDITIONS_SCHEMA", "WorkbookError", "iter_sheet_rows", "read_condition_workbooks", "read_workbooks"]
