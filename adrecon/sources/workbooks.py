"""Plan workbooks (.xlsx) read as files by Spark and unpacked into plan rows inside the tasks.

A media plan arrives as a workbook with one sheet per brand and channel;
column A holds the booked day and column B the break code, row 1 is a
header.  Spark lists and reads the files (``binaryFile``), and each task
unpacks its workbooks with the standard library (an .xlsx file is a zip of
XML parts), so many workbooks are read in parallel and no file passes
through the driver.

Each sheet row becomes ``(slot_id, workbook, sheet_name, row_no, date_raw,
plan_code)``; ``slot_id`` is a stable hash of (workbook, sheet position, row)
so a re-read gives the same ids.  Day cells stored as dates come out as
``yyyy-mm-dd 00:00:00`` text, the way the plan conform step reads them.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from adrecon.session import ship_package

PLAN_CELLS_SCHEMA = ("slot_id bigint, workbook string, sheet_name string, row_no int, date_raw string, "
                     "plan_code string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        if re.search(r"[dy]", code) or re.search(r"m", code.replace("am/pm", "")) and "h" not in code:
            custom.add(int(nf.get("numFmtId")))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or fid in custom:
            out.add(i)
    return out


def _cell_value(c, shared: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_el = c.find("m:is", _NS)
        return _text(is_el) if is_el is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if int(c.get("s", "0")) in date_styles:
        day = _EXCEL_EPOCH + dt.timedelta(days=float(v.text))
        return day.strftime("%Y-%m-%d %H:%M:%S")
    num = float(v.text)
    return str(int(num)) if num.is_integer() else v.text


def _column(ref: str) -> str:
    return re.match(r"[A-Z]+", ref).group(0)


def workbook_rows(name: str, content: bytes) -> Iterator[tuple]:
    """(workbook, sheet position, sheet name, row number, column A text, column B text) per sheet row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        styles = _date_styles(z)
        rels = {r.get("Id"): r.get("Target")
                for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iterfind("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for pos, sheet in enumerate(book.iterfind("m:sheets/m:sheet", _NS)):
            target = rels[sheet.get(f"{{{_NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            root = ET.fromstring(z.read(path))
            for row in root.iterfind("m:sheetData/m:row", _NS):
                cells = {_column(c.get("r")): _cell_value(c, shared, styles) for c in row.iterfind("m:c", _NS)}
                yield name, pos, sheet.get("name"), int(row.get("r")), cells.get("A"), cells.get("B")


def _slot_id(workbook: str, sheet_pos: int, row_no: int) -> int:
    return xxhash.xxh64_intdigest(f"{workbook}\x00{sheet_pos}\x00{row_no}") & 0x7FFFFFFFFFFFFFFF


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"].tolist(), pdf["content"].tolist()):
            name = posixpath.basename(path)
            for wb, pos, sheet, row_no, a, b in workbook_rows(name, content):
                out.append((_slot_id(wb, pos, row_no), wb, sheet, row_no, a, b))
        if out:
            slot, wb, sheet, row_no, a, b = (list(v) for v in zip(*out))
            yield pd.DataFrame({"slot_id": pd.array(slot, dtype="Int64"), "workbook": wb, "sheet_name": sheet,
                                "row_no": pd.array(row_no, dtype="Int32"), "date_raw": a, "plan_code": b})


def read_plan_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Plan rows of every workbook under ``path``, in the shape of the ``plan_cells`` table."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_unpack, PLAN_CELLS_SCHEMA)
