"""Decoders from one export file's bytes to its positional lines of text cells.

These run inside ``mapInPandas`` tasks, one file at a time. A line is a list
of cells; an empty cell is ``None``. Whole numbers are written without a
decimal part and spreadsheet dates as ISO text, so the cells read the same
whichever format the portal exported.

The module is shipped to executors by value with the task that uses it, so
workers need only pandas and the standard library, not this package.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Lines = list[list[str | None]]

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in spreadsheet number formats that display dates (ECMA-376 Part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_BINARY_WORKBOOK = b"\xd0\xcf\x11\xe0"  # how legacy .xls files begin
# What reading a workbook or CSV file that is cut short or damaged can raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, csv.Error, LookupError, ValueError,
           AttributeError, TypeError, EOFError, NotImplementedError, RuntimeError)


def _cell(text: str) -> str | None:
    return text if text != "" else None


def decode_csv(content: bytes, most: int | None = None) -> Lines:
    """UTF-8 CSV: comma separated, double-quote quoting, CRLF or LF line ends.
    With ``most``, only so many lines from the top."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))  # cells of any length
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    records = csv.reader(io.StringIO(text, newline=""))
    return [[_cell(c) for c in record] for record in islice(records, most)]


def is_xlsx(content: bytes) -> bool:
    return content[:4] == b"PK\x03\x04"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str, is_date: bool) -> str:
    value = float(raw)
    if is_date:
        moment = _EPOCH + timedelta(days=value)
        if moment.time() == datetime.min.time():
            return moment.date().isoformat()
        return moment.replace(microsecond=0).isoformat(sep=" ")
    if value.is_integer() and "e" not in raw.lower():
        return str(int(value))
    return raw


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _BUILTIN_DATE_FORMATS or custom.get(fid, False):
            styles.add(i)
    return styles


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook names no first sheet")


def decode_xlsx(content: bytes) -> Lines:
    """The first sheet of an Office Open XML workbook, one line per sheet row.

    Rows missing from the sheet become empty lines, so line numbers equal
    0-based sheet row numbers.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iterfind("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    dates = _date_styles(book)
    sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    lines: Lines = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        row_no = int(row.get("r")) - 1 if row.get("r") else len(lines)
        while len(lines) < row_no:
            lines.append([])
        cells: list[str | None] = []
        for c in row.iterfind("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _column_index(ref.group(1)) if ref else len(cells)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = ""
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e", "d"):
                text = v.text
            else:
                text = _number_text(v.text, int(c.get("s", "0")) in dates)
            while len(cells) < col:
                cells.append(None)
            cells.append(_cell(text))
        lines.append(cells)
    return lines


def decode_any(content: bytes, most: int | None = None) -> Lines:
    """Spreadsheet workbooks by their zip signature, CSV otherwise.

    Legacy ``.xls`` workbooks cannot be read and give no lines, so the header check
    lists them. ``most`` is as in :func:`decode_csv`; workbooks are read whole.
    """
    if not content or content.startswith(_BINARY_WORKBOOK):
        return []
    return decode_xlsx(content) if is_xlsx(content) else decode_csv(content, most)


def decode_undamaged(content: bytes, most: int | None = None) -> Lines:
    """As :func:`decode_any`, but a damaged file gives no lines instead of an error."""
    try:
        return decode_any(content, most)
    except _DAMAGE:
        return []


def decode_files(with_header: bool, decoder=decode_any, keep=()):
    """A ``mapInPandas`` function from file rows ``(path, account, content,
    header_line)`` to their lines; each file is decoded whole, in one task,
    by ``decoder`` (bytes to lines).

    With ``with_header`` every line also carries the cells of the file's
    ``header_line``-th line (NULL when the file is shorter); columns named in
    ``keep`` are copied from the file onto each of its lines.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rec in batch.itertuples(index=False):
                lines = decoder(bytes(rec.content) if rec.content is not None else b"")
                if not lines:
                    continue
                header = None
                if with_header and not pd.isna(rec.header_line):
                    k = int(rec.header_line)
                    header = lines[k] if 0 <= k < len(lines) else None
                n = len(lines)
                out = pd.DataFrame({"path": rec.path, "account": rec.account,
                                    "row_no": range(n), "n_rows": n, "cells": lines,
                                    "header": [header] * n})
                for name in keep:
                    out[name] = getattr(rec, name)
                yield out
    return run
