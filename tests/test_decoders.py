"""Export decoders: CSV quoting and line ends, and a spreadsheet round trip."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from txn_digest.sources import report_files as RF
from txn_digest.sources.decoders import decode_any, decode_csv, decode_xlsx


def test_csv_quotes_line_ends_and_empty_cells():
    data = b'a,"b,c","say ""hi"""\r\n,x,\nlast'
    assert decode_csv(data) == [["a", "b,c", 'say "hi"'], [None, "x", None], ["last"]]
    assert decode_csv(b"one\r\ntwo\r\n") == [["one"], ["two"]]
    assert decode_any(b"") == []


def _xlsx(rows) -> bytes:
    """A minimal workbook with inline strings, numbers and a date-styled cell."""
    def col(i):
        return chr(65 + i)
    sheet_rows = []
    for r, row in rows:
        cells = []
        for c, value in enumerate(row):
            ref = f"{col(c)}{r + 1}"
            if value is None:
                continue
            if isinstance(value, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif isinstance(value, datetime):
                serial = (value - datetime(1899, 12, 30)).days
                cells.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_rows_numbers_and_dates():
    data = _xlsx([(0, ["Client report"]), (1, ["UCC", "Amt", "Day"]),
                  (2, ["0012", 1000.0, datetime(2024, 3, 9)]), (4, [None, 12.5])])
    assert decode_xlsx(data) == [["Client report"], ["UCC", "Amt", "Day"],
                                 ["0012", "1000", "2024-03-09"], [], [None, "12.5"]]


def test_grid_numbers_every_line_of_every_file(spark):
    files = spark.createDataFrame(
        [("p1.csv", "A", bytearray(b"t\nh1,h2\n1,2\n")), ("p2.xlsx", "A",
         bytearray(_xlsx([(0, ["x"]), (1, ["y", "z"])]))), ("p3.csv", "B", bytearray(b""))],
        "path string, account string, content binary")
    rows = sorted((r.path, r.row_no, r.n_rows, tuple(r.cells))
                  for r in RF.scan_report_grid(files).collect())
    assert rows == [("p1.csv", 0, 3, ("t",)), ("p1.csv", 1, 3, ("h1", "h2")),
                    ("p1.csv", 2, 3, ("1", "2")), ("p2.xlsx", 0, 2, ("x",)),
                    ("p2.xlsx", 1, 2, ("y", "z"))]


def test_header_check_names_missing_columns(spark):
    files = spark.createDataFrame(
        [("x/ActiveTrading_1.csv", "A", bytearray(b"t\nClient Code (UCC),Investor\nU1,Ann\nf\nf\n")),
         ("x/Lumpsum_Report_1.csv", "A", bytearray(b"")),
         ("x/SIP_Status_1.csv", "A", bytearray(b"only a title\n"))],
        "path string, account string, content binary")
    got = {r.path: list(r.missing) for r in RF.report_header_check(files).collect()}
    assert got["x/ActiveTrading_1.csv"] == ["E-Mail ID"]
    assert got["x/Lumpsum_Report_1.csv"] == ["Client Code ( UCC )", "Investor", "Scheme",
                                            "Investment Amt", "Transaction Date"]
    assert got["x/SIP_Status_1.csv"] == ["UCC", "Scheme", "Installment Amt",
                                        "SIP Submission Date", "SIP Start Date"]


def test_csv_cells_of_any_length():
    assert decode_csv(b"a," + b"x" * 200_000) == [["a", "x" * 200_000]]


def test_legacy_workbooks_are_listed_not_decoded(spark):
    legacy = bytes.fromhex("d0cf11e0a1b11ae1") + b"made up, not a real workbook\n"
    files = spark.createDataFrame([("x/SIP_Status_1.xls", "A", bytearray(legacy))],
                                  "path string, account string, content binary")
    assert RF.scan_report_grid(files).count() == 0
    assert [r.path for r in RF.report_header_check(files).collect()] == ["x/SIP_Status_1.xls"]


def test_lines_dropped_by_position(spark):
    files = spark.createDataFrame([("a.csv", "A", bytearray(b"0\n1\n2\n3\n")), ("b.csv", "A", bytearray(b"0\n"))],
                                  "path string, account string, content binary")
    left = RF.drop_rows_at(RF.scan_report_grid(files), [0, 2])
    assert sorted((r.path, r.cells[0]) for r in left.collect()) == [("a.csv", "1"), ("a.csv", "3")]
