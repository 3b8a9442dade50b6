"""Loading export files once into the report tables. File contents are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from txn_digest.config import LAYOUTS
from txn_digest.plans import reports
from txn_digest.sources import landing
from txn_digest.sources.decoders import decode_any
from txn_digest.sources.landing import ExportTables
from txn_digest.sources.tables import read_table

FILES = "path string, account string, modified_at timestamp, length bigint, content binary"
SIP = ("title\nUCC,Scheme,Installment Amt,SIP Submission Date,SIP Start Date,SIP Reg No\n"
       "A1,Alpha,500,01-03-2024,01-04-2024,7\n ,Beta,,02-03-2024,,8\ntotal\n")


def listed(df):
    return sorted(df.select(*[F.col(c).cast("string") for c in df.columns]).fillna("-").collect())


def as_file(path, text):
    content = text if isinstance(text, bytes) else text.encode()
    return path, "DST-1", datetime(2024, 3, 5, 9), len(content), bytearray(content)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_equal_a_plain_reading_of_the_files(spark, folder):
    expected = []
    fixed = {"tax_status": "Tax Status", "start_date": "SIP Start Date", "frequency": "Frequency",
             "sip_status": "SIP Status", "txn_type": "Transaction Type"}
    own = {"client_master": {"ucc": "Client Code (UCC)", "investor": "Investor", "email": "E-Mail ID"},
           "lumpsum": {"ucc": "Client Code ( UCC )", "investor": "Investor", "scheme": "Scheme",
                       "amount": "Investment Amt", "dated": "Transaction Date", "txn_no": "Order No"},
           "sip": {"ucc": "UCC", "scheme": "Scheme", "amount": "Installment Amt", "dated": "SIP Submission Date",
                   "txn_no": "SIP Reg No"}}
    root = data_dir(folder)
    tables = [read_table(spark, root, name) for name in ("report_files", "report_workbooks")]
    files = {r.path: r for table in tables for r in table.collect()}
    for path, file in files.items():
        report = ("client_master" if "ActiveTrading" in path else "lumpsum" if "Lumpsum_Report" in path else "sip")
        content, layout = bytes(file.content or b""), LAYOUTS[report]
        text = io.StringIO("" if path.endswith(".xlsx") else content.decode(), newline="")
        lines = decode_any(content) if path.endswith(".xlsx") else list(csv.reader(text))
        if len(lines) <= layout.header_line or not set(layout.required) <= set(lines[layout.header_line]):
            continue
        for row_no in range(layout.header_line + 1, len(lines) - layout.footer_lines):
            cells = dict(zip(lines[layout.header_line], lines[row_no]))
            texts = {name: cells.get(header) for name, header in (fixed | own[report]).items()}
            row = {"report": report, "account": file.account, "source_file": path, "row_no": str(row_no),
                   "exported_at": f"{file.modified_at:%Y-%m-%d %H:%M:%S.%f}"} | {k: v for k, v in texts.items() if v and v.strip(" ")}
            expected.append(tuple(row.get(c.split()[0], "-") for c in landing.ROWS.split(", ")))
    got = reports.export_landing(spark, root).withColumn(
        "exported_at", F.date_format("exported_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert [tuple(r) for r in listed(got)] == sorted(expected) and expected


def test_any_split_and_order_of_the_files_gives_the_same_rows(spark, scratch):
    root = data_dir("sf0.001")
    whole = listed(reports.export_landing(spark, root, os.path.join(scratch, "whole")))
    tables = ExportTables(spark, os.path.join(scratch, "parts"))
    for part in (1, 0):
        for name in ("report_workbooks", "report_files"):
            files = read_table(spark, root, name).where(F.pmod(F.xxhash64("path"), F.lit(2)) == part)
            assert tables.add(files) and not tables.add(files)
    assert listed(tables.read()) == whole
    assert listed(reports.export_landing(spark, root, os.path.join(scratch, "parts"))) == whole


def test_unusable_files_are_logged_and_a_stopped_load_is_made_good(spark, scratch, monkeypatch):
    files = spark.createDataFrame([
        as_file("/x/SIP_Status_1.csv", SIP), as_file("/x/SIP_Status_1.csv", SIP), as_file("/x/SIP_Status_2.csv", ""),
        as_file("/x/SIP_Status_3.xlsx", b"PK\x03\x04 cut short"), as_file("/x/SIP_Status_4.csv", SIP.replace("Scheme", "Fund")),
        as_file("/x/SIP_Status_5.csv", "\n".join(SIP.split("\n")[:2]) + "\n")], FILES)
    tables = ExportTables(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_outcomes", lambda *_: 1 / 0)  # rows are written, the log is not
        with pytest.raises(ZeroDivisionError):
            tables.add(files)
    assert tables.read().count() == 0
    assert tables.add(files) and not tables.add(files)
    rows = tables.read("sip").orderBy("row_no").collect()
    assert [(r.row_no, r.ucc, r.amount, r.txn_no) for r in rows] == [(2, "A1", "500", "7"), (3, None, None, "8")]
    log = sorted(tables.files().collect(), key=lambda r: r.path)
    assert [(r.outcome, r.n_rows) for r in log] == [
        ("loaded", 2), ("empty", 0), ("unreadable", 0), ("missing_columns", 0), ("loaded", 0)]
    assert log[3].missing == ["Scheme"]
