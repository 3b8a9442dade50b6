"""Jobs without a reference statement, checked against plain Python over the
same tables."""

from __future__ import annotations

import csv
import io
import unicodedata
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from compare import norm
from conftest import data_dir
from txn_digest.config import LAYOUTS, RunConfig
from txn_digest.plans import confirmations, reports
from txn_digest.sources.tables import table_path


def _files(root):
    return pq.read_table(table_path(root, "report_files")).to_pylist()


def _lines(content: bytes):
    text = content.decode("utf-8", errors="replace")
    return [[c if c != "" else None for c in rec]
            for rec in csv.reader(io.StringIO(text, newline=""))]


def _report(path: str) -> str:
    p = path.replace("\\", "/")
    return "client_master" if "ActiveTrading" in p else "lumpsum" if "Lumpsum_Report" in p else "sip"


def _decoded(root, report):
    layout = LAYOUTS[report]
    out = []
    for f in _files(root):
        if _report(f["path"]) != report:
            continue
        lines = _lines(f["content"])
        n = len(lines)
        header = lines[layout.header_line] if layout.header_line < n else []
        if not all(h in header for h in layout.required):
            continue
        for row_no in range(layout.header_line + 1, n - layout.footer_lines):
            cells = lines[row_no]
            row = {"account": f["account"], "path": f["path"], "row_no": row_no}
            for h, name in layout.columns:
                i = header.index(h) if h in header else None
                v = cells[i] if i is not None and i < len(cells) else None
                row[name] = v if v is not None and v.strip() != "" else None
            row["type_listed"] = "Transaction Type" in header
            out.append(row)
    return out


def test_grid_rows_equal_python_csv(spark):
    root = data_dir("sf0.01")
    want = Counter()
    for f in _files(root):
        lines = _lines(f["content"])
        for i, cells in enumerate(lines):
            want[(f["path"], f["account"], i, len(lines), tuple(cells))] += 1
    got = Counter((r.path, r.account, r.row_no, r.n_rows, tuple(r.cells))
                  for r in reports.report_grid_rows(spark, root).collect())
    assert got == want


def test_decoded_master_rows_equal_python(spark):
    root = data_dir("sf0.01")
    want = Counter((r["account"], r["path"], r["row_no"], r["ucc"], r["investor"], r["email"])
                   for r in _decoded(root, "client_master"))
    got = Counter(tuple(r) for r in reports.decoded_client_master(spark, root).collect())
    assert got == want


def test_decoded_sip_and_lumpsum_keys_equal_python(spark):
    root = data_dir("sf0.01")
    for report, job in (("sip", reports.decoded_sip_report),
                        ("lumpsum", reports.decoded_lumpsum_report)):
        want = Counter((r["path"], r["row_no"], r["ucc"], r["scheme"])
                       for r in _decoded(root, report))
        got = Counter((r.path, r.row_no, r.ucc, r.scheme) for r in job(spark, root).collect())
        assert got == want, report


def test_header_check_equals_python(spark):
    root = data_dir("sf0.01")
    want = {}
    for f in _files(root):
        layout = LAYOUTS[_report(f["path"])]
        lines = _lines(f["content"])
        header = lines[layout.header_line] if layout.header_line < len(lines) else []
        missing = [h for h in layout.required if h not in header]
        if missing:
            want[f["path"]] = missing
    got = {r.path: list(r.missing) for r in reports.report_header_check(spark, root).collect()}
    assert got == want


def test_files_to_outbox_equals_the_run_on_decoded_rows(spark, scratch):
    """The outbox from files equals the weekly run over the decoded rows of the chosen files."""
    root = data_dir("sf0.01")
    as_of = datetime(2024, 6, 20, 9, 0)
    got = reports.report_files_to_outbox(spark, root, as_of, out=scratch)
    chosen = {r.path for r in reports.report_file_choice(spark, root).collect()}
    files = [f for f in _files(root) if f["path"] in chosen and f["modified_at"] <= as_of]
    assert len(files) == len(chosen)
    from txn_digest.plans import runs as R
    from txn_digest.sources.tables import read_table

    def chosen_rows(report):
        return [r for r in _decoded(root, report) if r["path"] in chosen]
    master_rows = chosen_rows("client_master")
    clients = spark.createDataFrame(
        [(r["account"], r["ucc"], r["investor"], r["email"], r["row_no"], r["path"])
         for r in master_rows],
        "account string, ucc string, investor string, email string, row_no bigint, "
        "source_file string")
    sip_rows = chosen_rows("sip")
    sips = spark.createDataFrame(
        [(None, r["account"], r["ucc"], r["scheme"], r["installment_amt"], r["submission_date"],
          r["start_date"], r["row_no"], r["path"]) for r in sip_rows],
        "sip_reg_no bigint, account string, ucc string, scheme string, installment_amt string, "
        "submission_date string, start_date string, row_no bigint, source_file string")
    lump_rows = chosen_rows("lumpsum")
    lumps = spark.createDataFrame(
        [(None, r["account"], r["ucc"], r["investor"], r["scheme"], r["investment_amt"],
          r["txn_date"], r["txn_type"], r["type_listed"], r["row_no"], r["path"])
         for r in lump_rows],
        "order_no bigint, account string, ucc string, investor string, scheme string, "
        "investment_amt string, txn_date string, txn_type string, type_listed boolean, "
        "row_no bigint, source_file string")
    want = R.build_envelope(R.run_digests(clients, sips, lumps, R.Schedule.single(as_of),
                                          RunConfig(as_of=as_of)),
                            read_table(spark, root, "accounts"))
    assert sorted(tuple(norm(v) for v in r) for r in got.collect()) == sorted(
        tuple(norm(v) for v in r) for r in want.collect())
    assert got.count() > 0


def test_rendered_bodies_carry_every_item_and_the_firm(spark):
    root = data_dir("sf0.001")
    bodies = confirmations.rendered_message_bodies(spark, root).collect()
    digests = {(d.account, d.kind, d.investor, d.to_address): d for d in
               confirmations.weekly_outbox_run(spark, root).collect()}
    firms = {r["account"]: r["firm_name"] for r in
             pq.read_table(table_path(root, "accounts")).to_pylist()}
    assert len(bodies) == len(digests)
    for b in bodies:
        assert b.body.count("<div><p>") == b.n_items
        assert firms[b.account].replace("&", "&amp;") in b.body
