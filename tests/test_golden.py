"""Three small report exports through the whole file-to-outbox run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from rows import accounts
from txn_digest.config import RunConfig, Schedule
from txn_digest.operators import digests as D
from txn_digest.plans.reports import files_to_outbox
from txn_digest.sources import report_files as RF

AS_OF = datetime(2024, 3, 15, 10, 0, 0)

# Made-up exports in the portal's three layouts.
MASTER = """Client report
Client Code (UCC),Investor,E-Mail ID
U1,Ann Example,ann@example.com
U9,Dropped Row,drop@example.com
U2,Bo Example,bo@example.com
U3,Bo Example,bo2@example.com
U4,Cy Example,cy@example.com
footer 1
footer 2
"""
SIP = """SIP report
UCC,Scheme,Installment Amt,SIP Submission Date,SIP Start Date
U1,Alpha,"1,000",09-03-2024,01-04-2024
U3,Beta,"2,000",10-03-2024,05-04-2024
U2,Gamma,"3,000",15-03-2024,10-04-2024
U4,Alpha,500,08-03-2024,01-04-2024
U9,Alpha,700,12-03-2024,01-04-2024
U1,Beta,900,16-03-2024,01-04-2024
footer 1
"""
LUMPSUM = """Transaction report
From 08-03-2024
Client Code ( UCC ),Investor,Scheme,Investment Amt,Transaction Date
U1,ANN E,Alpha,"10,000.00",08-03-2024
U1,ANN E,Beta,"1,23,456.50",11-03-2024
U4,CY E,Gamma,"9,999.99",12-03-2024
U7,NOBODY,Alpha,"50,000.00",12-03-2024
footer 1
footer 2
footer 3
footer 4
footer 5
"""
FILES = "path string, account string, modified_at timestamp, length bigint, content binary"


def _files(spark):
    rows = []
    for i, (name, text) in enumerate([("ActiveTrading.csv", MASTER), ("Status.csv", SIP),
                                      ("Lumpsum_Report.csv", LUMPSUM)]):
        data = text.replace("\n", "\r\n").encode()
        rows.append((f"file:/landing/A1/{name}", "A1", datetime(2024, 3, 15, 9, i), len(data),
                     bytearray(data)))
    return spark.createDataFrame(rows, FILES)


def _summary(df):
    return sorted((r.kind, r.investor, r.to_address, r.n_items) for r in df.collect())


def test_files_to_outbox_matches_hand_worked_messages(spark, scratch):
    out = files_to_outbox(spark, _files(spark), accounts(spark, ["A1"]), scratch,
                          RunConfig(as_of=AS_OF))
    assert _summary(out) == [
        ("lumpsum", "Ann Example", "ann@example.com", 2),
        ("sip_single", "Ann Example", "ann@example.com", 1),
        ("sip_single", "Bo Example", "bo2@example.com", 1),
        ("sip_single", "Bo Example", "bo@example.com", 1),
        ("sip_single", "Dropped Row", "drop@example.com", 1),
    ]
    lump = [r for r in out.collect() if r.kind == "lumpsum"][0]
    assert "1. Alpha" in lump.body and "₹10,000.00" in lump.body
    assert "2. Beta" in lump.body and "₹123,456.50" in lump.body
    assert lump.from_address == "desk@a1.example"
    quarantined = spark.read.schema(
        "path string, account string, report string, missing array<string>, run_date date"
    ).parquet(scratch + "/quarantined_files")
    assert quarantined.count() == 0
    assert spark.read.parquet(scratch + "/sip_snapshot").count() == 4


def test_rerun_leaves_the_same_rows_and_ids(spark, scratch):
    first = files_to_outbox(spark, _files(spark), accounts(spark, ["A1"]), scratch,
                            RunConfig(as_of=AS_OF)).collect()
    second = files_to_outbox(spark, _files(spark), accounts(spark, ["A1"]), scratch,
                             RunConfig(as_of=AS_OF)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert spark.read.parquet(scratch + "/outbox").count() == len(first)


def test_compat_grouping_sends_namesakes_one_message(spark):
    grid = RF.classified_grid(_files(spark))
    clients = RF.decode_report(grid, RF.LAYOUTS["client_master"]).withColumnRenamed(
        "path", "source_file")
    sips = (RF.decode_report(grid, RF.LAYOUTS["sip"]).withColumnRenamed("path", "source_file")
            .withColumn("sip_reg_no", F.lit(None).cast("long")))
    compat = D.sip_digests(clients, sips, Schedule.single(AS_OF), RunConfig(as_of=AS_OF),
                           compat=True)
    bo = [r for r in compat.collect() if r.investor == "Bo Example"]
    assert len(bo) == 1 and bo[0].kind == "sip_multi" and bo[0].to_address == "bo2@example.com"
    assert [i.scheme for i in bo[0].items] == ["Gamma", "Beta"]


def test_export_health_names_missing_and_broken_exports(spark):
    from txn_digest.plans.reports import export_health
    broken = spark.createDataFrame(
        [("file:/landing/A2/ActiveTrading.csv", "A2", datetime(2024, 3, 15, 9, 0), 3,
          bytearray(b"t\nClient Code (UCC),Investor\nU1,Ann\n")),
         ("file:/landing/A2/Lumpsum_Report.csv", "A2", datetime(2024, 3, 15, 9, 1), 0,
          bytearray(b""))], FILES)
    files = _files(spark).unionByName(broken)
    got = {(r.account, r.report): (r.status, r.n_data_lines, list(r.missing))
           for r in export_health(files, accounts(spark, ["A1", "A2", "A3"]), AS_OF).collect()}
    assert got[("A1", "client_master")] == ("ok", 5, [])
    assert got[("A1", "sip")] == ("ok", 6, [])
    assert got[("A1", "lumpsum")] == ("ok", 4, [])
    assert got[("A2", "client_master")] == ("missing_columns", 0, ["E-Mail ID"])
    assert got[("A2", "lumpsum")][0] == "empty"
    assert got[("A2", "sip")][0] == "no_file"
    assert got[("A3", "sip")][0] == "no_file"


def test_exports_read_from_a_folder_give_the_same_outbox(spark, scratch):
    import os

    from txn_digest.plans.reports import report_files_to_outbox
    landing = os.path.join(scratch, "landing", "account=A1")
    os.makedirs(landing)
    for i, (name, text) in enumerate([("ActiveTrading.csv", MASTER), ("Status.csv", SIP),
                                      ("Lumpsum_Report.csv", LUMPSUM)]):
        path = os.path.join(landing, name)
        with open(path, "wb") as f:
            f.write(text.replace("\n", "\r\n").encode())
        stamp = datetime(2024, 3, 15, 9, i).timestamp()
        os.utime(path, (stamp, stamp))
    root = os.path.join(scratch, "tables")
    accounts(spark, ["A1"]).write.parquet(os.path.join(root, "accounts.parquet"))
    out = report_files_to_outbox(spark, root, AS_OF, out=os.path.join(scratch, "run"),
                                 files_dir=os.path.join(scratch, "landing"))
    assert _summary(out) == [
        ("lumpsum", "Ann Example", "ann@example.com", 2),
        ("sip_single", "Ann Example", "ann@example.com", 1),
        ("sip_single", "Bo Example", "bo2@example.com", 1),
        ("sip_single", "Bo Example", "bo@example.com", 1),
        ("sip_single", "Dropped Row", "drop@example.com", 1),
    ]


def test_folder_runs_open_only_the_chosen_files(spark, scratch):
    import os

    from txn_digest.plans.reports import report_files_to_outbox
    landing = os.path.join(scratch, "landing", "account=A1")
    os.makedirs(landing)
    exports = [("ActiveTrading [1].csv", MASTER), ("Status.csv", SIP), ("Lumpsum_Report.csv", LUMPSUM),
               ("Status_later.csv", SIP)]
    for i, (name, text) in enumerate(exports):
        path = os.path.join(landing, name)
        with open(path, "wb") as f:
            f.write(text.encode())
        stamp = datetime(2024, 3, 15 if i < 3 else 30, 9, i).timestamp()
        os.utime(path, (stamp, stamp))
    with open(os.path.join(landing, "Status_later.csv"), "ab") as f:
        f.write(b" " * 100_000)
    os.utime(os.path.join(landing, "Status_later.csv"), (stamp, stamp))
    root = os.path.join(scratch, "tables")
    accounts(spark, ["A1"]).write.parquet(os.path.join(root, "accounts.parquet"))
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "50000")  # opening the later file would fail
    try:
        out = report_files_to_outbox(spark, root, AS_OF, out=os.path.join(scratch, "run"),
                                     files_dir=os.path.join(scratch, "landing"))
        assert out.count() == 5
    finally:
        spark.conf.unset(limit)


def test_a_rerun_withdraws_files_from_the_quarantine_list(spark, scratch):
    from txn_digest.sources.snapshots import read_snapshot
    files = _files(spark)
    emptied = files.withColumn("content", F.when(~F.col("path").contains("Lumpsum"), F.col("content")))
    listed = []
    for version in (emptied, files):
        files_to_outbox(spark, version, accounts(spark, ["A1"]), scratch, RunConfig(as_of=AS_OF))
        listed.append(read_snapshot(spark, scratch + "/quarantined_files").count())
    assert listed[0] > 0 and listed[1] == 0
