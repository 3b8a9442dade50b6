"""Loading export files, CSV or workbook, into one table per report class.

Portals deliver the same files again and again, and a few are empty, damaged or lack a
column. Each file is decoded once: the log of files names every path seen so far with what
became of it, and later loads skip these. A load is written under a name of its own and
counts from the moment the log holds it, so one that is cut short leaves nothing that a
reader sees and is made good by the next.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LAYOUTS, ReportLayout
from . import report_files as RF
from .decoders import decode_undamaged

ROWS = ("report string, account string, source_file string, row_no bigint, exported_at timestamp, ucc string, "
        "investor string, email string, tax_status string, txn_no string, scheme string, amount string, dated string, "
        "start_date string, frequency string, sip_status string, txn_type string")
FILES = ("load string, path string, account string, report string, outcome string, missing array<string>, "
         "n_rows bigint")
# Columns found under a header of their class's layout, and those found under the same
# headers in every class.
BY_LAYOUT = ("ucc", "investor", "email", "scheme")
BY_HEADER = {
    "tax_status": ("Tax Status",),
    "txn_no": ("SIP Reg No", "Order No"),
    "amount": ("Installment Amt", "Investment Amt"),
    "dated": ("SIP Submission Date", "Transaction Date"),
    "start_date": ("SIP Start Date",),
    "frequency": ("Frequency",),
    "sip_status": ("SIP Status",),
    "txn_type": ("Transaction Type",),
}


def landed_rows(files: DataFrame, layout: ReportLayout) -> DataFrame:
    """The data lines of one class's files as text under common column names. Files of
    other classes are not decoded; damaged ones and those lacking a required header give
    no rows."""
    own = files.where(RF.classify(F.col("path")) == layout.report)
    grid = RF.scan_report_grid(own, decode_undamaged, F.lit(layout.header_line), keep=("modified_at",))
    lines = RF.trim_footer(RF.skip_preamble(grid, layout.header_line), layout.footer_lines)
    headers = {name: (header,) for header, name in layout.columns if name in BY_LAYOUT} | BY_HEADER
    cells = {name: F.coalesce(*[RF.cell_by_header(h) for h in headers[name]]) if name in headers
             else F.lit(None).cast("string") for name in (*BY_LAYOUT, *BY_HEADER)}
    rows = lines.where(RF.has_headers(layout.required)).select(
        F.lit(layout.report).alias("report"), "account", F.col("path").alias("source_file"), "row_no",
        F.col("modified_at").alias("exported_at"), *[cell.alias(name) for name, cell in cells.items()])
    return rows.select(*[column.split()[0] for column in ROWS.split(", ")])


class ExportTables:
    """The tables ``client_master``, ``lumpsum`` and ``sip`` under ``path``, and the log of
    the files that they come from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.log = os.path.join(path, "files")

    def files(self) -> DataFrame:
        """Every file seen so far and its outcome: ``loaded``, or why it is in quarantine
        (``empty``, ``unreadable`` or ``missing_columns``, with the headers it lacks)."""
        try:
            return self.spark.read.schema(FILES).parquet(self.log)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], FILES)

    def add(self, files: DataFrame) -> bool:
        """Load the files whose paths are new. Says whether there were any."""
        new = files.join(self.files().select("path"), "path", "left_anti")
        if new.select("path").isEmpty():
            return False
        new, load = new.dropDuplicates(["path"]), uuid.uuid4().hex
        for layout in LAYOUTS.values():
            (landed_rows(new, layout).withColumn("load", F.lit(load)).hint("rebalance")
             .write.mode("append").partitionBy("load").parquet(os.path.join(self.path, layout.report)))
        (self._outcomes(new, load).select(*[column.split()[0] for column in FILES.split(", ")])
         .hint("rebalance").write.mode("append").parquet(self.log))
        return True

    def _outcomes(self, new: DataFrame, load: str) -> DataFrame:
        """What became of a load's files. Only those that gave no rows are opened again, down
        to their header line, to tell why."""
        counts = (self._read([load]).groupBy(F.col("source_file").alias("path"))
                  .agg(F.count(F.lit(1)).alias("n_rows")))
        top = 1 + max(layout.header_line for layout in LAYOUTS.values())
        heads = (RF.classified_grid(new.join(counts, "path", "left_anti"), partial(decode_undamaged, most=top))
                 .where("row_no = 0").select("path", "header", F.lit(True).alias("has_lines")))
        seen = (new.select("path", "account", "length", RF.classify(F.col("path")).alias("report"))
                .join(counts, "path", "left").join(heads, "path", "left"))
        missing = F.when(F.col("n_rows").isNull(), RF.missing_headers(F.col("report"), F.col("header")))
        outcome = (F.when(F.col("n_rows").isNotNull(), "loaded")
                   .when(F.coalesce("length", F.lit(0)) == 0, "empty")
                   .when(F.col("has_lines").isNull(), "unreadable")
                   .when(F.size("missing") > 0, "missing_columns").otherwise("loaded"))
        return (seen.withColumn("missing", F.coalesce(missing, F.array().cast("array<string>")))
                .withColumns({"load": F.lit(load), "outcome": outcome, "n_rows": F.coalesce("n_rows", F.lit(0))}))

    def _read(self, loads: list[str], reports=tuple(LAYOUTS)) -> DataFrame:
        paths = [os.path.join(self.path, report) for report in reports]
        tables = [self.spark.read.schema(ROWS + ", load string").parquet(path) for path in paths]
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.unionAll(table)
        return rows.where(F.col("load").isin(loads)).drop("load")

    def read(self, *reports: str) -> DataFrame:
        """The rows of the named report classes, or of all."""
        loads = [row.load for row in self.files().select("load").distinct().collect()]
        return self._read(loads, reports or tuple(LAYOUTS)) if loads else self.spark.createDataFrame([], ROWS)
