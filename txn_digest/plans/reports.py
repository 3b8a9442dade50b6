"""Jobs over raw report export files, up to a run's outbox straight from files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import (CLIENT_MASTER_LAYOUT, COMPAT_MASTER_LAYOUT, LUMPSUM_LAYOUT, SIP_LAYOUT, ReportLayout, RunConfig,
                      Schedule)
from ..functions.text import parse_amount_text, parse_date_day, parse_date_text, ts_lit
from ..operators import digests as D
from ..session import fresh_dir, prepare
from ..sources import report_files as RF
from ..sources.landing import ExportTables
from ..sources.snapshots import LUMPSUM_SNAPSHOT_SCHEMA, SIP_SNAPSHOT_SCHEMA, write_snapshot
from ..sources.tables import as_timestamps, read_table, table_path
from . import runs as R


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "report_files")


def report_file_listing(spark: SparkSession, root: str, name_glob: str = "*.csv") -> DataFrame:
    """Report files whose name matches a glob, from metadata only."""
    return RF.report_file_listing(_files(spark, root), name_glob)


def report_file_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each report file's class from its path."""
    return RF.classify_reports(_files(spark, root))


def latest_report_files(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each account's n newest report files."""
    return RF.latest_files(_files(spark, root), n).select(
        "account", "path", "modified_at", "file_rank")


def report_file_choice(spark: SparkSession, root: str) -> DataFrame:
    """One file per account and class among the three newest, the newest winning."""
    return RF.report_file_choice(_files(spark, root), 3, newest=True)


def report_file_choice_compat(spark: SparkSession, root: str) -> DataFrame:
    """One file per account and class among the three newest, the oldest winning."""
    return RF.report_file_choice(_files(spark, root), 3, newest=False)


def report_grid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every report file decoded into numbered lines of text cells."""
    return RF.scan_report_grid(_files(spark, root)).drop("header")


def excel_report_decoding(spark: SparkSession, root: str) -> DataFrame:
    """Every report file decoded into numbered lines, spreadsheet workbooks
    (recognised by content) and CSV alike, with the format found."""
    files = _files(spark, root)
    fmt = F.when(F.substring("content", 1, 4) == F.unhex(F.lit("504B0304")), "xlsx").otherwise(
        "csv")
    return RF.scan_report_grid(files.withColumn("format", fmt), keep=("format",)).drop("header")


def _decoded(spark: SparkSession, root: str, layout: ReportLayout) -> DataFrame:
    """Canonical rows of one class's exports; files of other classes are not decoded."""
    own = _files(spark, root).where(RF.classify(F.col("path")) == layout.report)
    return RF.decode_report(RF.classified_grid(own), layout)


def decoded_client_master(spark: SparkSession, root: str) -> DataFrame:
    """Canonical client rows from every client-master export."""
    return _decoded(spark, root, CLIENT_MASTER_LAYOUT)


def decoded_sip_report(spark: SparkSession, root: str) -> DataFrame:
    """Canonical SIP rows from every SIP export, submission time parsed."""
    rows = _decoded(spark, root, SIP_LAYOUT)
    return rows.select("account", "path", "row_no", "ucc", "scheme", "installment_amt",
                       parse_date_text("submission_date").alias("submitted_at"), "start_date")


def decoded_lumpsum_report(spark: SparkSession, root: str) -> DataFrame:
    """Canonical lump-sum rows from every lump-sum export, amount and day parsed."""
    rows = _decoded(spark, root, LUMPSUM_LAYOUT)
    return rows.select("account", "path", "row_no", "ucc", "investor", "scheme",
                       parse_amount_text("investment_amt").alias("investment_amt"),
                       parse_date_day("txn_date").alias("txn_date"), "txn_type")


def report_header_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files that are empty or lack required headers, written to a quarantine list."""
    bad = RF.report_header_check(_files(spark, root))
    out = out or fresh_dir(spark, "quarantined_files")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


@dataclass
class ReportRun:
    """A run's outputs from report files, as lazy DataFrames.

    ``grid`` holds the chosen files' decoded lines, persisted because all
    three report decoders read it; call :meth:`release` when written.
    """

    messages: DataFrame
    sip_rows: DataFrame
    lumpsum_rows: DataFrame
    quarantined: DataFrame
    grid: DataFrame

    def release(self) -> None:
        self.grid.unpersist()


def run_reports(spark: SparkSession, files: DataFrame, accounts: DataFrame, config: RunConfig,
                load: Callable[[list[str]], DataFrame] | None = None) -> ReportRun:
    """Report files to a run's messages for every account.

    Files are listed and chosen from metadata (each account's three newest
    up to ``as_of``, the newest per class, in compatibility mode the oldest),
    and only the chosen ones are decoded, in parallel. Decoded rows stand in for the
    landed tables (``source_file`` = path, ``row_no`` = line); a lump-sum
    file without a ``Transaction Type`` column passes the type test. ``load`` reads
    the files with the given paths, for sources that a filter on ``path`` does not reach.
    """
    meta = files.select("path", "account", "modified_at").where(
        F.col("modified_at") <= ts_lit(config.as_of))
    chosen = RF.report_file_choice(meta, 3, newest=not config.compat).select("path")
    # At most three paths per account, so the list is bounded by the accounts
    # table; as a literal filter it reaches the scan and skips other files' bytes.
    paths = [r.path for r in chosen.collect()]
    picked = load(paths) if load and paths else files.where(F.col("path").isin(paths))
    grid = RF.classified_grid(picked).persist(StorageLevel.MEMORY_AND_DISK)
    clients = (RF.decode_report(grid, COMPAT_MASTER_LAYOUT if config.compat else CLIENT_MASTER_LAYOUT)
               .withColumnRenamed("path", "source_file"))
    sips = (RF.decode_report(grid, SIP_LAYOUT).withColumnRenamed("path", "source_file")
            .withColumn("sip_reg_no", F.lit(None).cast("long")))
    lumpsums = (RF.decode_report(grid, LUMPSUM_LAYOUT).withColumnRenamed("path", "source_file")
                .withColumn("order_no", F.lit(None).cast("long")))
    schedule = Schedule.single(config.as_of)
    sip_rows = D.sip_pairs(clients, sips, schedule, config.days).withColumnsRenamed(
        {"txn_file": "sip_file", "txn_row": "sip_row"})
    lumpsum_rows = D.lumpsum_pairs(clients, lumpsums, schedule, config).withColumns({
        "investment_amt": parse_amount_text("investment_amt"), "txn_date": F.col("txn_day")})
    messages = R.build_envelope(R.run_digests(clients, sips, lumpsums, schedule, config),
                                accounts)
    return ReportRun(messages, sip_rows, lumpsum_rows, RF.report_header_check(picked, grid), grid)


def files_to_outbox(spark: SparkSession, files: DataFrame, accounts: DataFrame, out: str,
                    config: RunConfig, load: Callable[[list[str]], DataFrame] | None = None
                    ) -> DataFrame:
    """Run :func:`run_reports` and write its outputs under ``out``: files
    missing required headers to ``quarantined_files``, the joined rows to
    ``sip_snapshot`` and ``lumpsum_snapshot``, the messages to ``outbox``.
    Each replaces what the same run wrote before; read the first three with
    ``read_snapshot``. Returns the run's outbox rows as written."""
    run = run_reports(spark, files, accounts, config, load)
    try:
        R.write_partitioned(run.quarantined.withColumn("run_date", F.lit(config.run_date)),
                            out + "/quarantined_files", ("run_date",), [config.run_date])
        write_snapshot(run.sip_rows, out + "/sip_snapshot", SIP_SNAPSHOT_SCHEMA,
                       [config.run_date])
        write_snapshot(run.lumpsum_rows, out + "/lumpsum_snapshot", LUMPSUM_SNAPSHOT_SCHEMA,
                       [config.run_date])
        R.write_outbox(run.messages, out + "/outbox", [config.run_date])
    finally:
        run.release()
    return R.read_outbox(spark, out + "/outbox", [config.run_date])


def report_files_to_outbox(spark: SparkSession, root: str,
                           as_of: datetime = C.EXAMPLE_FILES_AS_OF,
                           out: str | None = None, files_dir: str | None = None,
                           **settings) -> DataFrame:
    """End to end from each account's newest export files to the run's outbox.
    ``settings`` are those of :class:`RunConfig`.

    The files come from the landed ``report_files`` table under ``root``, or,
    with ``files_dir``, straight from a folder of exports laid out as
    ``account=<id>/<file>``.
    """
    prepare(spark)
    load = None
    if files_dir:
        files = RF.list_report_files(spark, files_dir)
        load = lambda paths: RF.list_report_files(spark, files_dir, paths=paths)
    else:
        files = as_timestamps(spark.read.parquet(table_path(root, "report_files")))
    accounts = read_table(spark, root, "accounts")
    return files_to_outbox(spark, files, accounts, out or fresh_dir(spark, "files_run"),
                           RunConfig(as_of=as_of, **settings), load)


def report_files_to_outbox_compat(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_FILES_AS_OF,
                                  out: str | None = None, files_dir: str | None = None, **settings) -> DataFrame:
    """:func:`report_files_to_outbox` with the choices of earlier mail runs: the older of two
    files of a class, one message per name sent to the last item's address, and the zero
    guard. ``template`` among the settings is the firm's wording."""
    return report_files_to_outbox(spark, root, as_of, out, files_dir, **{**settings, "compat": True})


def export_health(files: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Per account and report class, the export a run would use and its state.

    One row per account of ``accounts`` and class: the chosen path and time
    (NULL when the three newest files up to ``as_of`` hold none of that
    class), the number of data lines, the required headers it lacks, and a
    status: ``no_file``, ``empty``, ``missing_columns`` or ``ok``. The
    scaffold of classes is exploded per account, not cross-joined.
    """
    meta = files.select("path", "account", "modified_at").where(
        F.col("modified_at") <= ts_lit(as_of))
    chosen = RF.report_file_choice(meta, 3, newest=True)
    paths = [r.path for r in chosen.select("path").collect()]
    picked = files.where(F.col("path").isin(paths))
    heads = (RF.classified_grid(picked).where(F.col("row_no") == 0)
             .select("path", "n_rows", "header"))
    classes = F.array(*[F.lit(layout.report) for layout in (CLIENT_MASTER_LAYOUT, SIP_LAYOUT,
                                                             LUMPSUM_LAYOUT)])
    scaffold = accounts.select("account", F.explode(classes).alias("report"))
    data_lines = None
    for layout in (CLIENT_MASTER_LAYOUT, SIP_LAYOUT, LUMPSUM_LAYOUT):
        n = F.greatest(F.col("n_rows") - layout.header_line - 1 - layout.footer_lines, F.lit(0))
        data_lines = (F.when(F.col("report") == layout.report, n) if data_lines is None
                      else data_lines.when(F.col("report") == layout.report, n))
    out = (scaffold.join(chosen, ["account", "report"], "left")
           .join(heads, "path", "left"))
    lacking = F.when(F.col("path").isNotNull(),
                     RF.missing_headers(F.col("report"), F.col("header")))
    out = out.withColumn("missing", F.coalesce(lacking, F.array().cast("array<string>")))
    status = (F.when(F.col("path").isNull(), "no_file")
              .when(F.col("n_rows").isNull(), "empty")
              .when(F.size("missing") > 0, "missing_columns")
              .otherwise("ok"))
    return out.select(
        "account", "report", "path", "modified_at",
        F.when(F.size("missing") == 0, F.coalesce(data_lines, F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("n_data_lines"),
        "missing", status.alias("status"))


def account_export_health(spark: SparkSession, root: str,
                          as_of: datetime = C.EXAMPLE_FILES_AS_OF) -> DataFrame:
    """Which export each account's run would use per class, and whether it is usable."""
    prepare(spark)
    files = as_timestamps(spark.read.parquet(table_path(root, "report_files")))
    return export_health(files, read_table(spark, root, "accounts"), as_of)


def export_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every export under ``root``, CSV or workbook, that the report tables at ``out``
    do not hold yet, and return the rows of all reports. See :class:`ExportTables`."""
    prepare(spark)
    tables = ExportTables(spark, out or fresh_dir(spark, "exports"))
    for name in ("report_files", "report_workbooks"):
        tables.add(read_table(spark, root, name))
    return tables.read()
