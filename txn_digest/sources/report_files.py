"""Report export files: listing, choice, decoding into lines, and canonical rows.

Files are rows of ``(path, account, modified_at, length, content)``, either
the landed ``report_files`` table or a folder read with Spark's
``binaryFile`` source. Listing, ranking and classifying touch metadata only
(Parquet prunes ``content``). Decoding runs once per file inside a
``mapInPandas`` task (Arrow batches are capped by
``spark.sql.execution.arrow.maxBytesPerBatch``), which also hands every line
the header cells of its report class, so canonical columns are then picked
by header text in the JVM without joining lines back to their headers.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_REPORT, LAYOUTS, REPORT_MARKERS, ReportLayout
from ..functions.text import file_name, glob_to_regex, normalize_path
from ..operators.ranking import top_k_within
from .decoders import decode_any, decode_files

GRID_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
])


def list_report_files(spark: SparkSession, root: str, glob: str = "*", paths=None) -> DataFrame:
    """Files under ``root`` whose name matches ``glob``, as report-file rows.

    ``account=<id>`` sub-folders become the ``account`` column. Contents are
    read only if a later step selects them, and then those of every listed file,
    since a filter on ``path`` does not reach this source. To open some files only,
    name them in ``paths``.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if paths is None:
        df = reader.load(root)
    else:
        literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
        df = reader.option("basePath", root).load(literal)
    account = F.col("account") if "account" in df.columns else F.lit(None).cast("string")
    return df.select("path", account.alias("account"),
                     F.col("modificationTime").alias("modified_at"), "length", "content")


def report_file_listing(files: DataFrame, name_glob: str = "*.csv") -> DataFrame:
    """Metadata of the files whose name matches ``name_glob`` (case-sensitive)."""
    return (files.select("path", "account", "modified_at", "length")
            .where(file_name("path").rlike(glob_to_regex(name_glob))))


def classify(path: Column, rules=REPORT_MARKERS, default: str = DEFAULT_REPORT) -> Column:
    """Report class from the path: the class of the first marker it contains
    (case-sensitive, backslashes read as slashes), else ``default``."""
    p = normalize_path(path)
    out = None
    for marker, report in rules:
        out = (F.when(p.contains(marker), report) if out is None
               else out.when(p.contains(marker), report))
    return out.otherwise(default) if out is not None else F.lit(default)


def classify_reports(files: DataFrame, rules=REPORT_MARKERS, default: str = DEFAULT_REPORT
                     ) -> DataFrame:
    """Each file's path, account and report class."""
    return files.select("path", "account", classify(F.col("path"), rules, default).alias("report"))


def latest_files(files: DataFrame, n: int = 3) -> DataFrame:
    """Each account's ``n`` newest files (ties to the smaller path), with their rank."""
    meta = files.select("account", "path", "modified_at")
    return top_k_within(meta, ["account"], [F.col("modified_at").desc(), F.col("path").asc()],
                        n, "file_rank")


def one_file_per_report(files: DataFrame, newest: bool = True) -> DataFrame:
    """One file per account and class: the newest (``newest``) or the oldest,
    ties to the larger or smaller path."""
    order = F.struct("modified_at", "path")
    pick = F.max if newest else F.min
    chosen = (files.withColumn("report", classify(F.col("path")))
              .groupBy("account", "report").agg(pick(order).alias("f")))
    return chosen.select("account", "report", F.col("f.path").alias("path"),
                         F.col("f.modified_at").alias("modified_at"))


def report_file_choice(files: DataFrame, n: int = 3, newest: bool = True) -> DataFrame:
    """One file per account and class among the account's ``n`` newest."""
    return one_file_per_report(latest_files(files, n), newest)


def scan_report_grid(files: DataFrame, decoder=decode_any, header_line: Column | None = None,
                     keep=()) -> DataFrame:
    """Every file decoded into ``(path, account, row_no, n_rows, cells, header)``.

    Each file is decoded whole by one task with ``decoder`` (bytes to lines).
    Files are spread over as many tasks as a shuffle has, since a scan puts
    many small ones into one. ``header_line`` (a column over ``files``) names
    the line whose cells become every line's ``header``; without it
    ``header`` is NULL. Columns named in ``keep`` are copied from each file
    onto its lines. Empty files give no lines.
    """
    hl = header_line if header_line is not None else F.lit(None).cast("int")
    src = files.select("path", "account", "content", hl.cast("int").alias("header_line"),
                       *keep)
    schema = T.StructType(GRID_SCHEMA.fields + [src.schema[name] for name in keep])
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return src.repartition(tasks, "path").mapInPandas(
        decode_files(header_line is not None, decoder, tuple(keep)), schema)


def header_line_of(report: Column) -> Column:
    out = None
    for layout in LAYOUTS.values():
        out = (F.when(report == layout.report, layout.header_line) if out is None
               else out.when(report == layout.report, layout.header_line))
    return out


def classified_grid(files: DataFrame, decoder=decode_any) -> DataFrame:
    """Decoded lines of every file with its class and its class's header cells."""
    f = files.withColumn("report", classify(F.col("path")))
    grid = scan_report_grid(f, decoder, header_line_of(F.col("report")))
    return grid.withColumn("report", classify(F.col("path")))


def _position(header: Column, name: str) -> Column:
    return F.coalesce(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")


def cell_by_header(name: str) -> Column:
    """The line's cell under header ``name``; NULL when absent or blank.

    ``try_element_at`` and a zero-position guard keep blank, repeated or
    missing header cells from raising."""
    pos = _position(F.col("header"), name)
    value = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
    return F.when(F.trim(value) != "", value)


def has_headers(names) -> Column:
    ok = F.lit(True)
    for name in names:
        ok = ok & (_position(F.col("header"), name) > 0)
    return F.coalesce(ok, F.lit(False))


def skip_preamble(grid: DataFrame, header_line: int) -> DataFrame:
    """Drop the title lines and the header line itself."""
    return grid.where(F.col("row_no") > header_line)


def trim_footer(grid: DataFrame, n: int) -> DataFrame:
    """Drop each file's last ``n`` lines."""
    return grid.where(F.col("row_no") < F.col("n_rows") - n)


def drop_rows_at(grid: DataFrame, positions) -> DataFrame:
    """Drop fixed line positions of every file."""
    return grid.where(~F.col("row_no").isin(list(positions))) if positions else grid


def promote_header(grid: DataFrame, columns, required=(), extra=()) -> DataFrame:
    """Cells picked by header text: one column per ``(header, name)`` pair,
    named by the header, keeping only files whose header holds every
    ``required`` name. ``extra`` columns are carried along."""
    g = grid.where(has_headers(required)) if required else grid
    return g.select("account", "path", "row_no",
                    *[cell_by_header(header).alias(header) for header, _ in columns], *extra)


def rename_columns(df: DataFrame, mapping) -> DataFrame:
    """Portal header names to canonical column names."""
    return df.withColumnsRenamed(dict(mapping))


def decode_report(grid: DataFrame, layout: ReportLayout) -> DataFrame:
    """Data lines of one class's files as canonical text columns.

    Data lines run from the line after the header to the last line before
    the footer; files lacking a required header give no rows. Lump-sum rows
    also tell whether their file listed a ``Transaction Type`` column.
    """
    g = grid.where(F.col("report") == layout.report)
    g = drop_rows_at(trim_footer(skip_preamble(g, layout.header_line), layout.footer_lines),
                     layout.dropped_lines)
    extra = ([has_headers(["Transaction Type"]).alias("type_listed")]
             if layout.report == "lumpsum" else [])
    return rename_columns(promote_header(g, layout.columns, layout.required, extra),
                          layout.columns)


def missing_headers(report: Column, header: Column) -> Column:
    """The required headers of a report class that a header line lacks: all of them
    when there is no such line."""
    required = None
    for layout in LAYOUTS.values():
        names = F.array(*[F.lit(h) for h in layout.required])
        required = (F.when(report == layout.report, names) if required is None
                    else required.when(report == layout.report, names))
    return F.filter(required, lambda h: F.coalesce(~F.array_contains(header, h), F.lit(True)))


def report_header_check(files: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Files that are empty or lack required headers of their class, naming them.

    ``grid`` holds the files' lines from :func:`classified_grid` if they are decoded
    already; otherwise each file is decoded down to its header line. An empty file
    or one too short to hold its header line lacks every required header.
    """
    if grid is None:
        top = 1 + max(layout.header_line for layout in LAYOUTS.values())
        grid = classified_grid(files, partial(decode_any, most=top))
    headers = grid.where(F.col("row_no") == 0).select("path", "header")
    return (classify_reports(files).join(headers, "path", "left")
            .withColumn("missing", missing_headers(F.col("report"), F.col("header")))
            .where(F.size("missing") > 0).select("path", "account", "report", "missing"))
