"""Reference SQL (DuckDB) for the report-file jobs that read metadata only."""

_CLASS = """CASE WHEN contains(replace(path, '\\', '/'), 'ActiveTrading') THEN 'client_master'
     WHEN contains(replace(path, '\\', '/'), 'Lumpsum_Report') THEN 'lumpsum'
     ELSE 'sip' END"""

REPORT_FILE_LISTING = """
SELECT path, account, modified_at, length FROM report_files
WHERE regexp_matches(regexp_extract(replace(path, '\\', '/'), '([^/]*)$', 1), '^.*\\.csv$')"""

REPORT_FILE_CLASSES = f"SELECT path, account, {_CLASS} AS report FROM report_files"

LATEST_REPORT_FILES = """
SELECT account, path, modified_at, file_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY modified_at DESC, path)
            AS file_rank FROM report_files)
WHERE file_rank <= 3"""


def _choice(newest: bool) -> str:
    pick = "arg_max" if newest else "arg_min"
    return f"""
SELECT account, report, {pick}(path, (modified_at, path)) AS path,
       {pick}(modified_at, (modified_at, path)) AS modified_at
FROM (SELECT *, {_CLASS} AS report FROM ({LATEST_REPORT_FILES}))
GROUP BY account, report"""


REPORT_FILE_CHOICE = _choice(True)
REPORT_FILE_CHOICE_COMPAT = _choice(False)
