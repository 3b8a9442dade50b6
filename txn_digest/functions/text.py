"""Column functions for the text that portal exports carry.

Every function here maps ``Column -> Column`` with built-in Spark
expressions only, so they stay inside whole-stage code generation and never
leave the JVM. Invalid input becomes ``NULL`` instead of raising, which keeps
ANSI mode from aborting a whole run over one bad cell.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, as they appear in `dd-Mon-yyyy` dates.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Accepted date-text layouts, day first. They end in \z, as $ would allow a line feed.
_DMY_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})( (\d{2}):(\d{2}):(\d{2}))?\z"
_DMY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_DMONY = r"^(\d{2})-([A-Za-z]{3})-(\d{4})\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_GOOD_EMAIL = r"^[^@\s]+@[^@\s]+\z"

AMOUNT_TYPE = "decimal(18,2)"
FIELD_SEPARATOR = "\u001f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _canonical(year: Column, month: Column, day: Column, clock: Column) -> Column:
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"),
                    F.lpad(day, 2, "0"), F.lit(" "), clock)


def parse_date_text(c: Column | str) -> Column:
    """Day-first date text to a TIMESTAMP; NULL when the text is invalid.

    Accepts, after trimming blanks: ``d-m-yyyy`` optionally followed by
    `` HH:MM:SS``, ``d/m/yyyy``, ``dd-Mon-yyyy`` (any case) and
    ``yyyy-mm-dd``. Impossible calendar dates and serial numbers are NULL.
    """
    t = F.trim(_col(c))
    midnight = F.lit("00:00:00")
    dash_clock = F.concat_ws(":", F.regexp_extract(t, _DMY_DASH, 5),
                             F.regexp_extract(t, _DMY_DASH, 6),
                             F.regexp_extract(t, _DMY_DASH, 7))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                F.upper(F.regexp_extract(t, _DMONY, 2))).cast("string")
    text = (
        F.when(t.rlike(_DMY_DASH),
               _canonical(F.regexp_extract(t, _DMY_DASH, 3), F.regexp_extract(t, _DMY_DASH, 2),
                          F.regexp_extract(t, _DMY_DASH, 1),
                          F.when(F.regexp_extract(t, _DMY_DASH, 4) == "", midnight)
                          .otherwise(dash_clock)))
        .when(t.rlike(_DMY_SLASH),
              _canonical(F.regexp_extract(t, _DMY_SLASH, 3), F.regexp_extract(t, _DMY_SLASH, 2),
                         F.regexp_extract(t, _DMY_SLASH, 1), midnight))
        .when(t.rlike(_DMONY),
              _canonical(F.regexp_extract(t, _DMONY, 3), month_no,
                         F.regexp_extract(t, _DMONY, 1), midnight))
        .when(t.rlike(_ISO),
              _canonical(F.regexp_extract(t, _ISO, 1), F.regexp_extract(t, _ISO, 2),
                         F.regexp_extract(t, _ISO, 3), midnight))
    )
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def ts_lit(value) -> Column:
    """A wall-clock ``datetime`` as a TIMESTAMP literal in the session's clock."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def normalize_key(c: Column | str, numeric: bool = False) -> Column:
    """A client code as exact text, with no trimming or case folding.

    With ``numeric`` (a code column a decoder typed as a number), whole
    values go through ``decimal(38,0)`` so 12345678 reads ``12345678``, not
    ``1.2345678E7``.
    """
    c = _col(c)
    if not numeric:
        return c.cast("string")
    d = c.cast("double")
    return F.when(d == F.floor(d), d.cast("decimal(38,0)").cast("string")).otherwise(
        c.cast("string"))


def format_day_first(c: Column | str) -> Column:
    """A date as ``dd-mm-yyyy``, as the portal's from-date prints it."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def parse_date_day(c: Column | str) -> Column:
    """Calendar day of a date text, NULL when invalid."""
    return F.to_date(parse_date_text(c))


def parse_amount_text(c: Column | str) -> Column:
    """Amount text to DECIMAL(18,2); NULL when invalid.

    All commas and surrounding blanks are removed, so both ``1,23,456.50`` and
    ``123,456.50`` read as 123456.50. The rest must be digits with an optional
    leading ``-`` and an optional ``.`` plus one or two digits.
    """
    s = F.trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(s.rlike(_AMOUNT), s.try_cast(AMOUNT_TYPE))


def format_amount(c: Column | str) -> Column:
    """A decimal as shown in digests: commas every three digits, two decimals."""
    return F.format_number(_col(c).cast(AMOUNT_TYPE), 2)


def is_zero_amount_text(c: Column | str) -> Column:
    """True when an amount text is missing or reads as zero."""
    c = _col(c)
    return c.isNull() | F.coalesce(parse_amount_text(c) == 0, F.lit(False))


def html_escape(c: Column | str) -> Column:
    """Escape ``& < > "`` for safe insertion into HTML; ``&`` goes first."""
    c = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def is_good_email(c: Column | str) -> Column:
    """An address is good when, trimmed, it has exactly one ``@``, text on both
    sides and no blank inside. NULL addresses are not good (false, not NULL)."""
    return F.coalesce(F.trim(_col(c)).rlike(_GOOD_EMAIL), F.lit(False))


def email_key(c: Column | str) -> Column:
    """Trimmed, lower-cased good address; NULL for a missing or bad one."""
    c = _col(c)
    return F.when(is_good_email(c), F.lower(F.trim(c)))


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def scheme_key(c: Column | str) -> Column:
    """Scheme spelling key: trimmed, blank runs made one space, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(_col(c)), " +", " "))


def normalize_path(c: Column | str) -> Column:
    """Backslashes to slashes, so Windows and URI paths classify alike."""
    return F.translate(_col(c), "\\", "/")


def file_name(c: Column | str) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(normalize_path(c), r"([^/]*)$", 1)


def week_start(day: Column | str) -> Column:
    """The Monday on or before a day."""
    return F.date_trunc("week", _col(day)).cast("date")


def message_id(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of the fields joined by U+001F, NULL as empty."""
    parts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)


def glob_to_regex(glob: str) -> str:
    """A file-name glob where ``*`` is any run of characters, as an anchored regex."""
    return "^" + ".*".join(re.escape(part) for part in glob.split("*")) + "$"
