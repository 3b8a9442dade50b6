"""The column functions spelled as DuckDB SQL.

Reference queries use these to state, in plain SQL over the landed tables,
what a job must return; tests run both and compare. Each function takes a
SQL expression and returns one, mirroring its namesake in ``text`` and
``render``.
"""

from __future__ import annotations

import re
from datetime import date, datetime

from .text import MONTH_ABBREVIATIONS, _AMOUNT, _DMONY, _DMY_DASH, _DMY_SLASH, _GOOD_EMAIL, _ISO


def ts(value: datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def day(value: date | datetime) -> str:
    return f"DATE '{value:%Y-%m-%d}'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _canonical(y: str, m: str, d: str, clock: str) -> str:
    return f"concat({y}, '-', lpad({m}, 2, '0'), '-', lpad({d}, 2, '0'), ' ', {clock})"


def date_text(x: str) -> str:
    """Day-first date text to TIMESTAMP, NULL when invalid."""
    t = f"trim({x})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, {_q(p)}, {i})"
    months = "[" + ", ".join(_q(m) for m in MONTH_ABBREVIATIONS) + "]"
    clock = (f"CASE WHEN {g(_DMY_DASH, 4)} = '' THEN '00:00:00' ELSE "
             f"concat({g(_DMY_DASH, 5)}, ':', {g(_DMY_DASH, 6)}, ':', {g(_DMY_DASH, 7)}) END")
    month_no = f"CAST(coalesce(list_position({months}, upper({g(_DMONY, 2)})), 0) AS VARCHAR)"
    return ("try_strptime(CASE "
            f"WHEN regexp_matches({t}, {_q(_DMY_DASH)}) THEN "
            f"{_canonical(g(_DMY_DASH, 3), g(_DMY_DASH, 2), g(_DMY_DASH, 1), clock)} "
            f"WHEN regexp_matches({t}, {_q(_DMY_SLASH)}) THEN "
            f"{_canonical(g(_DMY_SLASH, 3), g(_DMY_SLASH, 2), g(_DMY_SLASH, 1), _q('00:00:00'))} "
            f"WHEN regexp_matches({t}, {_q(_DMONY)}) THEN "
            f"{_canonical(g(_DMONY, 3), month_no, g(_DMONY, 1), _q('00:00:00'))} "
            f"WHEN regexp_matches({t}, {_q(_ISO)}) THEN "
            f"{_canonical(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3), _q('00:00:00'))} "
            "END, '%Y-%m-%d %H:%M:%S')")


def date_day(x: str) -> str:
    return f"CAST({date_text(x)} AS DATE)"


def amount_text(x: str) -> str:
    """Amount text to DECIMAL(18,2), NULL when invalid."""
    s = f"trim(replace({x}, ',', ''))"
    return f"(CASE WHEN regexp_matches({s}, {_q(_AMOUNT)}) THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"


def format_amount(x: str) -> str:
    return f"format('{{:,.2f}}', CAST({x} AS DECIMAL(18,2)))"


def is_zero_amount_text(x: str) -> str:
    return f"({x} IS NULL OR coalesce({amount_text(x)} = 0, false))"


def good_email(x: str) -> str:
    return f"coalesce(regexp_matches(trim({x}), {_q(_GOOD_EMAIL)}), false)"


def email_key(x: str) -> str:
    return f"(CASE WHEN {good_email(x)} THEN lower(trim({x})) END)"


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def html_escape(x: str) -> str:
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        x = f"replace({x}, {_q(raw)}, {_q(entity)})"
    return x


def scheme_key(x: str) -> str:
    return f"upper(regexp_replace(trim({x}), ' +', ' ', 'g'))"


def week_start(x: str) -> str:
    return f"CAST(date_trunc('week', {x}) AS DATE)"


def message_id(*fields: str) -> str:
    parts = ", ".join(f"coalesce(CAST({f} AS VARCHAR), '')" for f in fields)
    return f"sha256(concat_ws(chr(31), {parts}))"


def render(template: str, fields: dict[str, str], raw: frozenset[str] = frozenset()) -> str:
    """A template filled with escaped, NULL-safe SQL values, as ``concat``."""
    parts, pos = [], 0
    for m in re.finditer(r"\{([a-z_]+)\}", template):
        if m.start() > pos:
            parts.append(_q(template[pos:m.start()]))
        value = f"coalesce(CAST({fields[m.group(1)]} AS VARCHAR), '')"
        parts.append(value if m.group(1) in raw else html_escape(value))
        pos = m.end()
    if pos < len(template):
        parts.append(_q(template[pos:]))
    return "concat(" + ", ".join(parts) + ")"
