"""Reference SQL (DuckDB) for the text jobs."""

from ..functions import sql_text as S


def _texts(pairs) -> str:
    parts = " UNION ALL ".join(f"SELECT {col} AS text FROM {table}" for table, col in pairs)
    return f"SELECT text, count(*) AS n_rows FROM ({parts}) WHERE text IS NOT NULL GROUP BY text"


DATE_TEXT_PARSING = f"""
SELECT text, {S.date_text('text')} AS parsed, n_rows
FROM ({_texts([('sip_registrations', 'submission_date'), ('lumpsum_txns', 'txn_date')])})"""

AMOUNT_TEXT_PARSING = f"""
SELECT text, {S.amount_text('text')} AS value,
       {S.format_amount(S.amount_text('text'))} AS shown, n_rows
FROM ({_texts([('sip_registrations', 'installment_amt'), ('lumpsum_txns', 'investment_amt')])})"""

HTML_ESCAPED_SCHEMES = f"""
SELECT text AS scheme, {S.html_escape('text')} AS escaped,
       {S.html_escape('text')} <> text AS changed
FROM ({_texts([('sip_registrations', 'scheme'), ('lumpsum_txns', 'scheme')])})"""

SCHEME_NAME_VARIANTS = f"""
SELECT {S.scheme_key('text')} AS scheme_key, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       list(text ORDER BY text) AS variants, arg_min(text, (-n_rows, text)) AS usual
FROM ({_texts([('sip_registrations', 'scheme'), ('lumpsum_txns', 'scheme')])})
GROUP BY 1"""
