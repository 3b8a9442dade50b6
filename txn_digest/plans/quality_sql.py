"""Reference SQL (DuckDB) for the data-quality jobs."""

from ..functions import sql_text as S

_DISTINCT_MASTER = "SELECT DISTINCT ON (source_file, row_no) * FROM client_master"
_MASTER_KEYS = "SELECT DISTINCT account, ucc FROM client_master WHERE ucc IS NOT NULL"


def _reasons(*checks) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for label, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CLIENT_MASTER_QUARANTINE = f"""
SELECT account, source_file, row_no, ucc, reasons FROM (
  SELECT r.*, {_reasons(('blank_ucc', S.is_blank('r.ucc')),
                        ('blank_investor', S.is_blank('r.investor')),
                        ('bad_email', 'NOT ' + S.good_email('r.email')),
                        ('repeated_ucc', 'coalesce(p.n > 1, false)'))} AS reasons
  FROM ({_DISTINCT_MASTER}) r
  LEFT JOIN (SELECT account, ucc, count(*) AS n FROM ({_DISTINCT_MASTER})
             WHERE ucc IS NOT NULL GROUP BY ALL) p
    ON p.account = r.account AND p.ucc = r.ucc)
WHERE len(reasons) > 0"""


def _txn_quarantine(table: str, key: str, extra) -> str:
    base = ("('blank_ucc', S.is_blank('t.ucc'))",)
    checks = [("blank_ucc", S.is_blank("t.ucc")),
              ("unknown_ucc", f"NOT {S.is_blank('t.ucc')} AND k.ucc IS NULL"), *extra]
    del base
    return f"""
SELECT account, source_file, row_no, {key}, reasons FROM (
  SELECT t.*, {_reasons(*checks)} AS reasons
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM {table}) t
  LEFT JOIN ({_MASTER_KEYS}) k ON k.account = t.account AND k.ucc = t.ucc)
WHERE len(reasons) > 0"""


SIP_ROW_QUARANTINE = _txn_quarantine("sip_registrations", "sip_reg_no", [
    ("bad_submission_date", f"{S.date_text('t.submission_date')} IS NULL"),
    ("bad_amount", f"{S.amount_text('t.installment_amt')} IS NULL")])

LUMPSUM_ROW_QUARANTINE = _txn_quarantine("lumpsum_txns", "order_no", [
    ("bad_txn_date", f"{S.date_text('t.txn_date')} IS NULL"),
    ("bad_amount", f"{S.amount_text('t.investment_amt')} IS NULL"),
    ("blank_txn_type", "t.txn_type IS NULL")])


def _orphans(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source, o.account, o.ucc, o.n_rows, n.near_match FROM (
  SELECT account, ucc, count(*) AS n_rows FROM {table} t WHERE ucc IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM client_master m WHERE m.account = t.account AND m.ucc = t.ucc)
  GROUP BY account, ucc) o
LEFT JOIN (SELECT account, upper(trim(ucc)) AS norm,
                  CASE WHEN count(*) = 1 THEN min(ucc) END AS near_match
           FROM ({_MASTER_KEYS}) GROUP BY ALL) n
  ON n.account = o.account AND n.norm = upper(trim(o.ucc))"""


ORPHAN_CLIENT_CODES = (_orphans("sip", "sip_registrations") + "\nUNION ALL\n"
                       + _orphans("lumpsum", "lumpsum_txns"))

DUPLICATE_MASTER_ROWS = f"""
SELECT account, ucc, count(*) AS n_positions, count(DISTINCT (investor, email)) AS n_variants
FROM ({_DISTINCT_MASTER}) WHERE ucc IS NOT NULL GROUP BY account, ucc HAVING count(*) > 1"""

NAMESAKE_CONFLICTS = """
SELECT account, investor, count(DISTINCT ucc) AS n_clients,
       list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)) AS addresses
FROM client_master WHERE investor IS NOT NULL GROUP BY account, investor
HAVING count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) > 1"""


def _blank_pairs(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source, m.account, m.n AS n_master, t.n AS n_txn, m.n * t.n AS n_pairs
FROM (SELECT account, count(*) AS n FROM client_master WHERE ucc IS NULL GROUP BY account) m
JOIN (SELECT account, count(*) AS n FROM {table} WHERE ucc IS NULL GROUP BY account) t
  ON m.account = t.account"""


BLANK_KEY_PAIRS = (_blank_pairs("sip", "sip_registrations") + "\nUNION ALL\n"
                   + _blank_pairs("lumpsum", "lumpsum_txns"))

CLIENTS_WITHOUT_VALID_EMAIL = f"""
SELECT account, count(*) AS n_clients, count(*) FILTER (WHERE NOT ok) AS n_unreachable,
       CAST(count(*) FILTER (WHERE NOT ok) AS DOUBLE) / count(*) AS unreachable_share
FROM (SELECT account, ucc, bool_or({S.good_email('email')}) AS ok FROM client_master
      WHERE ucc IS NOT NULL GROUP BY account, ucc)
GROUP BY account"""

MULTI_ACCOUNT_EMAILS = f"""
SELECT email_key, count(DISTINCT account) AS n_accounts,
       list_sort(list(DISTINCT account)) AS accounts,
       count(DISTINCT CASE WHEN ucc IS NOT NULL THEN (account, ucc) END) AS n_clients
FROM (SELECT *, {S.email_key('email')} AS email_key FROM client_master)
WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(DISTINCT account) >= 2"""

LUMPSUM_DISTINCT_ROWS = "SELECT DISTINCT * FROM lumpsum_txns"


def _first_word(x: str) -> str:
    return f"upper(nfc_normalize(split_part(trim({x}), ' ', 1)))"


INVESTOR_NAME_MISMATCH = f"""
SELECT m.account, count(*) AS n_pairs,
       count(*) FILTER (WHERE {_first_word('m.investor')} <> {_first_word('l.investor')})
         AS n_mismatch
FROM client_master m JOIN lumpsum_txns l ON m.account = l.account AND m.ucc = l.ucc
WHERE m.investor IS NOT NULL AND l.investor IS NOT NULL
GROUP BY m.account"""

CLIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE
  nodes AS (SELECT DISTINCT account, ucc, account || '|' || ucc AS node
            FROM client_master WHERE ucc IS NOT NULL),
  keyed AS (SELECT DISTINCT account || '|' || ucc AS node, {S.email_key('email')} AS k
            FROM client_master WHERE ucc IS NOT NULL AND {S.email_key('email')} IS NOT NULL),
  links AS (SELECT DISTINCT a.node AS x, b.node AS y FROM keyed a JOIN keyed b ON a.k = b.k),
  reach(x, y) AS (SELECT node, node FROM nodes
                  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
  groups AS (SELECT x, min(y) AS group_id FROM reach GROUP BY x)
SELECT n.account, n.ucc, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_size
FROM nodes n JOIN groups g ON g.x = n.node"""
