"""Reference SQL (DuckDB) for the confirmation jobs, over the landed tables
registered as views under their own names, with the jobs' default
parameters. Tests compare each job with its statement here."""

from __future__ import annotations

from datetime import datetime, timedelta

from .. import config as C
from ..functions import sql_text as S

ITEM_ORDER = "master_file, master_row, txn_file, txn_row"


def _runs(first: datetime, last: datetime, every: int = 7) -> str:
    n = (last - first) // timedelta(days=every) + 1
    return (f"SELECT k, {S.ts(first)} + to_days(CAST({every} * k AS INTEGER)) AS as_of, "
            f"CAST({S.ts(first)} + to_days(CAST({every} * k AS INTEGER)) AS DATE) AS run_date "
            f"FROM (SELECT range AS k FROM range({n}))")


def sip_pairs(runs: str, compat: bool = False, days: int = 7) -> str:
    ucc = "coalesce(ucc, 'nan')" if compat else "ucc"
    return f"""
SELECT r.run_date, m.account, m.ucc, m.investor, m.email, m.source_file AS master_file,
       m.row_no AS master_row, s.sip_reg_no, s.scheme, s.installment_amt, s.start_date,
       s.submitted_at, s.source_file AS txn_file, s.row_no AS txn_row
FROM (SELECT account, {ucc} AS ucc, investor, email, source_file, row_no FROM client_master) m
JOIN (SELECT account, {ucc} AS ucc, sip_reg_no, scheme, installment_amt, start_date,
             source_file, row_no, {S.date_text('submission_date')} AS submitted_at
      FROM sip_registrations) s ON m.account = s.account AND m.ucc = s.ucc
JOIN ({runs}) r ON s.submitted_at BETWEEN r.as_of - to_days({days}) AND r.as_of"""


def lumpsum_pairs(runs: str, compat: bool = False, days: int = 7) -> str:
    ucc = "coalesce(ucc, 'nan')" if compat else "ucc"
    investor = "coalesce(investor, '0')" if compat else "investor"
    email = "coalesce(email, '0')" if compat else "email"
    return f"""
SELECT r.run_date, m.account, m.ucc, m.investor, m.email, m.source_file AS master_file,
       m.row_no AS master_row, l.order_no, l.report_investor, l.scheme, l.investment_amt,
       l.txn_day, l.source_file AS txn_file, l.row_no AS txn_row
FROM (SELECT account, {ucc} AS ucc, {investor} AS investor, {email} AS email, source_file, row_no
      FROM client_master) m
JOIN (SELECT account, {ucc} AS ucc, investor AS report_investor, order_no, scheme,
             investment_amt, source_file, row_no, {S.date_day('txn_date')} AS txn_day
      FROM lumpsum_txns WHERE txn_type = {S._q(C.PURCHASE_TYPE)}) l
  ON m.account = l.account AND m.ucc = l.ucc
JOIN ({runs}) r ON l.txn_day BETWEEN r.run_date - {days} AND r.run_date"""


def sip_items(runs: str, compat: bool = False) -> str:
    return f"""
SELECT run_date, account, 'sip' AS family, investor, email, scheme, start_date,
       installment_amt AS amount, {ITEM_ORDER}, sip_reg_no
FROM ({sip_pairs(runs, compat)}) WHERE investor IS NOT NULL"""


def lumpsum_items(runs: str, minimum: int = 10000) -> str:
    amount = S.amount_text("investment_amt")
    return f"""
SELECT run_date, account, 'lumpsum' AS family, investor, email, scheme,
       CAST(NULL AS VARCHAR) AS start_date, {S.format_amount(amount)} AS amount, {ITEM_ORDER},
       order_no
FROM ({lumpsum_pairs(runs)}) WHERE investor IS NOT NULL AND {amount} >= {minimum}"""


def lumpsum_items_compat(runs: str, minimum: int = 10000) -> str:
    amount = S.amount_text("investment_amt")
    return f"""
SELECT run_date, account, 'lumpsum' AS family, investor, email, scheme,
       CAST(NULL AS VARCHAR) AS start_date,
       CASE WHEN guard THEN coalesce(investment_amt, '0') ELSE {S.format_amount(amount)} END
         AS amount, {ITEM_ORDER}, order_no
FROM (SELECT *, bool_or(rn = 1 AND {S.is_zero_amount_text('investment_amt')})
                  OVER (PARTITION BY run_date, account) AS guard
      FROM (SELECT *, row_number() OVER (PARTITION BY run_date, account ORDER BY {ITEM_ORDER})
                        AS rn
            FROM ({lumpsum_pairs(runs, compat=True)})))
WHERE CASE WHEN guard THEN rn > 1 ELSE coalesce({amount} >= {minimum}, false) END"""


def digests(items: str, by_address: bool = True) -> str:
    keys = "run_date, account, investor" + (", email" if by_address else "")
    kind = ("CASE WHEN family = 'lumpsum' THEN 'lumpsum' WHEN n = 1 THEN 'sip_single' "
            "ELSE 'sip_multi' END")
    to_address = "email" if by_address else f"(list(email ORDER BY {ITEM_ORDER}))[-1]"
    numbered = f"""
SELECT *, count(*) OVER (PARTITION BY {keys}) AS n,
       row_number() OVER (PARTITION BY {keys} ORDER BY {ITEM_ORDER}) AS item_no
FROM ({items})"""
    kinded = f"SELECT *, {kind} AS kind FROM ({numbered})"
    from ..functions.render import LUMPSUM_ITEM, SIP_MULTI_ITEM, SIP_SINGLE_ITEM
    fields = {"item_no": "item_no", "scheme": "scheme", "start_date": "start_date",
              "amount": "amount"}
    item_html = (f"CASE WHEN kind = 'sip_single' THEN {S.render(SIP_SINGLE_ITEM, fields)} "
                 f"WHEN kind = 'sip_multi' THEN {S.render(SIP_MULTI_ITEM, fields)} "
                 f"ELSE {S.render(LUMPSUM_ITEM, fields)} END")
    grouped = f"""
SELECT account, run_date, min(kind) AS kind, investor, {to_address} AS to_address,
       count(*) AS n_items,
       list(struct_pack(item_no := item_no, scheme := scheme, start_date := start_date,
                        amount := amount) ORDER BY item_no) AS items,
       string_agg({item_html}, '' ORDER BY item_no) AS item_html
FROM ({kinded}) GROUP BY {keys}"""
    from ..functions.render import DEFAULT_TEMPLATE
    body = S.render(DEFAULT_TEMPLATE.wrap(), {"investor": "investor", "items": "item_html"},
                    raw=frozenset({"items"}))
    return f"""
SELECT account, run_date, kind, investor, to_address, n_items, items, {body} AS body,
       {S.good_email('to_address')} AS deliverable
FROM ({grouped})"""


def outbox(digest_sql: str) -> str:
    mid = S.message_id("d.account", "strftime(d.run_date, '%Y-%m-%d')", "d.kind", "d.investor",
                       "d.to_address")
    return f"""
SELECT d.account, d.run_date, {mid} AS message_id, d.kind, d.investor,
       a.sender_email AS from_address, d.to_address,
       CASE WHEN d.kind = 'lumpsum' THEN {S._q(C.LUMPSUM_SUBJECT)}
            ELSE {S._q(C.SIP_SUBJECT)} END AS subject,
       {S._q(C.CONTENT_TYPE)} AS content_type, d.body, d.n_items, d.deliverable
FROM ({digest_sql}) d LEFT JOIN accounts a ON a.account = d.account"""


def run_digests(runs: str) -> str:
    return (digests(sip_items(runs)) + "\nUNION ALL\n" + digests(lumpsum_items(runs)))


RUN = _runs(C.EXAMPLE_AS_OF, C.EXAMPLE_AS_OF)
BACKFILL_RUNS = _runs(C.EXAMPLE_FIRST_AS_OF, C.EXAMPLE_LAST_AS_OF)
_DIGEST_COLUMNS = "account, run_date, kind, investor, to_address, n_items, items, body, deliverable"

SIP_CONFIRMATION_DIGESTS = digests(sip_items(RUN))
SIP_CONFIRMATION_DIGESTS_COMPAT = digests(sip_items(RUN, compat=True), by_address=False)
LUMPSUM_CONFIRMATION_DIGESTS = digests(lumpsum_items(RUN))
LUMPSUM_CONFIRMATION_DIGESTS_COMPAT = digests(lumpsum_items_compat(RUN), by_address=False)
WEEKLY_OUTBOX_RUN = outbox(run_digests(RUN))
OUTBOX_BACKFILL_WEEKLY = outbox(run_digests(BACKFILL_RUNS))

DIGEST_ITEMS = f"""
SELECT account, family, investor, email, scheme, start_date, amount, {ITEM_ORDER}
FROM ({sip_items(RUN)})
UNION ALL
SELECT account, family, investor, email, scheme, start_date, amount, {ITEM_ORDER}
FROM ({lumpsum_items(RUN)})"""

INVESTOR_SIP_COUNTS = f"""
SELECT account, investor, email, count(*) AS n_items,
       CASE WHEN count(*) = 1 THEN 'single' ELSE 'multi' END AS segment
FROM ({sip_items(RUN)}) GROUP BY account, investor, email"""

LUMPSUM_INVESTOR_LIST = f"""
SELECT account, investor, email, count(*) AS n_items
FROM ({lumpsum_items(RUN)}) GROUP BY account, investor, email"""

INVESTOR_FREQUENCY_RANK = f"""
SELECT account, investor, email, n_items,
       row_number() OVER (PARTITION BY account ORDER BY n_items DESC, investor ASC,
                          email ASC NULLS FIRST) AS freq_rank
FROM ({INVESTOR_SIP_COUNTS})"""

SIP_ROWS_BY_SEGMENT = f"""
SELECT account, investor, email, scheme, start_date, amount, {ITEM_ORDER},
       CASE WHEN count(*) OVER (PARTITION BY account, investor, email) = 1 THEN 'single'
            ELSE 'multi' END AS segment
FROM ({sip_items(RUN)})"""

DUAL_KIND_INVESTORS = f"""
SELECT s.account, s.investor, s.to_address, s.n_items AS sip_items, l.n_items AS lumpsum_items
FROM ({SIP_CONFIRMATION_DIGESTS}) s
JOIN ({LUMPSUM_CONFIRMATION_DIGESTS}) l
  ON s.account = l.account AND s.investor IS NOT DISTINCT FROM l.investor
 AND s.to_address IS NOT DISTINCT FROM l.to_address"""

UNDELIVERABLE_DIGESTS = f"""
SELECT account, kind, investor, to_address, n_items,
       CASE WHEN {S.is_blank('to_address')} THEN 'no_address' ELSE 'bad_address' END AS reason
FROM ({WEEKLY_OUTBOX_RUN}) WHERE NOT deliverable"""

OUTBOX_RUN_SUMMARY = f"""
SELECT account, kind, count(*) AS n_messages, CAST(sum(n_items) AS BIGINT) AS n_items,
       count(*) FILTER (WHERE NOT deliverable) AS n_undeliverable,
       count(DISTINCT to_address) AS n_recipients
FROM ({WEEKLY_OUTBOX_RUN}) GROUP BY account, kind"""

OUTBOX_REVIEW_SAMPLE = f"""
SELECT account, message_id, kind, to_address
FROM (SELECT *, min(message_id) OVER (PARTITION BY account) AS smallest
      FROM ({WEEKLY_OUTBOX_RUN}))
WHERE CAST(('0x' || substr(message_id, 1, 4)) AS INTEGER) < 656 OR message_id = smallest"""

BOUNDARY_DAY_REPEATS = f"""
WITH r AS (SELECT DISTINCT account, order_no, run_date FROM ({lumpsum_items(BACKFILL_RUNS)}))
SELECT a.account, a.order_no, a.run_date, b.run_date AS prev_run_date
FROM r a JOIN r b ON a.account = b.account AND a.order_no = b.order_no
 AND b.run_date = a.run_date - 7"""

LEADING_PLACEHOLDER_GUARD = f"""
SELECT account, order_no, investment_amt AS amount_text,
       {S.is_zero_amount_text('investment_amt')} AS guard_hit
FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY {ITEM_ORDER}) AS rn
      FROM ({lumpsum_pairs(RUN)}))
WHERE rn = 1"""

SIP_WINDOW_SNAPSHOT = f"""
SELECT account, run_date, ucc, investor, email, scheme, installment_amt, start_date,
       submitted_at, master_file, master_row, txn_file AS sip_file, txn_row AS sip_row
FROM ({sip_pairs(RUN)})"""
SNAPSHOT_ROUND_TRIP = SIP_WINDOW_SNAPSHOT

LUMPSUM_JOIN_SNAPSHOT = f"""
SELECT account, run_date, ucc, investor, email, report_investor, scheme,
       {S.amount_text('investment_amt')} AS investment_amt, txn_day AS txn_date, order_no,
       master_file, master_row, txn_file, txn_row
FROM ({lumpsum_pairs(RUN)})"""

_AS_OF = C.EXAMPLE_AS_OF
SIP_TRAILING_WINDOW = f"""
SELECT * FROM (SELECT *, {S.date_text('submission_date')} AS submitted_at FROM sip_registrations)
WHERE submitted_at BETWEEN {S.ts(_AS_OF - timedelta(days=7))} AND {S.ts(_AS_OF)}"""

LUMPSUM_FROM_DATE = f"""
SELECT * FROM (SELECT *, {S.date_day('txn_date')} AS txn_day FROM lumpsum_txns)
WHERE txn_day >= {S.day(_AS_OF.date() - timedelta(days=7))}"""

PURCHASE_TYPE_FILTER = f"SELECT * FROM lumpsum_txns WHERE txn_type = {S._q(C.PURCHASE_TYPE)}"

LUMPSUM_FILL_MISSING = """
SELECT order_no, account, ucc, investor, scheme, coalesce(investment_amt, '0') AS investment_amt,
       txn_date, txn_type, exported_at, row_no, source_file
FROM lumpsum_txns"""

LUMPSUM_MIN_AMOUNT = f"""
SELECT * FROM (SELECT *, {S.amount_text('investment_amt')} AS amount FROM lumpsum_txns)
WHERE amount >= 10000"""

CLIENT_SIP_JOIN = """
SELECT m.account, m.ucc, m.investor, m.email, m.source_file AS master_file, m.row_no AS master_row,
       s.sip_reg_no, s.scheme, s.installment_amt, s.submission_date, s.start_date,
       s.source_file AS sip_file, s.row_no AS sip_row
FROM client_master m JOIN sip_registrations s ON m.account = s.account AND m.ucc = s.ucc"""

CLIENT_LUMPSUM_JOIN = """
SELECT m.account, m.ucc, m.investor, l.investor AS report_investor, m.email,
       m.source_file AS master_file, m.row_no AS master_row, l.order_no, l.scheme,
       l.investment_amt, l.txn_date, l.txn_type, l.source_file AS txn_file, l.row_no AS txn_row
FROM client_master m JOIN lumpsum_txns l ON m.account = l.account AND m.ucc = l.ucc"""
