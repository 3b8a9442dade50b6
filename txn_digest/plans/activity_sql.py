"""Reference SQL (DuckDB) for the ledger and activity jobs."""

from .. import config as C
from ..functions import sql_text as S

SIP_REGISTRY_MERGE = """
SELECT sip_reg_no,
       arg_max(account, (exported_at, source_file, row_no)) AS account,
       arg_max_null(ucc, (exported_at, source_file, row_no)) AS ucc,
       arg_max_null(scheme, (exported_at, source_file, row_no)) AS scheme,
       arg_max_null(installment_amt, (exported_at, source_file, row_no)) AS installment_amt,
       arg_max_null(frequency, (exported_at, source_file, row_no)) AS frequency,
       arg_max_null(submission_date, (exported_at, source_file, row_no)) AS submission_date,
       arg_max_null(start_date, (exported_at, source_file, row_no)) AS start_date,
       arg_max_null(sip_status, (exported_at, source_file, row_no)) AS sip_status,
       max(exported_at) AS exported_at, min(exported_at) AS first_exported_at,
       count(DISTINCT (source_file, row_no)) AS n_listings
FROM sip_registrations GROUP BY sip_reg_no"""
SIP_REGISTRY_STREAM = SIP_REGISTRY_MERGE

LUMPSUM_ORDER_MERGE = """
SELECT order_no,
       arg_min_null(account, (exported_at, source_file, row_no)) AS account,
       arg_min_null(ucc, (exported_at, source_file, row_no)) AS ucc,
       arg_min_null(investor, (exported_at, source_file, row_no)) AS investor,
       arg_min_null(scheme, (exported_at, source_file, row_no)) AS scheme,
       arg_min_null(investment_amt, (exported_at, source_file, row_no)) AS investment_amt,
       arg_min_null(txn_date, (exported_at, source_file, row_no)) AS txn_date,
       arg_min_null(txn_type, (exported_at, source_file, row_no)) AS txn_type,
       min(exported_at) AS exported_at, max(exported_at) AS last_exported_at,
       count(DISTINCT (source_file, row_no)) AS n_listings
FROM lumpsum_txns GROUP BY order_no"""

_PURCHASES = f"""
SELECT *, {S.date_day('txn_date')} AS txn_day, {S.amount_text('investment_amt')} AS amount
FROM ({LUMPSUM_ORDER_MERGE})
WHERE txn_type IN ('Purchase (PIP)', 'Additional Purchase')
  AND {S.date_day('txn_date')} IS NOT NULL AND {S.amount_text('investment_amt')} > 0"""

LUMPSUM_INFLOW_BY_SCHEME = f"""
SELECT account, {S.scheme_key('scheme')} AS scheme_key, CAST(date_trunc('month', txn_day) AS DATE)
       AS month, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38,2)) AS inflow
FROM ({_PURCHASES}) GROUP BY ALL"""

TOP_SCHEMES_BY_INFLOW = f"""
SELECT account, scheme_rank, scheme_key, inflow FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY inflow DESC, scheme_key)
           AS scheme_rank
  FROM (SELECT account, scheme_key, CAST(sum(inflow) AS DECIMAL(38,2)) AS inflow
        FROM ({LUMPSUM_INFLOW_BY_SCHEME}) GROUP BY ALL))
WHERE scheme_rank <= 10"""

_REGISTRY_DAYS = f"""
SELECT *, {S.date_day('submission_date')} AS day FROM ({SIP_REGISTRY_MERGE})
WHERE {S.date_day('submission_date')} IS NOT NULL"""

WEEKLY_SIP_REGISTRATIONS_BY_ACCOUNT = f"""
SELECT account, {S.week_start('day')} AS week_start, count(*) AS n_registrations,
       count(*) FILTER (WHERE sip_status IN ('Cancelled', 'Rejected')) AS n_cancelled,
       CAST(coalesce(sum({S.amount_text('installment_amt')}), 0) AS DECIMAL(38,2))
         AS installment_total
FROM ({_REGISTRY_DAYS}) GROUP BY ALL"""

ROLLING_7DAY_SIP_COUNTS = f"""
WITH r AS ({_REGISTRY_DAYS}),
     cal AS (SELECT a.account, CAST(d.d AS DATE) AS day
             FROM (SELECT DISTINCT account FROM r) a,
                  generate_series({S.day(C.EXAMPLE_FIRST_DAY)}, {S.day(C.EXAMPLE_LAST_DAY)},
                                  INTERVAL 1 DAY) d(d))
SELECT cal.account, cal.day,
       (SELECT count(*) FROM r WHERE r.account = cal.account
          AND r.day BETWEEN cal.day - 6 AND cal.day) AS n_7d
FROM cal"""

LATE_SIP_REGISTRATIONS = f"""
WITH v AS (SELECT *, {S.date_text('submission_date')} AS s FROM sip_registrations
           WHERE {S.date_text('submission_date')} IS NOT NULL),
     f AS (SELECT sip_reg_no, arg_min(account, (exported_at, source_file, row_no)) AS account,
                  arg_min(s, (exported_at, source_file, row_no)) AS s, min(exported_at) AS e
           FROM v GROUP BY sip_reg_no)
SELECT account, {S.week_start('CAST(s AS DATE)')} AS week_start, count(*) AS n_registrations,
       count(*) FILTER (WHERE e > s + INTERVAL 7 DAY) AS n_late,
       CAST(count(*) FILTER (WHERE e > s + INTERVAL 7 DAY) AS DOUBLE) / count(*) AS late_share
FROM f GROUP BY ALL"""

CLIENT_ACTIVITY_SUMMARY = f"""
WITH k AS (SELECT DISTINCT account, ucc FROM client_master WHERE ucc IS NOT NULL),
     s AS (SELECT account, ucc, count(DISTINCT sip_reg_no) AS n_sips,
                  max({S.date_day('submission_date')}) AS sip_day
           FROM sip_registrations WHERE ucc IS NOT NULL GROUP BY ALL),
     p AS (SELECT account, ucc, count(*) AS n_purchases, sum(amount) AS total,
                  max(txn_day) AS buy_day
           FROM ({_PURCHASES}) WHERE ucc IS NOT NULL GROUP BY ALL)
SELECT k.account, k.ucc, coalesce(s.n_sips, 0) AS n_sips, coalesce(p.n_purchases, 0)
       AS n_purchases, CAST(coalesce(p.total, 0) AS DECIMAL(38,2)) AS purchase_total,
       CASE WHEN s.sip_day IS NULL THEN p.buy_day WHEN p.buy_day IS NULL THEN s.sip_day
            ELSE greatest(s.sip_day, p.buy_day) END AS last_active
FROM k LEFT JOIN s USING (account, ucc) LEFT JOIN p USING (account, ucc)"""

SIP_INSTALLMENT_CALENDAR = f"""
WITH live AS (
  SELECT *, {S.date_day('start_date')} AS start FROM ({SIP_REGISTRY_MERGE})
  WHERE sip_status IN ('Registered', 'Active') AND frequency IS NOT NULL
    AND {S.date_day('start_date')} IS NOT NULL),
d AS (
  SELECT sip_reg_no, account, installment_amt, k,
         CASE frequency WHEN 'Daily' THEN start + CAST(k AS INTEGER)
                        WHEN 'Weekly' THEN start + CAST(7 * k AS INTEGER)
                        WHEN 'Monthly' THEN CAST(start + to_months(CAST(k AS INTEGER)) AS DATE)
                        WHEN 'Quarterly' THEN CAST(start + to_months(CAST(3 * k AS INTEGER))
                                                   AS DATE) END AS due_date
  FROM live, range(0, 1000) r(k))
SELECT sip_reg_no, k + 1 AS installment_no, account, due_date,
       {S.amount_text('installment_amt')} AS amount
FROM d WHERE due_date <= {S.day(C.EXAMPLE_HORIZON)}"""

HEAVY_HITTER_SCHEMES = f"""
SELECT scheme_key, count(*) AS est_rows
FROM (SELECT {S.scheme_key('scheme')} AS scheme_key FROM lumpsum_txns)
GROUP BY scheme_key HAVING count(*) > 0.01 * (SELECT count(*) FROM lumpsum_txns)"""

LUMPSUM_STREAM_ALERTS = f"""
SELECT order_no, arg_min(account, (exported_at, source_file, row_no)) AS account,
       arg_min_null(ucc, (exported_at, source_file, row_no)) AS ucc,
       arg_min(scheme, (exported_at, source_file, row_no)) AS scheme,
       arg_min(amount, (exported_at, source_file, row_no)) AS amount,
       arg_min_null(txn_day, (exported_at, source_file, row_no)) AS txn_day,
       min(exported_at) AS exported_at
FROM (SELECT *, {S.amount_text('investment_amt')} AS amount, {S.date_day('txn_date')} AS txn_day
      FROM lumpsum_txns)
WHERE txn_type = 'Purchase (PIP)' AND amount >= 10000
GROUP BY order_no"""

SIP_DAILY_COUNTS_STREAM = f"""
SELECT account, CAST(s AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT sip_reg_no) AS n_registrations
FROM (SELECT *, {S.date_text('submission_date')} AS s FROM sip_registrations)
WHERE s IS NOT NULL AND exported_at <= s + INTERVAL 7 DAY
GROUP BY ALL"""


def _by_day(source: str, table: str, key: str, time: str, amount: str, start: str, kind: str) -> str:
    return f"""
SELECT '{source}' AS source, {key} AS txn_id, account, ucc, scheme, {S.date_text(time)} AS txn_at,
       {S.date_day(time)} AS day, {S.amount_text(amount)} AS amount, {amount} AS amount_text,
       {start} AS start_date, {kind} AS txn_type, exported_at, source_file, row_no
FROM {table}"""


TRANSACTIONS_BY_DAY = (
    _by_day("sip", "sip_registrations", "sip_reg_no", "submission_date", "installment_amt", "start_date", "NULL")
    + "\nUNION ALL" + _by_day("lumpsum", "lumpsum_txns", "order_no", "txn_date", "investment_amt", "NULL", "txn_type"))

# The state of every registration at the start of every month, looked up month by month.
SIP_BOOK_BY_MONTH = f"""
WITH months AS (
  SELECT account, CAST(unnest(generate_series(date_trunc('month', min(exported_at)),
         (SELECT date_trunc('month', max(exported_at)) FROM sip_registrations), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sip_registrations GROUP BY account),
edges AS (SELECT DISTINCT month AS edge FROM months UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM months),
states AS (
  SELECT edge, sip_reg_no, arg_max(account, (exported_at, source_file, row_no)) AS account,
         arg_max(sip_status, (exported_at, source_file, row_no)) AS status,
         arg_max_null({S.amount_text('installment_amt')}, (exported_at, source_file, row_no)) AS amount
  FROM edges JOIN sip_registrations ON exported_at < edge GROUP BY ALL),
live AS (SELECT * FROM states WHERE status IN ('Registered', 'Active')),
changes AS (
  SELECT m.account, m.month, a.sip_reg_no AS before, b.sip_reg_no AS after, b.amount
  FROM months m JOIN (SELECT * FROM live) b ON b.account = m.account AND b.edge = m.month + INTERVAL 1 MONTH
  LEFT JOIN live a ON a.account = m.account AND a.edge = m.month AND a.sip_reg_no = b.sip_reg_no
  UNION ALL
  SELECT m.account, m.month, a.sip_reg_no, NULL, NULL
  FROM months m JOIN live a ON a.account = m.account AND a.edge = m.month
  WHERE NOT EXISTS (SELECT 1 FROM live b WHERE b.account = m.account AND b.edge = m.month + INTERVAL 1 MONTH
                    AND b.sip_reg_no = a.sip_reg_no))
SELECT account, month, count(before) AS n_opening, count(*) FILTER (WHERE before IS NULL AND after IS NOT NULL) AS n_gained,
       count(*) FILTER (WHERE after IS NULL AND before IS NOT NULL) AS n_lost, count(after) AS n_closing,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS closing_value
FROM months LEFT JOIN changes USING (account, month) GROUP BY ALL"""

SPLIT_PURCHASES = f"""
WITH small AS (
  SELECT * FROM ({_PURCHASES}) WHERE txn_type = 'Purchase (PIP)' AND ucc IS NOT NULL AND amount < 10000),
marked AS (
  SELECT *, CASE WHEN txn_day - lag(txn_day) OVER w <= 3 THEN 0 ELSE 1 END AS starts
  FROM small WINDOW w AS (PARTITION BY account, ucc ORDER BY txn_day, order_no)),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY account, ucc ORDER BY txn_day, order_no) AS grp FROM marked)
SELECT account, ucc, min(txn_day) AS first_day, max(txn_day) AS last_day, count(*) AS n_purchases,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total, list(order_no ORDER BY order_no) AS order_nos
FROM grouped GROUP BY account, ucc, grp HAVING sum(amount) >= 10000"""

DROPPED_REGISTRATIONS = """
WITH exports AS (
  SELECT account, source_file, row_number() OVER (PARTITION BY account ORDER BY max(exported_at), source_file) AS no
  FROM sip_registrations GROUP BY account, source_file),
listed AS (SELECT DISTINCT s.account, sip_reg_no, no, s.source_file FROM sip_registrations s JOIN exports USING (account, source_file))
SELECT l.account, l.sip_reg_no, l.source_file AS last_file, e.source_file AS missing_from,
       (SELECT arg_min(r.source_file, r.no) FROM listed r
        WHERE r.account = l.account AND r.sip_reg_no = l.sip_reg_no AND r.no > l.no) AS returned_in,
       (SELECT arg_max_null(s.ucc, s.row_no) FROM sip_registrations s WHERE s.account = l.account
        AND s.source_file = l.source_file AND s.sip_reg_no = l.sip_reg_no) AS ucc,
       (SELECT arg_max(s.scheme, s.row_no) FROM sip_registrations s WHERE s.account = l.account
        AND s.source_file = l.source_file AND s.sip_reg_no = l.sip_reg_no) AS scheme,
       (SELECT arg_max(s.sip_status, s.row_no) FROM sip_registrations s WHERE s.account = l.account
        AND s.source_file = l.source_file AND s.sip_reg_no = l.sip_reg_no) AS sip_status
FROM listed l JOIN exports e ON e.account = l.account AND e.no = l.no + 1
WHERE NOT EXISTS (SELECT 1 FROM listed n WHERE n.account = l.account AND n.sip_reg_no = l.sip_reg_no AND n.no = l.no + 1)"""
