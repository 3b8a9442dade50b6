"""Reference SQL (DuckDB) for the jobs that follow transactions over time."""

from .. import config as C
from ..functions import sql_text as S

# Every listing meets every run; the numbers stand for outcomes, from the first hurdle to the last.
CONFIRMATION_TRACE = f"""
WITH runs AS (SELECT unnest(generate_series({S.ts(C.EXAMPLE_FIRST_AS_OF)}, {S.ts(C.EXAMPLE_LAST_AS_OF)},
                                            INTERVAL 7 DAY)) AS as_of),
listings AS (
  SELECT 'sip' AS source, sip_reg_no AS txn_id, account, ucc, exported_at, source_file, row_no,
         {S.date_text('submission_date')} AS done_at, NULL AS amount, NULL AS txn_type FROM sip_registrations
  UNION ALL
  SELECT 'lumpsum', order_no, account, ucc, exported_at, source_file, row_no,
         {S.date_text('txn_date')}, {S.amount_text('investment_amt')}, txn_type FROM lumpsum_txns),
known AS (SELECT account, ucc, bool_or(investor IS NOT NULL) AS named,
                 bool_or(investor IS NOT NULL AND {S.good_email('email')}) AS reachable
          FROM client_master WHERE ucc IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT l.*, as_of, CASE
    WHEN source = 'lumpsum' AND txn_type IS DISTINCT FROM {S._q(C.PURCHASE_TYPE)} THEN 1
    WHEN done_at IS NULL THEN 2
    WHEN source = 'lumpsum' AND amount IS NULL THEN 3
    WHEN source = 'lumpsum' AND amount < 10000 THEN 4
    WHEN named IS NULL THEN 5
    WHEN NOT named THEN 6
    WHEN as_of IS NULL THEN 7
    WHEN exported_at > as_of THEN 8
    WHEN NOT reachable THEN 9
    ELSE 10 END AS step
  FROM listings l LEFT JOIN known USING (account, ucc)
  LEFT JOIN runs ON CASE WHEN source = 'sip' THEN done_at BETWEEN as_of - INTERVAL 7 DAY AND as_of
                    ELSE CAST(done_at AS DATE) BETWEEN CAST(as_of AS DATE) - 7 AND CAST(as_of AS DATE) END)
SELECT source, txn_id, arg_min(account, (exported_at, source_file, row_no)) AS account,
       ['other_type', 'bad_date', 'bad_amount', 'below_minimum', 'unknown_client', 'unnamed_client',
        'outside_runs', 'late', 'undeliverable', 'confirmed'][max(step)] AS outcome,
       CAST(min(as_of) FILTER (WHERE step = 10) AS DATE) AS run_date
FROM steps GROUP BY source, txn_id"""
