"""Small landed tables built in tests. Every name, code, address and amount
here is made up for the tests."""

from __future__ import annotations

from datetime import datetime

CLIENT_MASTER = ("account string, ucc string, investor string, email string, tax_status string, "
                 "row_no bigint, source_file string")
SIP_REGISTRATIONS = ("sip_reg_no bigint, account string, ucc string, scheme string, "
                     "installment_amt string, frequency string, submission_date string, "
                     "start_date string, sip_status string, exported_at timestamp, row_no bigint, "
                     "source_file string")
LUMPSUM_TXNS = ("order_no bigint, account string, ucc string, investor string, scheme string, "
                "investment_amt string, txn_date string, txn_type string, exported_at timestamp, "
                "row_no bigint, source_file string")
ACCOUNTS = ("account string, firm_name string, sender_name string, sender_email string, "
            "onboarded_on date")
EXPORTED = datetime(2024, 3, 15, 8, 0, 0)


def clients(spark, rows):
    """rows: (account, ucc, investor, email, row_no)."""
    return spark.createDataFrame(
        [(a, u, i, e, "Individual", r, f"/m/{a}.xls") for a, u, i, e, r in rows], CLIENT_MASTER)


def sips(spark, rows):
    """rows: (reg_no, account, ucc, scheme, amount, submitted, row_no)."""
    return spark.createDataFrame(
        [(n, a, u, s, amt, "Monthly", sub, "01-04-2024", "Registered", EXPORTED, r, f"/s/{a}.xls")
         for n, a, u, s, amt, sub, r in rows], SIP_REGISTRATIONS)


def lumpsums(spark, rows, txn_type="Purchase (PIP)"):
    """rows: (order_no, account, ucc, investor, scheme, amount, day, row_no)."""
    return spark.createDataFrame(
        [(n, a, u, i, s, amt, d, txn_type, EXPORTED, r, f"/l/{a}.xls")
         for n, a, u, i, s, amt, d, r in rows], LUMPSUM_TXNS)


def accounts(spark, names):
    return spark.createDataFrame(
        [(a, f"{a} Advisers", f"{a} Desk", f"desk@{a.lower()}.example", None) for a in names],
        ACCOUNTS)
