"""txn_digest: turn mutual-fund distributor report exports into per-recipient
confirmation digests and related data-quality and activity reports, as Spark
DataFrame jobs that scale with the number of accounts, clients and trades."""

__all__ = ["config", "session"]
