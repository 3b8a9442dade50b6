"""DataFrame operators: filters and joins, digests, quality checks, ledgers,
activity reports, ranking and identity groups."""
