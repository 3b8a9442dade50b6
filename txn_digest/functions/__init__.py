"""Column expressions: text parsing and formatting, HTML rendering, and their
DuckDB spellings for reference SQL."""
