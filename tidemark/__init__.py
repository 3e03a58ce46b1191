"""tidemark: a PySpark engine for loading and analysing daily market-data feeds.

Landed CSV and workbook files are validated against a column contract, cleaned,
deduplicated and merged into sector, company and price tables that are published
together with an append-only load ledger.  Reports are computed on read.
"""

__version__ = "0.1.0"
