"""Spark-native analytics for point-of-sale agent banking.

Daily terminal logs are parsed, validated, deduplicated, enriched against the
agent, customer, geography and transaction-type dimensions, and merged
idempotently into a date-partitioned fact table. Business views, lifecycle
jobs and streaming monitors are built on top with the DataFrame, SQL and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
