"""cardflow: a Spark-native ingest and query engine for card transactions.

Raw CSV exports, CSV drop files and topic messages are cleaned, typed,
validated against the transaction table's rules, deduplicated on the
transaction id and appended to a time-partitioned Parquet table (or a JDBC
table), in batch or as a Structured Streaming job. Lookups and analytics run
over the stored table.
"""

__all__ = ["schema"]
