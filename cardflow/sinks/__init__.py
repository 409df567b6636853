"""Where stored rows and rejects go: Parquet tables and JDBC."""
