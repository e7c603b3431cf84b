"""Data sources and sinks: Parquet, JDBC, order pages and CSV lists."""
