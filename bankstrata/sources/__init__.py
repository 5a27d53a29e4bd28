"""Data sources and sinks: topics, Parquet tables, scratch storage and JDBC."""
