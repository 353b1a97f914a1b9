"""Data sources and sinks: Parquet directories, Spark catalogs, NDJSON files and JDBC databases."""
