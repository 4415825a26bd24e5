"""Data sources and sinks: the warehouse, Parquet directories, CSV and JDBC."""
