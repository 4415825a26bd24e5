"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new warehouse under ``spark.checkpoint.dir`` and never write to ``data_dir``.
Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching query module.
"""
