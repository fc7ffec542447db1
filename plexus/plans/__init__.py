"""Ready-made queries over a folder of tables, and end-to-end jobs.

Each query is a function ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` (``follows.parquet``, ``accounts.parquet``, ...)
and returns a DataFrame.  Where a query's answer can be stated in plain SQL,
that SQL sits beside it as a constant, written for DuckDB over views named
after the tables; the tests compare the two.
"""
