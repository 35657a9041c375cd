"""Jobs and reports, organized by domain.

Functions that take ``(spark, data_dir)`` read their tables from ``<data_dir>/<table>.parquet``. Those that write
output also take a path, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, the constant ``<FUNCTION>_SQL`` holds the equivalent DuckDB query, and the tests compare the two.
"""
