"""Runnable jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns its result as a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs write their output under ``out``, which defaults to a
new directory in ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent DuckDB reference queries, which the
tests compare with the Spark results.
"""
