"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in ``textinfer.sources.tables`` as ``<name>.parquet``.
Queries that write data use a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is an independent DuckDB SQL reference implementation of the corresponding
query module, used by the tests.
"""
