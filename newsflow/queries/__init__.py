"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only dataset directory with one ``<name>.parquet`` per table in
``newsflow.schemas.DATASET_TABLES``. Jobs that write use copies in the shared checkpoint directory and return the
data written there.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
