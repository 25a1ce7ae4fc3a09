"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the tables defined in `trawline.sources.schemas` as `<name>.parquet`. Queries never write to it:
job output goes to a new directory under the session's `spark.checkpoint.dir`. Where a query can be expressed in plain
SQL, the DuckDB equivalent is defined next to it, and the tests assert that both return the same rows.
"""
