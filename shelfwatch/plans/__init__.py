"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, a ``*_SQL`` constant
next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
