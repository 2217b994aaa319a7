"""Built-in jobs and reports over a directory of source tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write use a new directory under
``spark.checkpoint.dir`` and never modify the data directory. Each module has a companion ``*_sql`` module with
independent DuckDB reference queries for the tests.
"""
