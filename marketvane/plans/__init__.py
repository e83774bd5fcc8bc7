"""Predefined pipelines (plans): each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only wires inputs to operators and jobs. Plans that write tables accept a ``store_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a matching
``*_sql`` module of DuckDB reference queries that the tests compare its results against.
"""
