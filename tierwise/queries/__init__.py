"""Predefined queries that run the jobs against a directory of Parquet inputs.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use
their own scratch namespace; call ``ScratchNamespace.drop_all`` to remove it after reading the
result. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a
DuckDB reference implementation, and the tests compare the two.
"""
