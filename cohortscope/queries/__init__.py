"""Queries that apply the library to the study service's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish files write
them to a new path in the shared scratch directory. The ``*_sql`` modules define equivalent DuckDB
queries where possible, and the tests compare the results.
"""
