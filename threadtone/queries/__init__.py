"""Predefined analytical queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables listed in :mod:`threadtone.forum` and is treated as read-only.
Anything a query writes goes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with DuckDB reference implementations of the
queries that can be expressed in SQL, and the tests compare their results.
"""
