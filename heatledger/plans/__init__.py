"""The named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of input tables (see ``sources.dataset``). Queries that also write tables
take an ``output_dir``, which defaults to a new folder in shared scratch space. Queries that can be
expressed in SQL have a DuckDB statement of the same name in their package, and the tests compare
the two results.
"""
