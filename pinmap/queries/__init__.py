"""Predefined queries on a dataset directory (see `pinmap.sources.dataset`).

Each query takes `(spark, data_dir)` and runs a job or an analysis with its standard arguments.
Where the result can be expressed in SQL, the query is paired with an independent DuckDB reference
implementation, and the tests compare the two.
"""
