"""Whole jobs over a folder of input tables.

Each job is a function of (spark, data_dir) that loads only the columns it
needs and returns a DataFrame; jobs that write use a fresh folder under the
session's checkpoint folder. The DuckDB statements beside them state the same
results in SQL and are used by the tests.
"""
