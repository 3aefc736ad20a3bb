"""DataFrame-to-DataFrame operators: dedup and ranks, reports and profiles,
quality checks, diagnostics, account views, projections and the upsert.

They take DataFrames and return DataFrames; none creates a session or reads
a path on its own.
"""
