"""eventide: curate raw event logs into analysis-ready tables on Spark.

Reads JSON events with differing nested payloads, checks and profiles them,
keeps the newest version of each entity, writes Parquet partitioned by domain
and date, reconciles the output with its input, and answers questions such as
the total transaction amount per currency. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
