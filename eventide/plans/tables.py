"""Loading the input tables of a data folder.

Each table is one Parquet file or folder named after the table. Loaders
select only the columns a job needs, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schema import ENVELOPE


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Parsed landed events: the five envelope columns plus ``extra``."""
    return table(spark, data_dir, "event_log").select(*ENVELOPE, *extra)
