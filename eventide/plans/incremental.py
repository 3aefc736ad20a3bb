"""Incremental curation: merge only files landed since the last commit.

A run lists the landing folder's JSON-array files, keeps those not yet
committed that landed at or before its cut-off, merges their events into the
curated table (``upsert``), and only then appends their names to a commit
log. A run stopped before committing is simply redone: the merge is
idempotent, so no file is applied twice and none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.event_time import local_time
from eventide.operators.merge import upsert
from eventide.sources.parquet_table import path_exists

COMMIT_SCHEMA = "file_name string, landed_at timestamp_ntz, run string"


def committed_files(spark: SparkSession, commit_log: str) -> DataFrame:
    if not path_exists(spark, commit_log):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commit_log)


def pending_files(spark: SparkSession, listing: DataFrame, commit_log: str, cutoff) -> DataFrame:
    """JSON-array files landed at or before ``cutoff`` and not committed."""
    candidates = listing.where((F.col("file_format") == "json_array") & (F.col("landed_at") <= local_time(cutoff)))
    return candidates.join(committed_files(spark, commit_log).select("file_name"), "file_name", "left_anti").select(
        "file_name", "landed_at"
    )


def run_once(
    spark: SparkSession,
    table_path: str,
    commit_log: str,
    listing: DataFrame,
    events: DataFrame,
    cutoff,
    run: str,
    stop_before_commit: bool = False,
    repair: bool = False,
) -> int:
    """One incremental run up to ``cutoff``; returns the files committed.

    ``events`` carries ``source_file``; only rows of pending files are
    merged (a semi-join on the file name). With ``stop_before_commit`` the
    run ends after the table write and before the commit, as a crash there
    would; the next run then redoes those files.
    """
    pending = pending_files(spark, listing, commit_log, cutoff).persist()
    try:
        if pending.isEmpty():
            return 0
        new_events = events.join(
            pending.select(F.col("file_name").alias("source_file")), "source_file", "left_semi"
        ).drop("source_file", "received_at")
        upsert(spark, table_path, new_events, repair)
        if stop_before_commit:
            return 0
        done = pending.withColumn("run", F.lit(run))
        done.write.mode("append").parquet(commit_log)
        return done.count()
    finally:
        pending.unpersist()
