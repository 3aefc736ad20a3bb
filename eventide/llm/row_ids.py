"""Operators that match rows by ``doc_id``, on tables whose ids are missing or repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path


def with_own_ids(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], id_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``operator(docs)``, where each row is a document of its own whatever its doc_id.

    Ids that are all there and all different serve as they are. Otherwise the
    operator sees a written copy of ``docs`` numbered in the order of doc_id,
    nulls last, and the numbers in ``id_columns`` of its result turn back
    into the ids they stand for.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    if ids.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return operator(docs)
    given = max(docs.columns, key=len) + "_"  # longer than every other name
    place = given + "_"
    # the place in the input spreads rows of one id over the sort's tasks
    ordered = docs.withColumn(place, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), place).drop(place)
    path = scratch_path(docs.sparkSession, "numbered-rows")
    ordered.withColumnRenamed("doc_id", given).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = operator(rows.select(*docs.columns, given))
    if given in found.columns:
        return found.drop("doc_id").withColumnRenamed(given, "doc_id").select(*[c for c in found.columns if c != given])
    names = found.columns
    for name in id_columns:
        found = found.join(rows.select(F.col("doc_id").alias(name), F.col(given).cast("long").alias(given)), name).drop(name).withColumnRenamed(given, name)
    return found.select(*names)
