"""Data-quality checks over sources and curated tables.

Each check returns a small DataFrame of result rows instead of asserting, so
a job can report every check at once; ``raise_on_failure`` turns failed rows
into an error. Counts are single aggregations and emptiness is a ``limit(1)``
probe, so no check reads more than it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schema import REQUIRED_COLUMNS, TRANSACTION_FIELDS

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.StringType()),
        T.StructField("expected", T.StringType()),
    ]
)


class CheckFailed(AssertionError):
    """Raised when a data-quality check does not pass."""


def check_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), CHECK_SCHEMA)


def raise_on_failure(results: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` listing every failed check; return ``results``."""
    failed = results.where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed("; ".join(f"{r['check']}: observed {r['observed']}, expected {r['expected']}" for r in failed))
    return results


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required top-level column names that ``df`` lacks (schema only)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, target: str = "source") -> DataFrame:
    """One row per required column: (target, column, present)."""
    present = set(df.columns)
    return df.sparkSession.createDataFrame(
        [(target, c, c in present) for c in required], "target string, column string, present boolean"
    )


def check_not_empty(targets: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame: (target, rows, passed = rows > 0).

    All counts run as one job: the per-target counts are unioned into one
    plan, each a map-side-combined count.
    """
    parts = [df.agg(F.lit(name).alias("target"), F.count(F.lit(1)).alias("rows")) for name, df in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("rows") > 0)


def check_payload(view: DataFrame, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Per required payload field of a flat view: present, rows, nulls, passed.

    One aggregation counts the rows and every field's nulls together.
    """
    present = set(view.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append((F.count_if(F.col(f).isNull()) if f in present else F.lit(None).cast("bigint")).alias(f"_n_{f}"))
    wide = view.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.lit(f in present).alias("present"),
                F.col("rows").alias("rows"),
                F.col(f"_n_{f}").cast("bigint").alias("nulls"),
            )
            for f in fields
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select(
        "e.field", "e.present", "e.rows", "e.nulls", (F.col("e.present") & (F.col("e.rows") > 0)).alias("passed")
    )


def check_rows_removed(per_key_counts: DataFrame, count_col: str = "_n") -> DataFrame:
    """One row: source_rows, curated_rows, passed = source above curated.

    Takes rows-per-key counts (one row per key) and derives both numbers in
    one aggregation: the source count is their sum, the curated count (one
    kept row per key) is their number.
    """
    return per_key_counts.agg(
        F.sum(count_col).cast("bigint").alias("source_rows"), F.count(F.lit(1)).alias("curated_rows")
    ).withColumn("passed", F.coalesce(F.col("source_rows"), F.lit(0)) > F.col("curated_rows"))


def reconcile(source_rows: int, curated_rows: int, superseded_rows: int, spark: SparkSession) -> DataFrame:
    """One row: the three counts, their difference and whether it is zero."""
    diff = source_rows - curated_rows - superseded_rows
    return spark.createDataFrame(
        [(source_rows, curated_rows, superseded_rows, diff, diff == 0)],
        "source_rows bigint, curated_rows bigint, superseded_rows bigint, difference bigint, passed boolean",
    )
