"""Jobs about entity versions: keep the newest, rank, count and size them.

Each job takes the Spark session and the folder holding the input tables.
Counting jobs never pick winners: a key with n rows keeps one and supersedes
n - 1 whichever wins, so they reduce to rows-per-key aggregations that Spark
combines map-side, and a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import entity_key
from eventide.operators import diagnostics
from eventide.operators.dedup import keep_latest, rank_versions, superseded, superseded_counts
from eventide.plans.sql_parts import EVENT_TIME_SQL, RANKED_EVENTS_CTE
from eventide.plans.tables import event_log


def _per_key(events: DataFrame) -> DataFrame:
    return events.groupBy(*entity_key()).agg(F.count(F.lit(1)).alias("_n"))


def keep_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each entity, whole row."""
    return keep_latest(event_log(spark, data_dir))


KEEP_LATEST_EVENTS_SQL = f"""WITH {RANKED_EVENTS_CTE}
SELECT event_id, timestamp, domain, event_type, data FROM ranked WHERE rn = 1"""


def rank_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its version number within its entity, newest = 1."""
    return rank_versions(event_log(spark, data_dir))


RANK_EVENT_VERSIONS_SQL = f"""WITH {RANKED_EVENTS_CTE}
SELECT event_id, timestamp, domain, event_type, data, CAST(rn AS INTEGER) AS row_number FROM ranked"""


def superseded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that keeping the newest version discards."""
    return superseded(event_log(spark, data_dir))


SUPERSEDED_EVENTS_SQL = f"""WITH {RANKED_EVENTS_CTE}
SELECT event_id, timestamp, domain, event_type, data FROM ranked WHERE rn > 1"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superseded rows per domain; domains without any are absent."""
    return superseded_counts(event_log(spark, data_dir), ["domain"])


DUPLICATE_REPORT_SQL = """SELECT domain, CAST(SUM(n - 1) AS BIGINT) AS count
FROM (SELECT domain, count(*) AS n FROM event_log GROUP BY domain, event_type, data.id)
GROUP BY domain HAVING SUM(n - 1) > 0"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the source, the curated set (one per key) and the rest."""
    totals = _per_key(event_log(spark, data_dir)).agg(
        F.sum("_n").cast("bigint").alias("source"), F.count(F.lit(1)).alias("curated")
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("set"), F.col("source").alias("rows")),
                F.struct(F.lit("curated").alias("set"), F.col("curated").alias("rows")),
                F.struct(F.lit("superseded").alias("set"), (F.col("source") - F.col("curated")).alias("rows")),
            )
        ).alias("r")
    ).select("r.set", "r.rows")


ROW_COUNTS_SQL = """WITH k AS (SELECT count(*) AS n FROM event_log GROUP BY domain, event_type, data.id),
t AS (SELECT CAST(SUM(n) AS BIGINT) AS source, CAST(count(*) AS BIGINT) AS curated FROM k)
SELECT 'source' AS set, source AS rows FROM t
UNION ALL SELECT 'curated', curated FROM t
UNION ALL SELECT 'superseded', source - curated FROM t"""


def count_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated (kept) rows per domain: the number of keys in each domain."""
    return _per_key(event_log(spark, data_dir)).groupBy("domain").agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_DOMAIN_SQL = """SELECT domain, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT domain, event_type, data.id FROM event_log) GROUP BY domain"""


def entity_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, how many keys have exactly n versions."""
    return diagnostics.entity_version_counts(event_log(spark, data_dir))


ENTITY_VERSION_COUNTS_SQL = """SELECT domain, versions, CAST(count(*) AS BIGINT) AS keys
FROM (SELECT domain, CAST(count(*) AS BIGINT) AS versions FROM event_log GROUP BY domain, event_type, data.id)
GROUP BY domain, versions"""


def busiest_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 keys with the most versions and their share of all rows."""
    return diagnostics.busiest_entity_keys(event_log(spark, data_dir), 20)


BUSIEST_ENTITY_KEYS_SQL = """SELECT domain, event_type, data.id AS entity_id, CAST(count(*) AS BIGINT) AS versions,
       count(*) / (SELECT count(*) FROM event_log) AS share
FROM event_log GROUP BY domain, event_type, data.id
ORDER BY versions DESC, domain ASC NULLS FIRST, event_type ASC NULLS FIRST, entity_id ASC NULLS FIRST
LIMIT 20"""


def approx_kept_keys_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per domain, from a fixed-size sketch."""
    return diagnostics.approx_keys_per_domain(event_log(spark, data_dir))


def check_rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows above curated rows (one per key)."""
    from eventide.operators.quality import check_rows_removed as check

    return check(_per_key(event_log(spark, data_dir)))


CHECK_ROWS_REMOVED_SQL = """SELECT CAST(SUM(n) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS curated_rows,
       SUM(n) > count(*) AS passed
FROM (SELECT count(*) AS n FROM event_log GROUP BY domain, event_type, data.id)"""


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the source, the curated set and its transaction view."""
    per_key = _per_key(event_log(spark, data_dir))
    t = per_key.agg(
        F.sum("_n").cast("bigint").alias("source"),
        F.count(F.lit(1)).alias("curated"),
        F.count_if(F.col("domain") == "transaction").alias("transactions"),
    )
    rows = t.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("target"), F.col(n).alias("rows")) for n in ["source", "curated", "transactions"]])
        ).alias("r")
    ).select("r.target", F.coalesce("r.rows", F.lit(0)).cast("bigint").alias("rows"))
    return rows.withColumn("passed", F.col("rows") > 0)


CHECK_NOT_EMPTY_SQL = """WITH k AS (SELECT domain, count(*) AS n FROM event_log GROUP BY domain, event_type, data.id)
SELECT 'source' AS target, CAST((SELECT count(*) FROM event_log) AS BIGINT) AS rows,
       (SELECT count(*) FROM event_log) > 0 AS passed
UNION ALL SELECT 'curated', CAST(count(*) AS BIGINT), count(*) > 0 FROM k
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT), count(*) > 0 FROM k WHERE domain = 'transaction'"""


def late_version_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that landed after a newer version of their entity had landed."""
    return diagnostics.late_version_arrivals(event_log(spark, data_dir, "source_file", "received_at"))


LATE_VERSION_ARRIVALS_SQL = f"""WITH e AS (
  SELECT event_id, domain, event_type, data.id AS entity_id, timestamp, received_at, {EVENT_TIME_SQL} AS et
  FROM event_log)
SELECT a.event_id, a.domain, a.event_type, a.entity_id, a.timestamp, a.received_at,
       (SELECT max(b.et) FROM e b
        WHERE b.domain IS NOT DISTINCT FROM a.domain AND b.event_type IS NOT DISTINCT FROM a.event_type
          AND b.entity_id IS NOT DISTINCT FROM a.entity_id AND b.received_at < a.received_at) AS newer_time
FROM e a
WHERE a.et IS NOT NULL AND EXISTS (
  SELECT 1 FROM e b
  WHERE b.domain IS NOT DISTINCT FROM a.domain AND b.event_type IS NOT DISTINCT FROM a.event_type
    AND b.entity_id IS NOT DISTINCT FROM a.entity_id AND b.received_at < a.received_at AND b.et > a.et)"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, how long events take to land: exact lag quantiles."""
    return diagnostics.arrival_lag_profile(event_log(spark, data_dir, "received_at"))


ARRIVAL_LAG_PROFILE_SQL = f"""WITH l AS (
  SELECT domain, date_diff('microsecond', {EVENT_TIME_SQL}, received_at) / 1000000.0 AS lag FROM event_log)
SELECT domain, CAST(count(*) AS BIGINT) AS events, CAST(count_if(lag < 0) AS BIGINT) AS stamped_after_landing,
       min(lag) AS min_lag_s, quantile_cont(lag, 0.5) AS p50_lag_s, quantile_cont(lag, 0.95) AS p95_lag_s,
       max(lag) AS max_lag_s
FROM l WHERE lag IS NOT NULL GROUP BY domain"""


__all__ = [
    "KEPT_EVENTS_CTE",
    "approx_kept_keys_per_domain",
    "arrival_lag_profile",
    "busiest_entity_keys",
    "check_not_empty",
    "check_rows_removed",
    "count_by_domain",
    "duplicate_report",
    "entity_version_counts",
    "keep_latest_events",
    "late_version_arrivals",
    "rank_event_versions",
    "row_counts",
    "superseded_events",
]
