"""Curation: raw events to a checked, deduplicated, partitioned table.

``curate`` is the whole job. It reads the source once: the pass that
deduplicates also profiles the source (``observe``) and counts each key's
rows, and its result is persisted so the write, the duplicate report and
the curated profile reuse it. The stored table is then read back and
reconciled: source rows - stored rows must equal superseded rows, and every
folder must have the checksum of the rows that were meant for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.event_time import date_parts
from eventide.operators.dedup import keep_latest
from eventide.operators.quality import CHECK_SCHEMA, CheckFailed, check_payload, missing_columns, raise_on_failure
from eventide.operators.reports import (
    PROFILE_SCHEMA,
    long_values,
    observed_profile_metrics,
    profile_rows,
    profile_values,
)
from eventide.operators.views import filter_domain, select_payload
from eventide.schema import CURATED_COLUMNS, NUMERIC_FIELDS, REQUIRED_COLUMNS
from eventide.session import scratch_path
from eventide.sources.folder_facts import contents, folder_facts
from eventide.sources.parquet_table import (
    DEFAULT_MAX_ROWS_PER_FILE,
    folder_files,
    overwrite_table,
    read_partitioned,
    refuse_overlap,
    write_partitioned,
)
from eventide.plans.sql_parts import EVENT_TIME_SQL, KEPT_EVENTS_CTE
from eventide.plans.tables import event_log, table

PAYLOAD_PATHS = [f"data.{f}" for f in NUMERIC_FIELDS]


def dated(df: DataFrame) -> DataFrame:
    """Events with integer year, month and day of their event time, in the
    curated table's column order."""
    return df.withColumns(date_parts("timestamp")).select(*CURATED_COLUMNS)


def _flat_numeric(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(p).alias(f) for p, f in zip(PAYLOAD_PATHS, NUMERIC_FIELDS)])


@dataclass
class CurationResult:
    """What a curation run produced and observed."""

    path: str
    table: DataFrame
    checks: DataFrame
    duplicates: DataFrame
    source_profile: DataFrame
    curated_profile: DataFrame
    source_rows: int
    curated_rows: int
    superseded_rows: int


def curate(
    spark: SparkSession,
    events: DataFrame,
    output: str,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
    fail_on_check: bool = True,
) -> CurationResult:
    """Curate ``events`` into the partitioned table at ``output``.

    Fails before touching ``output`` if the source is empty, lacks a
    required column or is read from inside ``output``. Replaces the whole
    earlier table (static overwrite), so a rerun over the same input gives
    the same table and a key whose newest version moved to another day
    leaves no row behind.
    """
    missing = missing_columns(events, REQUIRED_COLUMNS)
    if missing:
        raise CheckFailed(f"source lacks required columns: {missing}")
    if events.isEmpty():
        raise CheckFailed("source is empty")

    source_obs = Observation("source_profile")
    flat_cols = [F.col(p).alias(f"_p_{f}") for p, f in zip(PAYLOAD_PATHS, NUMERIC_FIELDS)]
    observed = events.select(*REQUIRED_COLUMNS, *flat_cols).observe(
        source_obs, *observed_profile_metrics([f"_p_{f}" for f in NUMERIC_FIELDS])
    )
    per_key = keep_latest(observed.select(*events.columns), count_as="_n").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass: fills the cache, completes the source profile, and gives
        # keys and superseded rows per domain.
        per_domain = (
            per_key.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("keys"), F.sum(F.col("_n") - 1).cast("bigint").alias("count"))
            .collect()
        )
        metrics = source_obs.get
        superseded_rows = sum(int(r["count"]) for r in per_domain)
        source_rows = superseded_rows + sum(int(r["keys"]) for r in per_domain)

        curated = dated(per_key.drop("_n"))
        missing_new = missing_columns(curated, REQUIRED_COLUMNS)
        if missing_new:
            raise CheckFailed(f"curated rows lack columns: {missing_new}")
        refuse_overlap(events, output)
        write_partitioned(curated, output, mode="overwrite", max_rows_per_file=max_rows_per_file, stored=True)
        expected = contents(curated)
        written = folder_facts(spark, output, "contents")
        same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in expected.columns]
        altered = expected.alias("e").join(written.alias("w"), same("e", "w"), "left_anti").count()
        curated_rows = written.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        duplicates = spark.createDataFrame(
            [(r["domain"], r["count"]) for r in per_domain if r["count"] > 0], "domain string, count bigint"
        )
        source_profile = spark.createDataFrame(
            [(f, *rest) for f, *rest in profile_rows(metrics, [f"_p_{f}" for f in NUMERIC_FIELDS])], PROFILE_SCHEMA
        ).withColumn("field", F.regexp_replace("field", "^_p_", ""))
    finally:
        per_key.unpersist()

    stored = read_partitioned(spark, output)
    absent = missing_columns(stored, REQUIRED_COLUMNS)
    removed = source_rows - curated_rows
    difference = source_rows - curated_rows - superseded_rows
    checks = spark.createDataFrame(
        [
            ("not_empty", curated_rows > 0, str(curated_rows), "> 0"),
            ("columns", not absent, ",".join(absent), ""),
            ("rows_removed", removed > 0, str(removed), "> 0"),
            ("reconcile", difference == 0 and altered == 0, str(difference), "0"),
        ],
        CHECK_SCHEMA,
    )
    curated_profile = spark.createDataFrame(
        profile_values(
            long_values(stored.select(*[F.col(p).alias(f) for p, f in zip(PAYLOAD_PATHS, NUMERIC_FIELDS)]), NUMERIC_FIELDS),
            ["field"],
            [(f,) for f in NUMERIC_FIELDS],
        ).collect(),
        PROFILE_SCHEMA,
    )
    result = CurationResult(
        output, stored, checks, duplicates, source_profile, curated_profile, source_rows, curated_rows, superseded_rows
    )
    if fail_on_check:
        raise_on_failure(checks.where(F.col("check") != "rows_removed"))
    return result


def curate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the parsed event log into a new table; return it as stored."""
    return curate(spark, event_log(spark, data_dir), scratch_path(spark, "curated")).table


CURATED_TABLE_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT data, event_id, event_type, timestamp, domain,
       CAST(year(et) AS INTEGER) AS year, CAST(month(et) AS INTEGER) AS month, CAST(day(et) AS INTEGER) AS day
FROM kept"""


def validate_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, then report every check of the stored table; raise if any
    fails and print the curated profile."""
    result = curate(spark, event_log(spark, data_dir), scratch_path(spark, "curated"), fail_on_check=False)
    raise_on_failure(result.checks)
    result.curated_profile.show(truncate=False)
    return result.checks


VALIDATE_CURATED_TABLE_SQL = """WITH k AS (SELECT count(*) AS n FROM event_log GROUP BY domain, event_type, data.id),
c AS (SELECT CAST(SUM(n) AS BIGINT) AS source, CAST(count(*) AS BIGINT) AS curated, CAST(SUM(n - 1) AS BIGINT) AS sup FROM k)
SELECT 'not_empty' AS "check", curated > 0 AS passed, CAST(curated AS VARCHAR) AS observed, '> 0' AS expected FROM c
UNION ALL SELECT 'columns', true, '', '' FROM c
UNION ALL SELECT 'rows_removed', source - curated > 0, CAST(source - curated AS VARCHAR), '> 0' FROM c
UNION ALL SELECT 'reconcile', source - curated - sup = 0, CAST(source - curated - sup AS VARCHAR), '0' FROM c"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, then reconcile source, stored and superseded row counts."""
    r = curate(spark, event_log(spark, data_dir), scratch_path(spark, "curated"))
    diff = r.source_rows - r.curated_rows - r.superseded_rows
    return spark.createDataFrame(
        [(r.source_rows, r.curated_rows, r.superseded_rows, diff, diff == 0)],
        "source_rows bigint, curated_rows bigint, superseded_rows bigint, difference bigint, passed boolean",
    )


RECONCILE_COUNTS_SQL = """WITH k AS (SELECT count(*) AS n FROM event_log GROUP BY domain, event_type, data.id)
SELECT CAST(SUM(n) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS curated_rows,
       CAST(SUM(n - 1) AS BIGINT) AS superseded_rows, CAST(0 AS BIGINT) AS difference, true AS passed FROM k"""


def transaction_view_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, read the stored transaction domain as a flat view, require
    its payload fields and rows, and count it per domain."""
    r = curate(spark, event_log(spark, data_dir), scratch_path(spark, "curated"))
    stored = read_partitioned(spark, r.path, domain="transaction")
    view = select_payload(stored, ["domain", "event_id", "event_type", "timestamp"])
    raise_on_failure(
        check_payload(view).select(
            F.concat(F.lit("payload "), F.col("field")).alias("check"),
            F.col("passed"),
            F.col("rows").cast("string").alias("observed"),
            F.lit("present, > 0 rows").alias("expected"),
        )
    )
    return view.groupBy("domain").agg(F.count(F.lit(1)).alias("count"))


TRANSACTION_VIEW_CHECK_SQL = """SELECT domain, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT domain, event_type, data.id FROM event_log WHERE domain = 'transaction') GROUP BY domain"""


def _stage_values(spark: SparkSession, data_dir: str) -> DataFrame:
    events = event_log(spark, data_dir)
    source = long_values(_flat_numeric(events), NUMERIC_FIELDS, stage="source")
    curated = long_values(_flat_numeric(keep_latest(events)), NUMERIC_FIELDS, stage="curated")
    return source.unionByName(curated)


def _profile_events(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    expected = [(s, f) for s in ["source", "curated"] for f in NUMERIC_FIELDS]
    return profile_values(_stage_values(spark, data_dir), ["stage", "field"], expected, exact=exact)


def profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the numeric payload fields before and after curation."""
    return _profile_events(spark, data_dir, exact=True)


def profile_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate-quartile profile before and after curation."""
    return _profile_events(spark, data_dir, exact=False)


def _profile_sql() -> str:
    parts = []
    for stage, src in [("source", "event_log"), ("curated", "kept")]:
        for f in NUMERIC_FIELDS:
            v = f"CAST(data.{f} AS DOUBLE)"
            parts.append(
                f"SELECT '{stage}' AS stage, '{f}' AS field, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
                f"stddev_samp({v}) AS stddev, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
                f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {src}"
            )
    return f"WITH {KEPT_EVENTS_CTE}\n" + "\nUNION ALL ".join(parts)


PROFILE_EVENTS_SQL = _profile_sql()


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per output folder (domain, year, month, day) of the curated set."""
    kept = dated(keep_latest(event_log(spark, data_dir)))
    return kept.groupBy("domain", "year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


PARTITION_ROW_COUNTS_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT domain, CAST(year(et) AS INTEGER) AS year, CAST(month(et) AS INTEGER) AS month, CAST(day(et) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS rows
FROM kept GROUP BY 1, 2, 3, 4"""


def clustered_layout(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write the curated set clustered by folder; report rows and files per
    folder of what was written."""
    path = scratch_path(spark, "clustered")
    kept = dated(keep_latest(event_log(spark, data_dir)))
    write_partitioned(kept, path, max_rows_per_file=max_rows_per_file)
    stored = read_partitioned(spark, path)
    rows = stored.groupBy("domain", "year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    files = folder_files(spark, path)
    same_folder = (
        F.col("r.domain").eqNullSafe(F.col("f.domain"))
        & F.col("r.year").eqNullSafe(F.col("f.year"))
        & F.col("r.month").eqNullSafe(F.col("f.month"))
        & F.col("r.day").eqNullSafe(F.col("f.day"))
    )
    return (
        rows.alias("r")
        .join(files.alias("f"), same_folder)
        .select("r.domain", "r.year", "r.month", "r.day", "r.rows", "f.files")
    )


CLUSTER_FOR_WRITE_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT domain, CAST(year(et) AS INTEGER) AS year, CAST(month(et) AS INTEGER) AS month, CAST(day(et) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS files
FROM kept GROUP BY 1, 2, 3, 4"""


def write_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event (repeats kept) partitioned by domain and date and
    read the folder back."""
    path = scratch_path(spark, "events-by-day")
    write_partitioned(dated(event_log(spark, data_dir)), path)
    return read_partitioned(spark, path)


WRITE_PARTITIONED_EVENTS_SQL = f"""SELECT data, event_id, event_type, timestamp, domain,
       CAST(year({EVENT_TIME_SQL}) AS INTEGER) AS year, CAST(month({EVENT_TIME_SQL}) AS INTEGER) AS month,
       CAST(day({EVENT_TIME_SQL}) AS INTEGER) AS day
FROM event_log"""


def overwrite_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier curated table, then replace it completely with the
    curated set of the event log; read the location back."""
    path = scratch_path(spark, "overwritten")
    write_partitioned(table(spark, data_dir, "curated_events").select(*CURATED_COLUMNS), path)
    overwrite_table(dated(keep_latest(event_log(spark, data_dir))), path, required=REQUIRED_COLUMNS)
    return read_partitioned(spark, path)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five envelope columns in the source and the stored curated table."""
    from eventide.operators.quality import check_columns

    return check_columns(table(spark, data_dir, "event_log"), target="source").unionByName(
        check_columns(table(spark, data_dir, "curated_events"), target="curated")
    )


CHECK_REQUIRED_COLUMNS_SQL = """SELECT t.target, c.name AS "column", true AS present
FROM (VALUES ('source'), ('curated')) t(target),
     (VALUES ('domain'), ('event_id'), ('event_type'), ('timestamp'), ('data')) c(name)"""


def check_transaction_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields of the stored table's transaction view, with nulls."""
    curated = table(spark, data_dir, "curated_events")
    view = select_payload(filter_domain(curated, "transaction"), ["domain", "event_id", "event_type", "timestamp"])
    return check_payload(view)


CHECK_TRANSACTION_PAYLOAD_SQL = """WITH v AS (SELECT data FROM curated_events WHERE domain = 'transaction')
SELECT f.field, true AS present, CAST((SELECT count(*) FROM v) AS BIGINT) AS rows,
       CAST(CASE f.field WHEN 'id' THEN (SELECT count(*) FROM v WHERE data.id IS NULL)
                         WHEN 'account_orig_id' THEN (SELECT count(*) FROM v WHERE data.account_orig_id IS NULL)
                         WHEN 'account_dest_id' THEN (SELECT count(*) FROM v WHERE data.account_dest_id IS NULL)
                         WHEN 'amount' THEN (SELECT count(*) FROM v WHERE data.amount IS NULL)
                         ELSE (SELECT count(*) FROM v WHERE data.currency IS NULL) END AS BIGINT) AS nulls,
       (SELECT count(*) FROM v) > 0 AS passed
FROM (VALUES ('id'), ('account_orig_id'), ('account_dest_id'), ('amount'), ('currency')) f(field)"""
