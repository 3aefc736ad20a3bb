"""Jobs over the landing folder: JSON Lines ingest, quarantine, schema
inference, writing landed files and reconciling the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.curation import curate
from eventide.plans.tables import event_log, table
from eventide.schema import ENVELOPE
from eventide.session import scratch_path
from eventide.sources.json_files import read_json_events, write_json_batches as write_batches
from eventide.sources.json_lines import classify_lines, parsed_objects, quarantined, valid_events

LINE_KEYS = ["file_name", "line_no"]


def event_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_text").select("file_name", "line_no", "body")


def ingest_event_text(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid events of the landed JSON Lines files; invalid non-blank lines are
    written to the folder ``quarantine``, or one below the session's checkpoint folder."""
    classified = classify_lines(event_text_lines(spark, data_dir))
    quarantined(classified, LINE_KEYS).write.parquet(quarantine or scratch_path(spark, "quarantine"))
    return valid_events(classified, LINE_KEYS)


# Valid lines, restated in DuckDB: one JSON object after trimming, with
# every present field of its schema kind.
_LINES_SQL = r"""lines AS (
  SELECT file_name, line_no, body, regexp_replace(body, '^\s+|\s+$', '', 'g') AS t FROM event_text),
parsed AS (
  SELECT *, CASE WHEN t <> '' AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM lines),
typed AS (
  SELECT *,
    CASE WHEN t = '' THEN NULL
         WHEN j IS NULL THEN 'malformed'
         WHEN json_type(j, '$.event_id') NOT IN ('VARCHAR', 'NULL') THEN 'event_id'
         WHEN json_type(j, '$.timestamp') NOT IN ('VARCHAR', 'NULL') THEN 'timestamp'
         WHEN json_type(j, '$.domain') NOT IN ('VARCHAR', 'NULL') THEN 'domain'
         WHEN json_type(j, '$.event_type') NOT IN ('VARCHAR', 'NULL') THEN 'event_type'
         WHEN json_type(j, '$.data') NOT IN ('OBJECT', 'NULL') THEN 'data'
         WHEN json_type(j, '$.data.account_dest_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'data.account_dest_id'
         WHEN json_type(j, '$.data.account_orig_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'data.account_orig_id'
         WHEN json_type(j, '$.data.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'data.amount'
         WHEN json_type(j, '$.data.currency') NOT IN ('VARCHAR', 'NULL') THEN 'data.currency'
         WHEN json_type(j, '$.data.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'data.id'
         WHEN json_type(j, '$.data.new_status') NOT IN ('VARCHAR', 'NULL') THEN 'data.new_status'
         WHEN json_type(j, '$.data.old_status') NOT IN ('VARCHAR', 'NULL') THEN 'data.old_status'
         WHEN json_type(j, '$.data.reason') NOT IN ('VARCHAR', 'NULL') THEN 'data.reason'
    END AS bad
  FROM parsed)"""

_EVENT_FROM_JSON_SQL = """json_extract_string(j, '$.event_id') AS event_id,
       json_extract_string(j, '$.timestamp') AS timestamp,
       json_extract_string(j, '$.domain') AS domain,
       json_extract_string(j, '$.event_type') AS event_type,
       CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN struct_pack(
         account_dest_id := CAST(json_extract(j, '$.data.account_dest_id') AS BIGINT),
         account_orig_id := CAST(json_extract(j, '$.data.account_orig_id') AS BIGINT),
         amount := CAST(json_extract(j, '$.data.amount') AS DOUBLE),
         currency := json_extract_string(j, '$.data.currency'),
         id := CAST(json_extract(j, '$.data.id') AS BIGINT),
         new_status := json_extract_string(j, '$.data.new_status'),
         old_status := json_extract_string(j, '$.data.old_status'),
         reason := json_extract_string(j, '$.data.reason')) END AS data"""

INGEST_EVENT_TEXT_SQL = f"""WITH {_LINES_SQL}
SELECT file_name, line_no, {_EVENT_FROM_JSON_SQL}
FROM typed WHERE t <> '' AND bad IS NULL"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are not valid events, with the reason and field."""
    return quarantined(classify_lines(event_text_lines(spark, data_dir)), LINE_KEYS)


QUARANTINE_BAD_LINES_SQL = f"""WITH {_LINES_SQL}
SELECT file_name, line_no, body, CASE WHEN bad = 'malformed' THEN 'malformed' ELSE 'wrong_type' END AS reason,
       CASE WHEN bad = 'malformed' THEN NULL ELSE bad END AS field
FROM typed WHERE bad IS NOT NULL"""


def curate_landed_json(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Whole job on raw JSON Lines: parse, quarantine bad lines (as
    ``ingest_event_text`` does), curate, write partitioned Parquet and
    reconcile; returns the stored table."""
    classified = classify_lines(event_text_lines(spark, data_dir))
    quarantined(classified, LINE_KEYS).write.parquet(quarantine or scratch_path(spark, "quarantine"))
    events = valid_events(classified, []).select(*ENVELOPE)
    return curate(spark, events, scratch_path(spark, "curated")).table


CURATE_LANDED_JSON_SQL = f"""WITH {_LINES_SQL},
valid AS (SELECT {_EVENT_FROM_JSON_SQL} FROM typed WHERE t <> '' AND bad IS NULL),
ranked AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|\\+\\d{{2}}:\\d{{2}})?')
     THEN try_strptime(regexp_extract(timestamp, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)', 1),
                       ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS et FROM valid),
kept AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY domain, event_type, data.id
         ORDER BY et DESC NULLS LAST, event_id DESC NULLS LAST, data DESC NULLS LAST, timestamp DESC NULLS LAST) = 1)
SELECT data, event_id, event_type, timestamp, domain,
       CAST(year(et) AS INTEGER) AS year, CAST(month(et) AS INTEGER) AS month, CAST(day(et) AS INTEGER) AS day
FROM kept"""


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema merging every payload shape seen in the landed lines.

    Each line that is exactly one JSON object is parsed once into a
    variant; ``schema_of_variant_agg`` merges the types seen at each path
    (an aggregation combined map-side), and the merged variant types are
    named as Spark columns: integers bigint, other numbers double,
    conflicting kinds string.
    """
    lines = parsed_objects(classify_lines(event_text_lines(spark, data_dir)))
    merged = spark.sql(
        """
        SELECT key AS field, schema_of_variant_agg(value) AS t
        FROM {lines}, LATERAL variant_explode(_v)
        GROUP BY key
        UNION ALL
        SELECT 'data.' || key AS field, schema_of_variant_agg(value) AS t
        FROM (SELECT variant_get(_v, '$.data') AS d FROM {lines}
              WHERE schema_of_variant(variant_get(_v, '$.data')) LIKE 'OBJECT%'),
             LATERAL variant_explode(d)
        GROUP BY key
        """,
        lines=lines,
    )
    t = F.col("t")
    kind = (
        F.when(F.col("field") == "data", F.lit("struct"))
        .when(t == "BIGINT", F.lit("bigint"))
        .when((t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), F.lit("double"))
        .when(t.startswith("OBJECT"), F.lit("struct"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    return merged.select("field", kind.alias("type"))


INFER_EVENT_SCHEMA_SQL = r"""WITH lines AS (SELECT regexp_replace(body, '^\s+|\s+$', '', 'g') AS t FROM event_text),
objs AS (SELECT t::JSON AS j FROM lines WHERE t <> '' AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
top AS (SELECT unnest(json_keys(j)) AS k, j FROM objs),
top_types AS (SELECT k AS field, json_type(j, '$."' || k || '"') AS ty FROM top),
dat AS (SELECT json_extract(j, '$.data') AS d FROM objs WHERE json_type(j, '$.data') = 'OBJECT'),
dk AS (SELECT unnest(json_keys(d)) AS k, d FROM dat),
data_types AS (SELECT 'data.' || k AS field, json_type(d, '$."' || k || '"') AS ty FROM dk),
alltypes AS (SELECT * FROM top_types UNION ALL SELECT * FROM data_types)
SELECT field,
  CASE WHEN field = 'data' THEN 'struct'
       WHEN count_if(ty <> 'NULL') = 0 THEN 'string'
       WHEN bool_and(ty IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bigint'
       WHEN bool_and(ty IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) THEN 'double'
       WHEN bool_and(ty IN ('OBJECT', 'NULL')) THEN 'struct'
       WHEN bool_and(ty IN ('BOOLEAN', 'NULL')) THEN 'boolean'
       ELSE 'string' END AS type
FROM alltypes GROUP BY field"""


def write_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log back out as one landed JSON-array file per source
    file into a fresh landing folder, then read the folder back."""
    landing = scratch_path(spark, "landing")
    write_batches(event_log(spark, data_dir, "source_file"), landing, group="source_file")
    return read_json_events(spark, landing, with_source=False)


WRITE_JSON_BATCHES_SQL = "SELECT event_id, timestamp, domain, event_type, data FROM event_log"


def file_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per JSON-array file, reconciling the landing listing with the
    parsed events: empty files show 0, unlisted files show listed = false."""
    listing = (
        table(spark, data_dir, "landing_files")
        .where(F.col("file_format") == "json_array")
        .select("file_name", "batch_no", "kind")
    )
    counts = (
        table(spark, data_dir, "event_log")
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    joined = listing.withColumn("_listed", F.lit(True)).join(counts, "file_name", "full_outer")
    return joined.select(
        "file_name",
        "batch_no",
        "kind",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
    )


FILE_EVENT_COUNTS_SQL = """WITH l AS (SELECT file_name, batch_no, kind FROM landing_files WHERE file_format = 'json_array'),
c AS (SELECT source_file AS file_name, count(*) AS events FROM event_log GROUP BY 1)
SELECT COALESCE(l.file_name, c.file_name) AS file_name, l.batch_no, l.kind,
       CAST(COALESCE(c.events, 0) AS BIGINT) AS events, l.file_name IS NOT NULL AS listed
FROM l FULL OUTER JOIN c ON l.file_name = c.file_name"""

