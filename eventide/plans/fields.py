"""Row-level views and checks of raw events: ids, keys, times, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.event_time import date_parts, iso_timestamp
from eventide.functions.keys import event_key
from eventide.operators import diagnostics
from eventide.operators.dedup import keep_latest
from eventide.operators.views import filter_domain, flatten_payload, select_payload
from eventide.plans.sql_parts import EVENT_TIME_SQL, KEPT_EVENTS_CTE
from eventide.plans.tables import event_log, table

PAYLOAD_SQL = (
    "data.account_dest_id AS account_dest_id, data.account_orig_id AS account_orig_id, data.amount AS amount, "
    "data.currency AS currency, data.id AS id, data.new_status AS new_status, data.old_status AS old_status, "
    "data.reason AS reason"
)


def extract_entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope with the payload's entity id lifted to a column."""
    return event_log(spark, data_dir).select(
        "event_id", "timestamp", "domain", "event_type", F.col("data.id").alias("entity_id")
    )


EXTRACT_ENTITY_ID_SQL = "SELECT event_id, timestamp, domain, event_type, data.id AS entity_id FROM event_log"


def filter_domain_events(spark: SparkSession, data_dir: str, domain: str = "transaction") -> DataFrame:
    """Events of one domain, matched exactly."""
    return filter_domain(event_log(spark, data_dir), domain)


FILTER_DOMAIN_EVENTS_SQL = (
    "SELECT event_id, timestamp, domain, event_type, data FROM event_log WHERE domain = 'transaction'"
)


def select_transaction_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation view: envelope columns then all payload fields, for the
    newest version of each transaction."""
    kept = keep_latest(filter_domain(event_log(spark, data_dir), "transaction"))
    return select_payload(kept, ["domain", "event_id", "event_type", "timestamp"])


SELECT_TRANSACTION_PAYLOAD_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT domain, event_id, event_type, timestamp, {PAYLOAD_SQL} FROM kept WHERE domain = 'transaction'"""


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption view of the stored curated table's transactions."""
    curated = table(spark, data_dir, "curated_events")
    return flatten_payload(filter_domain(curated, "transaction"))


FLATTEN_TRANSACTIONS_SQL = f"""SELECT event_id, event_type, timestamp, domain, year, month, day, {PAYLOAD_SQL}
FROM curated_events WHERE domain = 'transaction'"""


def event_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single text grouping key (domain + event_type) and payload id."""
    return event_log(spark, data_dir, "source_file").select(
        "event_id", "source_file", event_key().alias("unique_event"), F.col("data.id").alias("domain_id")
    )


EVENT_KEY_COLUMN_SQL = """SELECT event_id, source_file, domain || event_type AS unique_event, data.id AS domain_id
FROM event_log"""


def domain_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose domain is not the prefix of their event type."""
    return diagnostics.domain_type_mismatch(event_log(spark, data_dir, "source_file"))


DOMAIN_TYPE_MISMATCH_SQL = """SELECT event_id, domain, event_type, expected_domain, source_file FROM (
  SELECT *, CASE WHEN event_type IS NULL THEN NULL
                 WHEN strpos(event_type, '-') = 0 THEN event_type
                 ELSE substr(event_type, 1, strpos(event_type, '-') - 1) END AS expected_domain
  FROM event_log)
WHERE domain IS DISTINCT FROM expected_domain"""


def iso_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times normalised to ISO text with whole seconds."""
    return event_log(spark, data_dir, "source_file").select(
        "event_id", "source_file", "timestamp", iso_timestamp("timestamp").alias("iso_time")
    )


ISO_EVENT_TIME_SQL = f"""SELECT event_id, source_file, timestamp, strftime({EVENT_TIME_SQL}, '%Y-%m-%dT%H:%M:%S') AS iso_time
FROM event_log"""


def add_event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year, month and day of each event's time."""
    parts = date_parts("timestamp")
    return event_log(spark, data_dir, "source_file").select(
        "event_id", "source_file", "timestamp", *[c.alias(n) for n, c in parts.items()]
    )


ADD_EVENT_DATE_PARTS_SQL = f"""SELECT event_id, source_file, timestamp,
       CAST(year({EVENT_TIME_SQL}) AS INTEGER) AS year, CAST(month({EVENT_TIME_SQL}) AS INTEGER) AS month,
       CAST(day({EVENT_TIME_SQL}) AS INTEGER) AS day
FROM event_log"""


def invalid_timestamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (domain, problem) whose time is missing or unreadable."""
    return diagnostics.invalid_timestamp_events(event_log(spark, data_dir))


INVALID_TIMESTAMP_EVENTS_SQL = f"""SELECT domain, problem, CAST(count(*) AS BIGINT) AS events FROM (
  SELECT domain, CASE WHEN timestamp IS NULL OR regexp_full_match(timestamp, '\\s*') THEN 'missing'
                      WHEN ({EVENT_TIME_SQL}) IS NULL THEN 'unreadable' END AS problem
  FROM event_log)
WHERE problem IS NOT NULL GROUP BY 1, 2"""


def null_key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without an entity id per (domain, event_type)."""
    return diagnostics.null_key_events(event_log(spark, data_dir))


NULL_KEY_EVENTS_SQL = """SELECT domain, event_type, CAST(count(*) AS BIGINT) AS missing_id,
       CAST(count_if(data IS NULL) AS BIGINT) AS missing_data
FROM event_log WHERE data.id IS NULL GROUP BY 1, 2"""


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids carried by different event contents."""
    return diagnostics.reused_event_ids(event_log(spark, data_dir, "source_file"))


REUSED_EVENT_IDS_SQL = """SELECT event_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(t := timestamp, d := domain, e := event_type, p := data)) AS BIGINT) AS contents,
       CAST(count(DISTINCT struct_pack(d := domain, e := event_type, i := data.id)) AS BIGINT) AS entities,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM event_log GROUP BY event_id
HAVING count(DISTINCT struct_pack(t := timestamp, d := domain, e := event_type, p := data)) >= 2"""


def exact_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event contents delivered more than once."""
    return diagnostics.exact_redeliveries(event_log(spark, data_dir, "source_file", "received_at"))


EXACT_REDELIVERIES_SQL = """SELECT event_id, timestamp, domain, event_type, data, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files, min(received_at) AS first_received
FROM event_log GROUP BY event_id, timestamp, domain, event_type, data HAVING count(*) > 1"""
