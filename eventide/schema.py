"""Event schema shared by every job.

An event is an envelope (event_id, timestamp, domain, event_type) around a
payload ``data`` whose shape depends on the event type. The payload struct
holds the fields of every variant, sorted by name and all nullable, so one
schema covers account status changes and transaction values alike.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields, sorted by name as schema inference produces them.
DATA_SCHEMA = T.StructType(
    [
        T.StructField("account_dest_id", T.LongType()),
        T.StructField("account_orig_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("old_status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Envelope column order of landed events.
ENVELOPE = ["event_id", "timestamp", "domain", "event_type", "data"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("data", DATA_SCHEMA),
    ]
)

# The five columns every source and every curated table must carry.
REQUIRED_COLUMNS = ["domain", "event_id", "event_type", "timestamp", "data"]

# Payload fields a transaction view must expose.
TRANSACTION_FIELDS = ["id", "account_orig_id", "account_dest_id", "amount", "currency"]

# Numeric payload fields that profiles describe.
NUMERIC_FIELDS = ["amount", "id", "account_orig_id", "account_dest_id"]

# Folder levels of the curated table, outermost first.
PARTITION_COLUMNS = ["domain", "year", "month", "day"]

# Column order of the curated table as read back from storage: stored
# columns in sorted order, then the partition columns recovered from paths.
CURATED_COLUMNS = ["data", "event_id", "event_type", "timestamp", "domain", "year", "month", "day"]

DATA_DDL = (
    "struct<account_dest_id:bigint,account_orig_id:bigint,amount:double,currency:string,"
    "id:bigint,new_status:string,old_status:string,reason:string>"
)
