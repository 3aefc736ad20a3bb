"""Account status over time, and an audit of the curated table against its log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.functions.event_time import date_parts, event_time
from eventide.operators.dedup import keep_latest
from eventide.plans.sql_parts import EVENT_TIME_SQL, KEPT_EVENTS_CTE
from eventide.plans.tables import event_log, table
from eventide.schema import CURATED_COLUMNS

KEY = ["domain", "event_type", "_id"]


def status_changes(events: DataFrame) -> DataFrame:
    """(account_id, status, reason, valid_from): one row per account and event time, the greatest event id and payload winning."""
    changes = events.where("domain = 'account' AND event_type = 'account-status-change' AND data.id IS NOT NULL")
    timed = changes.select(F.col("data.id").alias("account_id"), event_time().alias("valid_from"), "event_id", "data").where("valid_from IS NOT NULL")
    kept = keep_latest(timed, keys=["account_id", "valid_from"], order=["event_id", "data"])
    return kept.select("account_id", F.col("data.new_status").alias("status"), F.col("data.reason").alias("reason"), "valid_from")


def account_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's statuses as periods without gaps.

    A period ends with the account's next change. It is looked up within the
    month first, then among the months' first changes, so no task sorts all changes of a busy account.
    """
    changes = status_changes(event_log(spark, data_dir)).withColumn("month", F.date_trunc("month", F.col("valid_from").cast("date")).cast("date"))
    months = changes.groupBy("account_id", "month").agg(F.min("valid_from").alias("first"))
    months = months.select("account_id", "month", F.lead("first").over(W.partitionBy("account_id").orderBy("month")).alias("later"))
    following = F.lead("valid_from").over(W.partitionBy("account_id", "month").orderBy("valid_from"))
    return changes.withColumn("following", following).join(months, ["account_id", "month"]).select(
        "account_id", "status", "reason", "valid_from", F.coalesce("following", "later").alias("valid_to")
    )


def transactions_with_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each transaction with the status that both accounts had at its time."""
    log = event_log(spark, data_dir)
    kept = keep_latest(log).where("domain = 'transaction'").select("event_type", F.col("data.id").alias("transaction_id"), "event_id", "timestamp", "data")
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"data.account_{s}_id").alias("account_id")) for s in ("orig", "dest")]))
    asked = kept.select("event_type", "transaction_id", event_time().alias("at"), sides.alias("s")).select("event_type", "transaction_id", "at", "s.*").where("at IS NOT NULL AND account_id IS NOT NULL")
    changed = status_changes(log).select("account_id", F.col("valid_from").alias("at"), F.struct("status").alias("known"))
    # changes and questions in one order of time, a change before a question of the same second; month by month, as above
    line = changed.unionByName(asked, allowMissingColumns=True).withColumn("month", F.date_trunc("month", F.col("at").cast("date")).cast("date"))
    months = line.groupBy("account_id", "month").agg(F.max(F.when(F.col("known").isNotNull(), F.struct("at", "known"))).alias("last"))
    before = W.partitionBy("account_id").orderBy("month").rowsBetween(W.unboundedPreceding, -1)
    months = months.select("account_id", "month", F.last("last.known", ignorenulls=True).over(before).alias("earlier"))
    so_far = W.partitionBy("account_id", "month").orderBy("at", F.col("side").isNotNull()).rowsBetween(W.unboundedPreceding, 0)
    answered = line.withColumn("current", F.last("known", ignorenulls=True).over(so_far)).where("side IS NOT NULL").join(months, ["account_id", "month"])
    status = lambda side: F.max(F.when(F.col("side") == side, F.coalesce("current", "earlier").getField("status"))).alias(f"{side}_status")
    statuses = answered.groupBy("event_type", "transaction_id").agg(status("orig"), status("dest"))
    same = kept.event_type.eqNullSafe(statuses.event_type) & kept.transaction_id.eqNullSafe(statuses.transaction_id)
    data = lambda name: kept.data[name].alias(name)
    return kept.join(statuses, same, "left").select(
        kept.event_type, kept.transaction_id, "event_id", "timestamp", data("account_orig_id"), "orig_status", data("account_dest_id"), "dest_status", data("amount"), data("currency")
    )


def audit_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings on single rows of the curated table: duplicate, misfiled,
    outdated, unsourced; and missing rows. None if it equals a fresh curation."""
    log = event_log(spark, data_dir)
    stored = table(spark, data_dir, "curated_events").select(*CURATED_COLUMNS, F.col("data.id").alias("_id"))
    rank = F.struct(event_time().alias("t"), F.col("event_id").alias("e"), F.col("data").alias("d"))
    newest = keep_latest(log).withColumn("_id", F.col("data.id"))
    same = lambda a, b, names: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names]
    report = lambda rows, finding: rows.select(F.lit(finding).alias("finding"), "domain", "event_type", F.col("_id").alias("entity_id"), "event_id", "timestamp")

    copies = stored.groupBy(*KEY).count().where("count > 1")
    duplicate = stored.alias("s").join(copies.alias("c"), same("s", "c", KEY), "left_semi")
    misfiled = stored.where(~(F.struct("year", "month", "day").eqNullSafe(F.struct(*[c.alias(k) for k, c in date_parts("timestamp").items()]))))
    ranked = newest.select(*KEY, rank.alias("newest"))
    outdated = stored.withColumn("own", rank).alias("s").join(ranked.alias("n"), [*same("s", "n", KEY), F.col("n.newest") > F.col("s.own")], "left_semi")
    unsourced = stored.alias("s").join(log.alias("l"), same("s", "l", ["event_id", "timestamp", "domain", "event_type", "data"]), "left_anti")
    missing = newest.alias("n").join(stored.alias("s"), same("n", "s", KEY), "left_anti")
    found = {"duplicate": duplicate, "misfiled": misfiled, "outdated": outdated, "unsourced": unsourced, "missing": missing}
    first, *rest = [report(rows, finding) for finding, rows in found.items()]
    for rows in rest:
        first = first.unionAll(rows)
    return first


TEXT_FIELDS = ["event_id", "timestamp", "domain", "event_type", "data.currency", "data.new_status", "data.old_status", "data.reason"]


def profile_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max of the text fields before and after curation."""

    def profile(rows: DataFrame, stage: str) -> DataFrame:
        summary = [F.struct(F.lit(f.split(".")[-1]).alias("field"), F.count(f).alias("count"), F.min(f).alias("min"), F.max(f).alias("max")) for f in TEXT_FIELDS]
        return rows.agg(F.array(*summary).alias("found")).select(F.lit(stage).alias("stage"), F.inline("found"))

    log = event_log(spark, data_dir)
    return profile(log, "source").unionAll(profile(keep_latest(log), "curated"))


ACCOUNT_STATUS_HISTORY_SQL = f"""WITH c AS (
  SELECT data.id AS account_id, data.new_status AS status, data.reason AS reason, {EVENT_TIME_SQL} AS valid_from, event_id, data
  FROM event_log WHERE domain = 'account' AND event_type = 'account-status-change' AND data.id IS NOT NULL),
k AS (SELECT * FROM c WHERE valid_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_id, valid_from ORDER BY event_id DESC, data DESC NULLS LAST) = 1)
SELECT account_id, status, reason, valid_from, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to FROM k"""

TRANSACTIONS_WITH_ACCOUNT_STATUS_SQL = f"""WITH h AS ({ACCOUNT_STATUS_HISTORY_SQL}), {KEPT_EVENTS_CTE}
SELECT t.event_type, t.data.id, t.event_id, t.timestamp, t.data.account_orig_id, o.status, t.data.account_dest_id, d.status, t.data.amount, t.data.currency
FROM kept t
LEFT JOIN h o ON t.data.account_orig_id = o.account_id AND o.valid_from <= t.et AND (o.valid_to > t.et OR o.valid_to IS NULL)
LEFT JOIN h d ON t.data.account_dest_id = d.account_id AND d.valid_from <= t.et AND (d.valid_to > t.et OR d.valid_to IS NULL)
WHERE t.domain = 'transaction'"""

PROFILE_TEXT_FIELDS_SQL = f"WITH {KEPT_EVENTS_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{stage}', '{f.split('.')[-1]}', count({f}), min({f}), max({f}) FROM {rows}" for stage, rows in (("source", "event_log"), ("curated", "kept")) for f in TEXT_FIELDS
)

AUDIT_CURATED_TABLE_SQL = f"""WITH {KEPT_EVENTS_CTE},
s AS (SELECT *, {EVENT_TIME_SQL} AS et FROM curated_events),
paired AS (SELECT s.*, k.et AS k_et, k.event_id AS k_event, k.data AS k_data, k.rn AS known FROM s LEFT JOIN (SELECT *, 1 AS rn FROM kept) k
  ON s.domain IS NOT DISTINCT FROM k.domain AND s.event_type IS NOT DISTINCT FROM k.event_type AND s.data.id IS NOT DISTINCT FROM k.data.id)
SELECT 'duplicate', domain, event_type, data.id, event_id, timestamp FROM s QUALIFY count(*) OVER (PARTITION BY domain, event_type, data.id) > 1
UNION ALL SELECT 'misfiled', domain, event_type, data.id, event_id, timestamp FROM s
  WHERE year IS DISTINCT FROM year(et) OR month IS DISTINCT FROM month(et) OR day IS DISTINCT FROM day(et)
UNION ALL SELECT 'outdated', domain, event_type, data.id, event_id, timestamp FROM paired WHERE known = 1 AND (
  coalesce(k_et, TIMESTAMP '0001-01-01') > coalesce(et, TIMESTAMP '0001-01-01') OR k_et IS NOT DISTINCT FROM et AND (
  k_event > event_id OR k_event = event_id AND (data IS NULL AND k_data IS NOT NULL OR k_data > data)))
UNION ALL SELECT 'unsourced', domain, event_type, data.id, event_id, timestamp FROM s WHERE NOT EXISTS (
  SELECT 1 FROM event_log l WHERE l.event_id IS NOT DISTINCT FROM s.event_id AND l.timestamp IS NOT DISTINCT FROM s.timestamp
  AND l.domain IS NOT DISTINCT FROM s.domain AND l.event_type IS NOT DISTINCT FROM s.event_type AND l.data IS NOT DISTINCT FROM s.data)
UNION ALL SELECT 'missing', domain, event_type, data.id, event_id, timestamp FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.domain IS NOT DISTINCT FROM k.domain AND s.event_type IS NOT DISTINCT FROM k.event_type AND s.data.id IS NOT DISTINCT FROM k.data.id)"""
