"""Account statements, and monthly totals as first reported and as they stand now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.event_time import event_time
from eventide.operators.dedup import default_order, keep_latest
from eventide.operators.prefix_sums import running_totals, summed
from eventide.plans.money import kept_transactions
from eventide.plans.sql_parts import EVENT_TIME_SQL, KEPT_EVENTS_CTE, VERSION_ORDER_SQL
from eventide.plans.stored_table import exact_amount
from eventide.plans.tables import event_log


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment sent ('debit', negative) or received ('credit') by an
    account, in order of time, with the balance per currency after it.

    Balances are running totals over days, so no task sorts all payments of a busy account.
    """
    booked = kept_transactions(spark, data_dir).select(event_time().alias("booked_at"), "event_type", F.col("data.id").alias("transaction_id"), F.col("data.currency").alias("currency"), exact_amount("data.amount").alias("paid"), "data")
    sides = [F.struct(F.lit(k).alias("credit"), F.col(f"data.account_{c}_id").alias("account_id")) for k, c in enumerate(("orig", "dest"))]
    entries = booked.select("*", F.inline(F.array(*sides))).where("account_id IS NOT NULL")
    signed = entries.withColumns({"amount": F.when(F.col("credit") == 1, F.col("paid")).otherwise(-F.col("paid")).cast("decimal(38,6)"), "_day": F.to_date("booked_at")}).drop("data")
    balanced = running_totals(signed, ["account_id", "currency"], ["_day"], ["booked_at", "event_type", "transaction_id", "credit"], {"balance": summed("amount")}, inclusive=True)
    side = F.when(F.col("credit") == 1, "credit").otherwise("debit")
    return balanced.select("account_id", "currency", "booked_at", "event_type", "transaction_id", side.alias("side"), "amount", F.col("balance").cast("decimal(38,6)").alias("balance"))


ACCOUNT_STATEMENTS_SQL = f"""WITH {KEPT_EVENTS_CTE},
t AS (SELECT et, event_type, data.id AS id, data.currency AS currency, data.account_orig_id AS o, data.account_dest_id AS d,
             CAST(CAST(data.amount AS VARCHAR) AS DECIMAL(38, 6)) AS a FROM kept WHERE domain = 'transaction'),
e AS (SELECT o AS account_id, currency, et, event_type, id, 0 AS credit, -a AS amount FROM t WHERE o IS NOT NULL
      UNION ALL SELECT d, currency, et, event_type, id, 1, a FROM t WHERE d IS NOT NULL)
SELECT account_id, currency, et, event_type, id, CASE credit WHEN 1 THEN 'credit' ELSE 'debit' END, amount,
       coalesce(sum(amount) OVER (PARTITION BY account_id, currency ORDER BY et NULLS FIRST, event_type NULLS FIRST, id NULLS FIRST, credit
                                  ROWS UNBOUNDED PRECEDING), 0)
FROM e"""


def restated_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction totals per month and currency, as they stood when the month closed and as they stand now.

    The version of a transaction that stood at a month's close is the newest
    of those that had landed. Only versions dated in that month or later can be
    it or hide it, so each version is weighed against the months in which it can
    matter, mostly one, and one grouped maximum per transaction and month decides.
    """
    log = event_log(spark, data_dir, "received_at").where("domain = 'transaction'").withColumn("at", event_time()).where("at IS NOT NULL")
    month = lambda t: F.trunc(F.to_date(t), "month")
    log = log.withColumns({"own_month": month("at"), "landed": month("received_at")})
    # months closed after the event landed, up to its own
    open_months = F.when(F.col("landed") <= F.col("own_month"), F.sequence("landed", "own_month", F.expr("interval 1 month")))
    weighed = log.select("*", F.explode(open_months).alias("month")).drop("received_at", "landed", "at")
    stood = keep_latest(weighed, ["domain", "event_type", F.col("data.id"), "month"], default_order()).where("own_month = month")
    now = keep_latest(log.drop("received_at", "landed", "at")).withColumn("month", F.col("own_month"))
    both = stood.select("month", "data", F.lit("reported").alias("state")).unionByName(now.select("month", "data", F.lit("current").alias("state")))
    part = lambda state, value: F.when(F.col("state") == state, value)
    totals = [t for s in ("reported", "current") for t in (F.count(part(s, 1)).alias(f"{s}_transactions"), F.sum(part(s, F.col("data.amount"))).alias(f"{s}_amount"))]
    return both.groupBy("month", F.col("data.currency").alias("currency")).agg(*totals)


RESTATED_MONTH_TOTALS_SQL = f"""WITH log AS (SELECT *, {EVENT_TIME_SQL} AS et FROM event_log WHERE domain = 'transaction'),
months AS (SELECT DISTINCT CAST(date_trunc('month', et) AS DATE) AS month FROM log WHERE et IS NOT NULL),
stood AS (SELECT month, et, data FROM months JOIN log ON received_at < month + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY month, event_type, data.id ORDER BY {VERSION_ORDER_SQL}) = 1),
now AS (SELECT CAST(date_trunc('month', et) AS DATE) AS month, data FROM
        (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY event_type, data.id ORDER BY {VERSION_ORDER_SQL}) = 1) WHERE et IS NOT NULL),
both_ AS (SELECT month, data, 1 AS r FROM stood WHERE date_trunc('month', et) = month UNION ALL SELECT month, data, 0 FROM now)
SELECT month, data.currency, count(CASE WHEN r = 1 THEN 1 END), sum(CASE WHEN r = 1 THEN data.amount END),
       count(CASE WHEN r = 0 THEN 1 END), sum(CASE WHEN r = 0 THEN data.amount END)
FROM both_ GROUP BY ALL"""
