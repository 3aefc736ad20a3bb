"""Money questions answered from the newest version of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.event_time import event_date
from eventide.operators.accounts import account_flow_totals as flows
from eventide.operators.dedup import keep_latest
from eventide.operators.reports import total_by
from eventide.operators.views import filter_domain
from eventide.plans.sql_parts import KEPT_EVENTS_CTE
from eventide.plans.tables import event_log
from eventide.sources.parquet_table import read_partitioned

TRANSACTION = "transaction"


def kept_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest versions whose domain is exactly 'transaction'.

    Domain is part of the entity key, so filtering before the dedup keeps
    the same rows; it lets the filter reach the Parquet scan and keeps other
    domains out of the shuffle.
    """
    return keep_latest(filter_domain(event_log(spark, data_dir), TRANSACTION))


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per currency, currency text exactly as stored."""
    tx = kept_transactions(spark, data_dir)
    return total_by(tx.select(F.col("data.currency").alias("currency"), F.col("data.amount").alias("amount")))


CURRENCY_TOTALS_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT data.currency AS currency, SUM(data.amount) AS total_amount
FROM kept WHERE domain = 'transaction' GROUP BY 1"""


def currency_totals_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency totals summed exactly after rounding each amount to cents."""
    tx = kept_transactions(spark, data_dir)
    return total_by(
        tx.select(F.col("data.currency").alias("currency"), F.col("data.amount").alias("amount")), scale=2
    )


CURRENCY_TOTALS_DECIMAL_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT data.currency AS currency,
       CAST(SUM(CAST(CAST(data.amount AS VARCHAR) AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS total_amount
FROM kept WHERE domain = 'transaction' GROUP BY 1"""


def daily_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per (event day, currency) of newest transactions."""
    tx = kept_transactions(spark, data_dir)
    return tx.groupBy(event_date("timestamp").alias("event_date"), F.col("data.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("data.amount").alias("total_amount")
    )


DAILY_CURRENCY_TOTALS_SQL = f"""WITH {KEPT_EVENTS_CTE}
SELECT CAST(et AS DATE) AS event_date, data.currency AS currency, CAST(count(*) AS BIGINT) AS transactions,
       SUM(data.amount) AS total_amount
FROM kept WHERE domain = 'transaction' GROUP BY 1, 2"""


def account_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent and received per (account, currency)."""
    return flows(kept_transactions(spark, data_dir))


ACCOUNT_FLOW_TOTALS_SQL = f"""WITH {KEPT_EVENTS_CTE},
legs AS (
  SELECT data.account_orig_id AS account_id, data.currency AS currency, data.amount AS amount, true AS sent
  FROM kept WHERE domain = 'transaction' AND data.account_orig_id IS NOT NULL
  UNION ALL
  SELECT data.account_dest_id, data.currency, data.amount, false
  FROM kept WHERE domain = 'transaction' AND data.account_dest_id IS NOT NULL)
SELECT account_id, currency,
       COALESCE(SUM(CASE WHEN sent THEN amount END), 0.0) AS sent,
       COALESCE(SUM(CASE WHEN NOT sent THEN amount END), 0.0) AS received,
       CAST(count_if(sent) AS BIGINT) AS sent_count, CAST(count_if(NOT sent) AS BIGINT) AS received_count
FROM legs GROUP BY 1, 2"""


def totals_in_range(spark: SparkSession, table_path: str, start: str, end: str) -> DataFrame:
    """Currency totals of stored transactions dated ``start``..``end``.

    The date test uses only partition columns, so Spark prunes folders
    before listing files: only the range's day folders of the transaction
    domain are read.
    """
    df = read_partitioned(spark, table_path, domain=TRANSACTION)
    day = F.make_date("year", "month", "day")
    in_range = df.where(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return in_range.groupBy(F.col("data.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("data.amount").alias("total_amount")
    )


def totals_in_range_sql(start: str = "2023-01-01", end: str = "2023-03-31") -> str:
    return f"""SELECT data.currency AS currency, CAST(count(*) AS BIGINT) AS transactions, SUM(data.amount) AS total_amount
FROM curated_events
WHERE domain = 'transaction' AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  AND make_date(year, month, day) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY 1"""


CURRENCY_TOTALS_IN_RANGE_SQL = totals_in_range_sql()
