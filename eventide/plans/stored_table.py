"""Questions that the stored curated table answers from what is kept beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.reports import QUARTILES
from eventide.schema import PARTITION_COLUMNS
from eventide.sources.folder_facts import folder_facts


def compare_tables(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Per folder of two stored tables: rows in each, and whether it is 'new',
    'gone', 'changed' or the 'same'.

    Folders are compared by their number of rows and by checksums of these, so
    neither the order of rows nor their files matter, and no row is moved.
    """
    sides = [folder_facts(spark, path, "contents").select(F.struct(*PARTITION_COLUMNS).alias("folder"), F.struct("rows", "checksum", "second_checksum").alias(name)) for path, name in ((old_path, "old"), (new_path, "new"))]
    both = sides[0].join(sides[1], "folder", "full")  # nulls inside a struct equal each other
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.col("old") == F.col("new"), "same").otherwise("changed")
    rows = lambda side: F.coalesce(f"{side}.rows", F.lit(0)).alias(f"{side}_rows")
    return both.select("folder.*", rows("old"), rows("new"), change.alias("change"))


def amount_profile(spark: SparkSession, path: str, by: tuple[str, ...] = ("year", "month", "currency"), where: str = "true") -> DataFrame:
    """Number, mean, extremes and quartiles of transaction amounts, from the
    summaries kept for each folder and currency. No row of the table is read.

    ``where`` picks folders by domain, year, month and day. Quartiles are amounts
    that occur, with a rank off by less than one hundredth of the group.
    """
    summaries = folder_facts(spark, path, "amounts").where(where)
    found = summaries.groupBy(*by).agg(
        F.sum("transactions").alias("transactions"), (F.sum("total") / F.sum("transactions")).alias("mean"), F.min("least").alias("min"), F.max("greatest").alias("max"), F.kll_merge_agg_double("summary").alias("summary")
    )
    quartiles = F.kll_sketch_get_quantile_double("summary", F.array(*map(F.lit, QUARTILES)))
    return found.withColumn("q", quartiles).select(*by, "transactions", "mean", "min", *[F.col("q")[i].alias(f"p{int(100 * q)}") for i, q in enumerate(QUARTILES)], "max")


def updated_totals(totals: DataFrame, feed: DataFrame) -> DataFrame:
    """Currency totals (currency, transactions, total_amount) after row changes.

    Each removed transaction takes its amount back out and each added one puts
    it in, so the table itself is not read. Amounts are summed as decimals, so
    many updates in a row give what one full sum gives.
    """
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    moved = feed.where("domain = 'transaction'").select(F.col("data.currency").alias("currency"), sign.alias("transactions"), (exact_amount("data.amount") * sign).cast("decimal(38,6)").alias("total_amount"))
    sums = totals.select("currency", "transactions", "total_amount").unionByName(moved).groupBy("currency").agg(F.sum("transactions").alias("transactions"), F.sum("total_amount").cast("decimal(38,6)").alias("total_amount"))
    return sums.where("transactions > 0")


def exact_amount(amount: str):
    """An amount as it is written, rounded half away from zero to six decimals."""
    return F.col(amount).cast("decimal(38,6)")


def stored_totals(rows: DataFrame) -> DataFrame:
    """Currency totals of curated rows, as ``updated_totals`` keeps them."""
    return updated_totals(rows.sparkSession.range(0).selectExpr("string(null) currency", "0L transactions", "cast(0 as decimal(38,6)) total_amount"), rows.select(F.lit("added").alias("change"), "domain", "data"))
