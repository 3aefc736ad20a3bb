"""Facts about a partitioned table that are kept beside it, folder by folder.

Each kind of fact is a small table computed from the rows of single folders:
which entities and accounts a folder holds, a summary of its amounts, a
checksum of its content. A change to the table computes them anew for the
folders it rewrites only, under the number of the change. The facts of a folder
are those of the last change that touched it.

All of it lies in ``_facts`` inside the table's folder, which readers of the
table skip. Replacing the whole table removes it; it is then built again when
first asked for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schema import PARTITION_COLUMNS
from eventide.sources.parquet_table import hadoop_path, read_partitioned

#: Values that a quantile summary keeps; the error of a rank is well below 1 %.
SKETCH_SIZE = 800


def entities(rows: DataFrame) -> DataFrame:
    """The entity of every row."""
    return rows.select(*PARTITION_COLUMNS, "event_type", F.col("data.id").alias("id"))


def accounts(rows: DataFrame) -> DataFrame:
    """The accounts that a folder's rows name, each once."""
    holder = F.when((F.col("domain") == "account") | (F.col("event_type") == "account-status-change"), F.col("data.id"))
    named = F.explode(F.array(holder, F.col("data.account_orig_id"), F.col("data.account_dest_id"))).alias("account_id")
    return rows.select(*PARTITION_COLUMNS, named).where("account_id IS NOT NULL").distinct()


def amounts(rows: DataFrame) -> DataFrame:
    """Per currency, the transactions with an amount: number, sum, least, greatest and a quantile summary."""
    sums = rows.where("domain = 'transaction' AND data.amount IS NOT NULL").select(*PARTITION_COLUMNS, F.col("data.currency").alias("currency"), F.col("data.amount").alias("amount"))
    return sums.groupBy(*PARTITION_COLUMNS, "currency").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total"), F.min("amount").alias("least"), F.max("amount").alias("greatest"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("summary")
    )


def contents(rows: DataFrame) -> DataFrame:
    """Number of rows and two checksums that do not depend on their order or files."""
    fields = ["data", "event_id", "event_type", "timestamp"]
    # null and a value that hashes alike differ in the second list
    known = F.concat_ws("", *[F.col(c).isNull().cast("int") for c in ("data", "event_id", "event_type", "timestamp", *[f"data.{f.name}" for f in rows.schema["data"].dataType])])
    hashes = [F.xxhash64(F.lit(seed), *fields, known).cast("decimal(38,0)") for seed in (1, 2)]
    return rows.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows"), F.sum(hashes[0]).alias("checksum"), F.sum(hashes[1]).alias("second_checksum"))


KINDS: dict[str, Callable[[DataFrame], DataFrame]] = {"entities": entities, "accounts": accounts, "amounts": amounts, "contents": contents}


def change_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers in the names ``change=<number>`` below a folder."""
    path, fs = hadoop_path(spark, folder)
    return sorted(int(str(s.getPath().getName()).split("=")[1]) for s in fs.listStatus(path) if "=" in str(s.getPath().getName())) if fs.exists(path) else []


def last_change(spark: SparkSession, path: str) -> int:
    """The number of the table's last change; 0 if it has had none."""
    return max(change_numbers(spark, f"{path}/_changes"), default=0)


def folder_facts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The current facts of a kind about the table at ``path``; see ``KINDS``."""
    stored = f"{path}/_facts/{kind}"
    written = change_numbers(spark, stored)
    if not written:
        written = [last_change(spark, path)]
        KINDS[kind](read_partitioned(spark, path)).write.parquet(f"{stored}/change={written[0]}")
    facts = spark.read.option("basePath", stored).parquet(*[f"{stored}/change={n}" for n in written])
    if len(written) == 1:
        return facts.drop("change")
    changes = f"{path}/_changes"
    touched = spark.read.option("basePath", changes).parquet(*[f"{changes}/change={n}/folders" for n in written[1:]])
    latest = touched.groupBy(F.struct(*PARTITION_COLUMNS).alias("_folder")).agg(F.max("change").alias("_latest"))
    # nulls inside a struct equal each other
    found = facts.withColumn("_folder", F.struct(*PARTITION_COLUMNS)).join(latest, "_folder", "left")
    return found.where(F.col("change") == F.coalesce("_latest", F.lit(written[0]))).drop("_folder", "_latest", "change")


def renew_facts(spark: SparkSession, path: str, change: int, rows: DataFrame) -> None:
    """Compute the facts that the table keeps anew from ``rows``, all rows of
    the folders that the change rewrote. Doing so again changes nothing."""
    for kind, facts in KINDS.items():
        if change_numbers(spark, f"{path}/_facts/{kind}"):
            facts(rows).write.mode("overwrite").parquet(f"{path}/_facts/{kind}/change={change}")
