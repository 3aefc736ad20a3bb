"""The curated table on storage: Parquet partitioned by domain/year/month/day.

Writes never leave a mix of old and new rows: overwrite mode replaces the
whole table (static partition overwrite), because a newer version can move an
entity to another day and a per-partition overwrite would leave its old row
behind. ``rewrite_partitions`` is the narrower tool for changes: it replaces
exactly the folders for which it gets rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.prefix_sums import running_totals, summed
from eventide.schema import CURATED_COLUMNS, DATA_SCHEMA, PARTITION_COLUMNS

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("data", DATA_SCHEMA),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

DEFAULT_MAX_ROWS_PER_FILE = 1_000_000
#: Opening a folder takes as long as writing this share of a full file.
FOLDER_COST = 0.02
#: Lists of up to so many folders are sent to every task; longer ones are joined by a shuffle.
BROADCAST_FOLDERS = 200_000


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    p, fs = hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def refuse_overlap(df: DataFrame, output: str) -> None:
    """Raise if any input file of ``df`` lies inside ``output``: overwriting
    a table while reading it would destroy the input mid-job."""
    one_slash = lambda uri: re.sub(r"^(\w+):/+", r"\1:/", uri)
    out = one_slash(qualified(df.sparkSession, output)) + "/"
    inside = next((f for f in df.inputFiles() if one_slash(f).startswith(out)), None)
    if inside:
        raise ValueError(f"source file {inside} lies inside the output path {output}")


# --- folder names ---------------------------------------------------------------

#: A folder name cannot hold empty text, and Spark gives null this name.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def to_folder_text(value: Column) -> Column:
    """Text as it is stored in a folder name: '' becomes '~empty', and what
    could be taken for this or for null gets a '~' in front."""
    taken = value.startswith("~") | (value == NULL_FOLDER)
    return F.when(value == "", F.lit("~empty")).when(taken, F.concat(F.lit("~"), value)).otherwise(value)


def from_folder_text(name: Column) -> Column:
    return F.when(name == "~empty", F.lit("")).when(name.startswith("~"), F.substring(name, 2, 1 << 30)).otherwise(name)


def _with_texts(df: DataFrame, by: Sequence[str], change) -> DataFrame:
    return df.withColumns({c: change(F.col(c)) for c in by if isinstance(df.schema[c].dataType, T.StringType)})


def folder_key(by: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """One text for a row's folder; no two folders share it. Only the first
    of ``by`` may be free text."""
    return F.concat_ws("/", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in reversed(by)])


# --- writing --------------------------------------------------------------------


def cluster_for_write(df: DataFrame, by: Sequence[str] = PARTITION_COLUMNS, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Deal rows out so that each output folder becomes one file, and a folder
    above ``max_rows_per_file`` rows becomes ceil(rows / max) files.

    Folders are counted first; ``df`` should be cheap to read twice. By their
    sizes they are packed into tasks of about one full file each, so the number
    of tasks follows the data. Rows of a larger folder are numbered
    (``running_totals`` over slices of it, so no task holds the folder), and every
    ``max_rows_per_file`` of them go to a task of their own.
    """
    by, cols = list(by), df.columns
    cost = F.least("_rows", F.lit(max_rows_per_file)) + F.lit(max_rows_per_file * FOLDER_COST)
    # the list of folders is short: one row per domain and day
    packed = df.groupBy(*by).agg(F.count("*").alias("_rows")).withColumn("_files", F.ceil(F.col("_rows") / max_rows_per_file))
    before = F.coalesce(F.sum(cost).over(Window.orderBy("_rows", *by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    extra = F.coalesce(F.sum(F.col("_files") - 1).over(Window.orderBy("_rows", *by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    packed = packed.withColumn("_task", (F.floor(before / max_rows_per_file) + extra).cast("int"))
    found = packed.agg(F.count("*").alias("folders"), F.max("_files").alias("files"), F.max(F.col("_task") + F.col("_files")).alias("tasks")).first()
    if not found.folders:
        return df
    tasks = packed.select(F.struct(*by).alias("_folder"), "_files", "_task")
    rows = df.withColumn("_folder", F.struct(*by)).join(F.broadcast(tasks) if found.folders <= BROADCAST_FOLDERS else tasks, "_folder")
    whole = rows.where("_files = 1").select(*cols, "_task")
    if found.files > 1:
        split = rows.where("_files > 1").withColumn("_hash", F.xxhash64(*cols)).withColumn("_slice", F.pmod("_hash", F.lit(4096)))
        numbered = running_totals(split, by, ["_slice"], ["_hash", *[c for c in cols if c not in by]], {"_place": summed(F.lit(1))})
        whole = whole.unionAll(numbered.select(*cols, (F.col("_task") + F.floor(F.col("_place") / max_rows_per_file)).cast("int")))
    return whole.repartitionById(int(found.tasks), "_task").drop("_task")


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "errorifexists",
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
    cluster: bool = True,
    stored: bool = False,
    overwrite_only_written: bool = False,
) -> None:
    """Write ``df`` as Parquet under ``by``'s folders (``domain=x/year=2024/
    month=9/day=10``, numbers not zero-padded), one file per folder unless
    ``cluster`` is off or a folder exceeds ``max_rows_per_file`` rows.

    ``df`` is computed once and kept while it is counted and written, unless
    it is ``stored`` already. ``overwrite_only_written`` leaves folders without
    new rows as they are.
    """
    keep = cluster and not stored
    kept = df.persist() if keep else df
    try:
        rows = cluster_for_write(kept, by, max_rows_per_file) if cluster else kept
        (
            _with_texts(rows, by, to_folder_text)
            .write.mode(mode)
            .option("maxRecordsPerFile", max_rows_per_file)
            .option("compression", "zstd")
            .option("partitionOverwriteMode", "dynamic" if overwrite_only_written else "static")
            .partitionBy(*by)
            .parquet(path)
        )
    finally:
        if keep:
            kept.unpersist()


def overwrite_table(
    df: DataFrame,
    path: str,
    by: Sequence[str] = PARTITION_COLUMNS,
    required: Sequence[str] | None = None,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> None:
    """Replace the whole table at ``path`` with ``df``.

    The new data is checked first (it must have rows and the required
    columns, and must not be read from inside ``path``), because the old
    table is removed when the write starts. A stopped write leaves only
    uncommitted temporary files, which the next overwrite removes.
    """
    missing = [c for c in (required or []) if c not in df.columns]
    if missing:
        raise ValueError(f"refusing to overwrite {path}: new data lacks columns {missing}")
    refuse_overlap(df, path)
    kept = df.persist()
    try:
        if kept.isEmpty():
            raise ValueError(f"refusing to overwrite {path} with an empty table")
        write_partitioned(kept, path, by, mode="overwrite", max_rows_per_file=max_rows_per_file, stored=True)
    finally:
        kept.unpersist()


def rewrite_partitions(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Replace exactly the folders for which ``df``, a stored table, has rows;
    other folders are left as they were. Rows are written as they lie, so each
    file of ``df`` should hold whole folders."""
    write_partitioned(df, path, by, "overwrite", max_rows_per_file, cluster=False, overwrite_only_written=True)


# --- reading --------------------------------------------------------------------


def read_partitioned(spark: SparkSession, path: str, domain: str | None = None, schema: T.StructType = CURATED_SCHEMA, folders: Iterable[str] | None = None) -> DataFrame:
    """Read the partitioned table, partition values recovered from folder
    names with the table's types. With ``domain`` (exact and case-sensitive) or
    ``folders`` (as ``folder_key`` names them), only those folders are read."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    df = _with_texts(df, [c for c in PARTITION_COLUMNS if c in df.columns], from_folder_text)
    if domain is not None:
        df = df.where(F.col("domain") == F.lit(domain))
    if folders is not None:
        df = df.where(folder_key().isin(*folders))
    return df.select(*CURATED_COLUMNS) if list(schema.fieldNames()) == CURATED_COLUMNS else df


def folder_files(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files per folder of a partitioned table, as (folder, files),
    counted from file metadata of a scan of the table."""
    df = spark.read.schema(CURATED_SCHEMA).option("basePath", path).parquet(path)
    files = df.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("_f"))
    return _with_texts(files, PARTITION_COLUMNS, from_folder_text).groupBy(*PARTITION_COLUMNS).agg(F.count_distinct("_f").alias("files"))
