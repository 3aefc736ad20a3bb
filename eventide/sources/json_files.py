"""Landed event files: JSON arrays of events, one file per producer batch.

A landed file is one JSON array (not JSON Lines). Reading uses Spark's
multi-line JSON reader with the fixed event schema, so there is no inference
pass; the file name of each row comes from the scan's file metadata.
Writing produces one uniquely named array file per group of rows, appended
to the landing folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schema import ENVELOPE, EVENT_SCHEMA


def read_json_events(
    spark: SparkSession,
    path: str,
    schema: T.StructType = EVENT_SCHEMA,
    mode: str = "FAILFAST",
    with_source: bool = True,
) -> DataFrame:
    """Rows of every JSON-array file under ``path``, one per array element.

    ``FAILFAST`` is the default because the permissive mode turns a truncated
    file into a single null row and silently loses its events. Each file is
    one task (an array cannot be split), so files should stay bounded in size.
    """
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", mode)
        .json(path)
    )
    cols = [F.col(f.name) for f in schema.fields]
    if with_source:
        cols.append(F.col("_metadata.file_name").alias("source_file"))
    return df.select(*cols)


def landing_name(now: dt.datetime | None = None) -> str:
    """A unique landed-file name: ``events_<uuid>_<yyyyMMddHHmmss>.json``."""
    now = now or dt.datetime.now()
    return f"events_{uuid.uuid4()}_{now:%Y%m%d%H%M%S}.json"


def write_json_batches(
    df: DataFrame,
    path: str,
    group: str = "source_file",
    columns: list[str] | None = None,
    name_by_group: bool = False,
    scratch: str | None = None,
) -> list[str]:
    """Append one JSON-array file per ``group`` value to the folder ``path``.

    Each group's rows are framed as array elements (``[`` before the first,
    ``,`` before the others, ``]`` after the last) by a window over the group,
    then written as text partitioned by the group, so one task streams each
    group into one file without building it in memory. The files are then
    moved into ``path`` under fresh unique names (or the group value with
    ``name_by_group``); an existing file is never overwritten or deleted.
    Returns the names written.
    """
    spark = df.sparkSession
    columns = columns or ENVELOPE
    elem = F.to_json(F.struct(*[F.col(c) for c in columns]))
    w = Window.partitionBy("_g").orderBy("_e")
    framed = (
        df.select(F.col(group).alias("_g"), elem.alias("_e"))
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
        .select(
            "_g",
            F.concat(
                F.when(F.col("_first"), F.lit("[")).otherwise(F.lit(",")),
                F.col("_e"),
                F.when(F.col("_last"), F.lit("]")).otherwise(F.lit("")),
            ).alias("value"),
        )
    )
    staging = scratch or f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    framed.write.partitionBy("_g").text(staging)

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(conf)
    fs.mkdirs(Path(path))
    moves = []
    for status in fs.globStatus(Path(f"{staging}/_g=*/part-*")) or []:
        value = unquote(str(status.getPath().getParent().getName())[len("_g=") :])
        moves.append((status.getPath(), value if name_by_group else landing_name()))
    taken = [name for _, name in moves if name_by_group and fs.exists(Path(f"{path.rstrip('/')}/{name}"))]
    if taken:  # before the first move, so a refused set leaves nothing behind
        raise FileExistsError(f"landing files already exist: {taken[:5]}")

    def move(source, name: str) -> str:
        if not fs.rename(source, Path(f"{path.rstrip('/')}/{name}")):
            raise OSError(f"could not move {source} to {name}")
        return name

    with ThreadPoolExecutor(16) as pool:  # waiting for the file system, not for the driver
        written = list(pool.map(lambda m: move(*m), moves))
    fs.delete(Path(staging), True)
    return written
