"""Curation of a whole landing folder, given by its path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.merge import written
from eventide.plans.curation import CurationResult, curate
from eventide.plans.landed_arrays import field_types
from eventide.schema import ENVELOPE
from eventide.sources.json_arrays import array_elements, arrays_of_lines, classify_files
from eventide.sources.json_lines import classify_lines, parsed_objects, quarantined, valid_events
from eventide.sources.parquet_table import refuse_overlap


@dataclass
class FolderCuration:
    """The curated table with its checks; what was set aside (file_name,
    position, reason, field, body); and the folder's fields with their types."""

    result: CurationResult
    set_aside: DataFrame
    fields: DataFrame


def read_texts(spark: SparkSession, folder: str, suffix: str, whole: bool) -> DataFrame:
    """(file_name, split, row, body) of a folder's files with a suffix: one row
    per file, or one per line. ``split`` and ``row`` tell lines of one file apart, in order."""
    if not spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path").limit(1).count():
        return spark.range(0).selectExpr("string(id) file_name", "id split", "id row", "string(id) body")
    texts = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder, wholetext=whole, lineSep=None if whole else "\n")
    return texts.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("body"))


def line_numbers(lines: DataFrame, marked: DataFrame) -> DataFrame:
    """``marked`` lines with their ``position`` in the file, from 1. Only the
    parts of files are counted and put in order, not their lines."""
    parts = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return marked.join(parts.select("file_name", "split", "first", before.alias("before")), ["file_name", "split"]).withColumn("position", F.col("before") + F.col("row") - F.col("first") + 1)


def array_events(spark: SparkSession, folder: str) -> DataFrame:
    """file_name and the valid events of every whole '.json' file, for folders
    with arrays too large for one task: a file over many lines is read by as many tasks as it has splits."""
    arrays = arrays_of_lines(read_texts(spark, folder, ".json", whole=False))
    return valid_events(classify_lines(array_elements(arrays, ["file_name"])), ["file_name"])


def curate_folder(spark: SparkSession, folder: str, output: str, quarantine: str) -> FolderCuration:
    """Curate every '.json' file (one JSON array) and '.jsonl' file (one JSON
    object a line) of ``folder`` together into the table at ``output``.

    Broken, blank and empty files never stop the job. What is not a valid event
    is written below ``quarantine`` and returned: whole files that are no array
    (position null), and single elements and lines with their place in the file,
    counted from 1. Blank lines are passed over. Fails if no valid event is left.

    Every text is parsed once; what was found is stored for the later steps.
    """
    texts = read_texts(spark, folder, ".json", whole=True)
    lines = read_texts(spark, folder, ".jsonl", whole=False)
    refuse_overlap(texts.select("body").unionAll(lines.select("body")), output)
    files = classify_files(texts)
    found = lambda rows: rows.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).drop("_trimmed")
    elements = written(found(classify_lines(array_elements(files, ["file_name"], place="position"))), "parsed-elements")
    parsed = written(found(classify_lines(lines)), "parsed-lines")
    columns = ["file_name", "position", "reason", "field", "body"]
    bad_files = files.where("reason IS NOT NULL").select("file_name", F.lit(None).cast("long").alias("position"), "reason", F.lit(None).cast("string").alias("field"), "body")
    bad_elements = quarantined(elements, ["file_name", "position"]).select(*columns)
    bad_lines = line_numbers(lines, quarantined(parsed, ["file_name", "split", "row"])).select(*columns)
    bad_files.unionAll(bad_elements).unionAll(bad_lines).write.parquet(quarantine)

    events = valid_events(elements, []).unionByName(valid_events(parsed, [])).select(*ENVELOPE)
    objects = parsed_objects(elements, ["file_name"]).unionByName(parsed_objects(parsed, ["file_name"]))
    return FolderCuration(curate(spark, events, output), spark.read.parquet(quarantine), field_types(objects, "file_name"))
