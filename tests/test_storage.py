import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import canon
from eventide.functions.event_time import date_parts
from eventide.schema import CURATED_COLUMNS, ENVELOPE, EVENT_SCHEMA
from eventide.sources.json_files import read_json_events, write_json_batches
from eventide.sources.parquet_table import (
    cluster_for_write,
    folder_files,
    overwrite_table,
    read_partitioned,
    write_partitioned,
)
from events_fixture import edge_events


def dated(df):
    return df.withColumns(date_parts()).select(*CURATED_COLUMNS)


def test_json_batches_round_trip_and_append(spark, scratch):
    # made-up events with awkward doubles and text
    rows = [
        ("x1", "2024-01-01T00:00:00", "transaction", "t", (None, None, 0.1 + 0.2, "USD", 1, None, None, None), "f1"),
        ("x2", None, "account", "a", (None, None, None, None, 2, "ok", None, "ção ✓ 漢字 \"q\""), "f1"),
        ("x3", "2024-01-02T00:00:00", None, None, None, "f2"),
        ("x3", "2024-01-02T00:00:00", None, None, None, "f2"),
        ("x4", "t", "transaction", "t", (None, None, 1e-7, "EUR", 3, None, None, None), "f3"),
    ]
    schema = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("source_file", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    landing = os.path.join(scratch, "landing")
    names = write_json_batches(df, landing, group="source_file")
    assert len(names) == 3 and len(set(names)) == 3
    back = read_json_events(spark, landing, with_source=False).collect()
    assert Counter(canon(tuple(r)) for r in back) == Counter(canon(r[:5]) for r in rows)
    write_json_batches(df, landing, group="source_file")
    assert read_json_events(spark, landing).count() == 2 * len(rows)
    assert len([n for n in os.listdir(landing) if not n.startswith(".")]) == 6


def test_partitioned_round_trip_keeps_nulls_and_case(spark, scratch):
    df = edge_events(spark).unionByName(
        spark.createDataFrame([("c1", "2024-01-01T00:00:00", "Account", "x", None), ("c2", None, None, "x", None)], EVENT_SCHEMA)
    )
    path = os.path.join(scratch, "t")
    write_partitioned(dated(df), path)
    back = read_partitioned(spark, path)
    assert back.columns == CURATED_COLUMNS
    assert Counter(canon(tuple(r)) for r in back.collect()) == Counter(canon(tuple(r)) for r in dated(df).collect())
    assert any(d.startswith("domain=Account") for d in os.listdir(path))


def test_overwrite_replaces_everything_and_refuses_bad_input(spark, scratch):
    path = os.path.join(scratch, "t")
    write_partitioned(dated(edge_events(spark)), path)
    new = dated(spark.createDataFrame([("n1", "2020-01-01T00:00:00", "account", "x", None)], EVENT_SCHEMA))
    overwrite_table(new, path)
    assert [r["event_id"] for r in read_partitioned(spark, path).collect()] == ["n1"]
    with pytest.raises(ValueError):
        overwrite_table(new.limit(0), path)
    with pytest.raises(ValueError):
        overwrite_table(read_partitioned(spark, path), path)
    assert read_partitioned(spark, path).count() == 1


def test_domain_read_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_partitioned(dated(edge_events(spark)), path)
    df = read_partitioned(spark, path, domain="transaction")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "domain" in plan
    assert {r["domain"] for r in df.collect()} == {"transaction"}


def test_cluster_for_write_files_per_folder(spark, scratch):
    rows = [(f"e{i}", "2024-01-01T00:00:00", "transaction", "t", (None, None, 1.0, "USD", i, None, None, None)) for i in range(10)]
    rows += [("s1", "2024-01-02T00:00:00", "transaction", "t", None), ("s2", None, "account", "t", None)]
    df = dated(spark.createDataFrame(rows, EVENT_SCHEMA))
    path = os.path.join(scratch, "t")
    write_partitioned(df, path, max_rows_per_file=3)
    files = {(r["domain"], r["day"]): r["files"] for r in folder_files(spark, path).collect()}
    assert files[("transaction", 1)] in (4, 5)
    assert files[("transaction", 2)] == 1 and files[("account", None)] == 1
    assert read_partitioned(spark, path).count() == len(rows)
    assert cluster_for_write(df, max_rows_per_file=3).count() == len(rows)
    assert F is not None and ENVELOPE
