import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import canon
from eventide.operators.quality import CheckFailed
from eventide.plans.curation import curate
from eventide.schema import EVENT_SCHEMA
from events_fixture import edge_events


def test_curate_edge_cases_end_to_end(spark, scratch):
    out = os.path.join(scratch, "curated")
    result = curate(spark, edge_events(spark), out)
    checks = {r["check"]: (r["passed"], r["observed"]) for r in result.checks.collect()}
    assert checks == {
        "not_empty": (True, "11"),
        "columns": (True, ""),
        "rows_removed": (True, "7"),
        "reconcile": (True, "0"),
    }
    assert {r["domain"]: r["count"] for r in result.duplicates.collect()} == {"account": 4, "transaction": 3}
    rows = {r["event_id"]: r for r in result.table.collect() if r["event_id"] != "e07"}
    assert (rows["e02"]["year"], rows["e02"]["month"], rows["e02"]["day"]) == (2024, 2, 29)
    assert rows["e14"]["year"] is None and rows["e14"]["timestamp"] == "not-a-date"
    profile = {r["field"]: r for r in result.source_profile.collect()}
    assert profile["amount"]["count"] == 8


def test_curate_rerun_gives_the_same_table(spark, scratch):
    out = os.path.join(scratch, "curated")
    first = Counter(canon(tuple(r)) for r in curate(spark, edge_events(spark), out).table.collect())
    second = Counter(canon(tuple(r)) for r in curate(spark, edge_events(spark), out).table.collect())
    assert first == second


def test_curate_refuses_bad_input(spark, scratch):
    out = os.path.join(scratch, "curated")
    with pytest.raises(CheckFailed):
        curate(spark, edge_events(spark).drop("timestamp"), out)
    with pytest.raises(CheckFailed):
        curate(spark, spark.createDataFrame([], EVENT_SCHEMA), out)
    curate(spark, edge_events(spark), out)
    stored = spark.read.parquet(out).select("event_id", "timestamp", "domain", "event_type", "data")
    with pytest.raises(ValueError):
        curate(spark, stored, out)
    assert spark.read.parquet(out).count() == 11
    assert F is not None
