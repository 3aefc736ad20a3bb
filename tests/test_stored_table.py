"""What the stored table allows besides upserts: withdrawal, erasure, totals
kept from row changes, comparisons and profiles. All events are made up."""

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import canon
from eventide.plans.curation import curate
from eventide.plans.landing_folder import curate_folder
from eventide.sources.parquet_table import write_partitioned

LOG = "event_id string, timestamp string, domain string, event_type string, data struct<account_dest_id:bigint,account_orig_id:bigint,amount:double,currency:string,id:bigint,new_status:string,old_status:string,reason:string>, source_file string"


def payments(r, n, files=("f0",)):
    rows = []
    for i in range(n):
        at = f"2024-0{r.randint(1, 3)}-{r.randint(1, 9):02d}T0{r.randint(0, 9)}:00:00"
        kind = ("account", "account-status-change") if r.random() < 0.2 else ("transaction", "transaction-new-value")
        amount = None if r.random() < 0.1 else round(r.random() * 100, 3)
        rows.append((f"e{r.randrange(10**9)}", at, *kind, (r.randint(1, 9), r.randint(1, 9), amount, r.choice(["USD", "usd", None]), r.randint(1, 40), None, None, None), r.choice(files)))
    return rows


def table(df):
    return Counter(canon(tuple(r)) for r in df.collect())


@pytest.fixture
def log(spark):
    return spark.createDataFrame(payments(random.Random(1), 300, ["f0", "f1", "f2", "f3"]), LOG)


def test_landing_folder_with_broken_files(spark, scratch):
    event = lambda i: {"event_id": f"e{i}", "timestamp": "2024-01-01T00:00:00", "domain": "account", "event_type": "t", "data": {"id": i}}
    folder = os.path.join(scratch, "landing")
    os.mkdir(folder)
    texts = {"a.json": json.dumps([event(1), 7, event(2)], indent=1), "b.json": json.dumps([event(3)])[:-9], "c.json": "[]", "d.json": "", "e.jsonl": "\n".join([json.dumps(event(4)), "", "{broken", json.dumps(event(1) | {"timestamp": 5})]), "f.jsonl": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    done = curate_folder(spark, folder, f"{scratch}/out", f"{scratch}/bad")
    assert {r.data.id for r in done.result.table.collect()} == {1, 2, 4}
    aside = {(r.file_name, r.position, r.reason) for r in done.set_aside.collect()}
    assert aside - {("d.json", None, "blank")} == {("a.json", 2, "malformed"), ("b.json", None, "malformed"), ("e.jsonl", 3, "malformed"), ("e.jsonl", 4, "wrong_type")}
    assert {r.field: r.type for r in done.fields.collect()}["data.id"] == "bigint"


def test_a_landing_folder_is_parsed_once(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    # made up for the test
    event = '{"event_id": "e", "timestamp": "2024-01-02T03:04:05", "domain": "d", "event_type": "t", "data": {"id": %d}}'
    for name, text in {"a.json": f"[{event % 1}]", "b.jsonl": event % 2}.items():
        with open(f"{scratch}/landing/{name}", "w") as f:
            f.write(text)
    done = curate_folder(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/aside")
    assert done.result.curated_rows == 2 and done.fields.count() == 6
    assert not any(f"{scratch}/landing" in f for f in done.fields.inputFiles())
    with pytest.raises(ValueError, match="inside the output"):
        curate_folder(spark, f"{scratch}/landing", scratch, f"{scratch}/aside-again")


def test_curation_fails_if_a_stored_value_differs(spark, scratch, monkeypatch, log):
    from eventide.plans import curation
    from eventide.operators.quality import CheckFailed

    write = curation.write_partitioned
    monkeypatch.setattr(curation, "write_partitioned", lambda df, *a, **k: write(df.withColumn("event_type", F.lit("other")), *a, **k))
    with pytest.raises(CheckFailed):
        curate(spark, log.drop("source_file"), f"{scratch}/t")
