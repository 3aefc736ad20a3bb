"""Local times keep their wall clock whatever the session's time zone is."""

from datetime import datetime

import pytest

from eventide.functions.event_time import event_time, iso_timestamp, local_time
from eventide.plans.incremental import pending_files
from eventide.sources.parquet_table import read_partitioned, write_partitioned


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_skipped_hour_and_line_break(new_york):
    rows = new_york.createDataFrame([("2023-03-12T02:30:00.5Z",), ("2023-03-12T02:30:00\n",)], "timestamp string")
    got = rows.select(iso_timestamp(), event_time()).collect()
    assert [tuple(r) for r in got] == [("2023-03-12T02:30:00", datetime(2023, 3, 12, 2, 30, 0, 500000)), (None, None)]


def test_newest_file_is_pending_at_its_own_time(new_york, scratch):
    landed = datetime(2024, 7, 1, 12)
    files = new_york.range(1).select(local_time(landed).alias("landed_at")).selectExpr("'a.json' file_name", "'json_array' file_format", "landed_at")
    assert pending_files(new_york, files, f"{scratch}/none", landed).count() == 1


def test_empty_text_and_null_have_folders_of_their_own(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), ("a", 3)], "domain string, n int")
    write_partitioned(rows, f"{scratch}/t", by=["domain"])
    assert sorted(map(tuple, read_partitioned(spark, f"{scratch}/t", schema=rows.schema).select("domain", "n").collect()), key=str) == [("", 1), ("a", 3), (None, 2)]
