"""The physical plans have the shape the jobs are designed for."""

from pyspark.sql import types as T

from eventide.operators import diagnostics
from eventide.plans import fields, money, versions
from eventide.schema import EVENT_SCHEMA
from events_fixture import data


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_latest_combines_before_the_shuffle(spark, data_root):
    plan = _plan(versions.keep_latest_events(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan
    assert "partial_max" in plan or plan.count("Aggregate") >= 2


def test_domain_filter_reaches_the_scan(spark, data_root):
    df = money.currency_totals(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(domain), EqualTo(domain,transaction)]" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_row_views_read_only_needed_columns(spark, data_root):
    df = fields.extract_entity_id(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "reason" not in read_schema and "received_at" not in read_schema


def test_counting_jobs_never_pick_winners(spark, data_root):
    plan = _plan(versions.duplicate_report(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "partial_count" in plan


def test_reused_ids_are_counted_without_moving_payloads(spark):
    """Made-up events: one id with a value in two different fields, one id repeated exactly."""
    rows = [("a", "2024-01-01T00:00:00", "t", "t-x", data(1, currency="EUR"), "f1"), ("a", "2024-01-01T00:00:00", "t", "t-x", data(1, new="EUR"), "f2")]
    rows += [("b", "2024-01-01T00:00:00", "t", "t-x", data(2), "f1")] * 2
    events = spark.createDataFrame(rows, T.StructType([*EVENT_SCHEMA.fields, T.StructField("source_file", T.StringType())]))
    reused = diagnostics.reused_event_ids(events)
    assert [tuple(r) for r in reused.collect()] == [("a", 2, 2, 1, 2)]
    repeated = [line for line in reused._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Expand" in line]
    assert repeated and not any("data#" in line for line in repeated)
