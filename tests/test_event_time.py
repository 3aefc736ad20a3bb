import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import date_parts, domain_from_type, event_key, event_time, iso_timestamp, timestamp_problem

CASES = [
    ("2023-01-01T10:00:00", dt.datetime(2023, 1, 1, 10), "missing-no"),
    ("2023-01-01T10:00:00.123456", dt.datetime(2023, 1, 1, 10, 0, 0, 123456), None),
    ("2023-01-01T10:00:00.1234567", dt.datetime(2023, 1, 1, 10, 0, 0, 123456), None),
    ("2023-01-01T10:00:00Z", dt.datetime(2023, 1, 1, 10), None),
    ("2023-01-01T10:00:00+02:00", dt.datetime(2023, 1, 1, 10), None),
    ("2024-02-29T23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59), None),
    ("2023-02-30T10:00:00", None, "unreadable"),
    ("2023-13-45T25:61:00", None, "unreadable"),
    ("12/03/2023 10:15", None, "unreadable"),
    ("2023-01-01 10:00:00", None, "unreadable"),
    ("not-a-date", None, "unreadable"),
    ("", None, "missing"),
    ("   ", None, "missing"),
    (None, None, "missing"),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "timestamp string")
    rows = df.select(
        "timestamp", event_time().alias("t"), timestamp_problem().alias("p"), iso_timestamp().alias("iso"),
        *[c.alias(n) for n, c in date_parts().items()],
    ).collect()
    got = {r["timestamp"]: r for r in rows}
    for text, expected, problem in CASES:
        r = got[text]
        assert r["t"] == expected, text
        if expected is None:
            assert r["p"] == problem, text
            assert r["iso"] is None and r["year"] is None and r["day"] is None
        else:
            assert r["p"] is None
            assert r["iso"] == expected.strftime("%Y-%m-%dT%H:%M:%S")
            assert (r["year"], r["month"], r["day"]) == (expected.year, expected.month, expected.day)


def test_keys_and_domains(spark):
    df = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), (None, "x-y"), ("account", "account-status-change"), ("z", None), ("q", "nohyphen")],
        "domain string, event_type string",
    )
    rows = df.select(event_key().alias("k"), domain_from_type().alias("d")).collect()
    assert [r["k"] for r in rows] == ["abc", "abc", None, "accountaccount-status-change", None, "qnohyphen"]
    assert [r["d"] for r in rows] == ["c", "bc", "x", "account", None, "nohyphen"]


def test_event_time_stays_in_codegen(spark):
    df = spark.createDataFrame([("2023-01-01T10:00:00",)], "timestamp string").select(event_time())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert df.schema[0].dataType.simpleString() == "timestamp_ntz"
    assert F is not None


def test_event_time_matches_the_text_once():
    assert str(event_time()).count("regexp_extract") == 1
