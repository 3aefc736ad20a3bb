import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import canon
from events_fixture import EDGE_KEPT_IDS, edge_events
from eventide.operators import dedup
from eventide.operators.dedup import keep_latest, rank_versions, superseded, superseded_counts
from eventide.operators.reports import total_by
from eventide.schema import EVENT_SCHEMA


def test_edge_cases_keep_the_newest_version(spark):
    kept = keep_latest(edge_events(spark)).collect()
    assert sorted(r["event_id"] for r in kept) == sorted(EDGE_KEPT_IDS)
    by_id = {r["event_id"]: r for r in kept if r["event_id"] != "e07"}
    assert by_id["e06"]["data"]["amount"] == 2.5  # tie on time: greater event_id wins
    assert by_id["e10"]["data"] is None  # null id and null payload share one key
    assert by_id["e12"]["timestamp"] == "2022-06-15T00:00:00"  # unreadable and null times rank last


def test_edge_cases_superseded_rows(spark):
    sup = superseded(edge_events(spark))
    counts = {r["domain"]: r["count"] for r in sup.groupBy("domain").count().collect()}
    assert counts == {"account": 4, "transaction": 3}
    report = {r["domain"]: r["count"] for r in superseded_counts(edge_events(spark), ["domain"]).collect()}
    assert report == counts


def test_edge_case_totals(spark):
    tx = keep_latest(edge_events(spark)).where(F.col("domain") == "transaction")
    totals = total_by(tx.select(F.col("data.currency").alias("currency"), F.col("data.amount").alias("amount")))
    assert {r["currency"]: r["total_amount"] for r in totals.collect()} == {"BRL": 36.5, "EUR": 8.0, "USD": 6.5}


def _brute_force_ranks(rows):
    """Reference ranking in plain Python: per key, newest first."""
    def et(ts):
        import datetime as dt
        import re

        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+]\d{2}:\d{2})?", ts or "")
        if not m:
            return None
        base = m.group(1)
        try:
            if "." in base:
                head, frac = base.split(".")
                return dt.datetime.fromisoformat(head + "." + (frac + "000000")[:6])
            return dt.datetime.fromisoformat(base)
        except ValueError:
            return None

    import datetime as dt

    dt_min = dt.datetime.min
    groups = {}
    for r in rows:
        key = (r[2], r[3], None if r[4] is None else r[4][4])
        groups.setdefault(key, []).append(r)
    out = Counter()
    for key, rs in groups.items():
        def sort_key(r):
            t = et(r[1])
            return (
                t is not None,
                t or dt_min,
                r[0] is not None,
                r[0] or "",
                canon_data(r[4]),
                r[1] is not None,
                r[1] or "",
            )

        rs = sorted(rs, key=sort_key, reverse=True)
        for i, r in enumerate(rs, 1):
            out[(canon(r), i)] += 1
    return out


def canon_data(d):
    if d is None:
        return (False,)
    return (True,) + tuple((x is not None, x if x is not None else 0) for x in d)


def _random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        hot = rnd.random() < 0.4  # one key holds a large share of all rows
        rid = 900001 if hot else rnd.choice([1, 2, 3, None])
        ts = rnd.choice(
            ["2024-01-01T00:00:00", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00.5", None, "bad", "2023-02-30T00:00:00"]
        )
        eid = rnd.choice(["a", "b", "c", None])
        d = None if rnd.random() < 0.05 else (None, None, rnd.choice([1.0, 2.0, None]), "USD", rid, None, None, None)
        rows.append((eid, ts, rnd.choice(["transaction", "Transaction"]), "transaction-new-value", d))
    rows += rows[: n // 5]  # exact repeats
    return rows


@pytest.mark.parametrize("copies", [1, 3, 100_000])
def test_rank_versions_matches_brute_force(spark, monkeypatch, copies):
    monkeypatch.setattr(dedup, "COPIES", copies)
    rows = _random_rows(copies, 300)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    ranked = rank_versions(df).collect()
    got = Counter((canon(tuple(r[:5])), r["row_number"]) for r in ranked)
    want = _brute_force_ranks(rows)
    # ranks of exact copies may swap, so compare per (row, rank) multiset
    assert sum(got.values()) == len(rows)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=120))
def test_kept_plus_superseded_is_the_input(spark, seed, n):
    rows = _random_rows(seed, n)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    kept = keep_latest(df).collect()
    sup = superseded(df).collect()
    assert Counter(canon(tuple(r)) for r in kept) + Counter(canon(tuple(r)) for r in sup) == Counter(
        canon(r) for r in rows
    )
    keys = [(r["domain"], r["event_type"], None if r["data"] is None else r["data"]["id"]) for r in kept]
    assert len(keys) == len(set(keys))


def test_keep_latest_is_idempotent_and_order_free(spark):
    rows = _random_rows(7, 200)
    once = keep_latest(spark.createDataFrame(rows, EVENT_SCHEMA))
    twice = keep_latest(once)
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    other = keep_latest(spark.createDataFrame(shuffled, EVENT_SCHEMA).repartition(5))
    a = Counter(canon(tuple(r)) for r in once.collect())
    assert a == Counter(canon(tuple(r)) for r in twice.collect())
    assert a == Counter(canon(tuple(r)) for r in other.collect())


def test_rows_are_sorted_by_id_before_type_and_domain(spark):
    plan = keep_latest(edge_events(spark))._jdf.queryExecution().executedPlan().toString()
    sorts = [line.split("Sort [")[1] for line in plan.splitlines() if "Sort [" in line]
    assert sorts and all(s.startswith(("_k0", "_groupingexpression")) for s in sorts)
