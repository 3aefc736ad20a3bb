import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators.quality import CheckFailed, check_payload, check_rows_removed, raise_on_failure
from eventide.operators.reports import exact_quantiles, long_values, profile, total_by


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    xs = [rnd.choice([1.0, 2.0, 2.0, 5.5]) if rnd.random() < 0.5 else rnd.uniform(-10, 10) for _ in range(500)]
    ys = [float(i % 7) for i in range(33)]
    df = spark.createDataFrame([(x, ys[i] if i < len(ys) else None) for i, x in enumerate(xs)], "x double, y double")
    q = {r["field"]: r for r in exact_quantiles(long_values(df, ["x", "y"]), ["field"]).collect()}
    for name, values in (("x", xs), ("y", ys)):
        want = np.percentile(values, [25, 50, 75], method="linear")
        got = [q[name]["q0"], q[name]["q1"], q[name]["q2"]]
        assert np.allclose(got, want)


def test_profile_counts_and_empty_fields(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r["field"]: r for r in profile(df, ["a", "b"], exact=True).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["mean"] == 2.0 and rows["a"]["p50"] == 2.0
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["p25"] is None
    approx = {r["field"]: r for r in profile(df, ["a", "b"]).collect()}
    assert approx["a"]["p50"] in (1.0, 3.0)


def test_total_by_rounds_half_up_to_cents(spark):
    df = spark.createDataFrame([("USD", 39.495), ("USD", 0.005), ("EUR", None), ("usd", 1.0)], "currency string, amount double")
    got = {r["currency"]: r["total_amount"] for r in total_by(df, scale=2).collect()}
    assert got == {"USD": Decimal("39.51"), "EUR": None, "usd": Decimal("1.00")}


def test_checks_pass_and_fail(spark):
    per_key = spark.createDataFrame([(3,), (1,)], "_n long")
    row = check_rows_removed(per_key).first()
    assert (row["source_rows"], row["curated_rows"], row["passed"]) == (4, 2, True)
    assert not check_rows_removed(spark.createDataFrame([(1,), (1,)], "_n long")).first()["passed"]
    view = spark.createDataFrame([(1, None, 2, 1.0, "USD")], "id long, account_orig_id long, account_dest_id long, amount double, currency string")
    rows = {r["field"]: r for r in check_payload(view).collect()}
    assert rows["account_orig_id"]["nulls"] == 1 and all(r["passed"] for r in rows.values())
    missing = {r["field"]: r for r in check_payload(view.drop("currency").limit(0)).collect()}
    assert not missing["currency"]["present"] and not missing["id"]["passed"]
    results = spark.createDataFrame([("a", True, "1", "> 0"), ("b", False, "0", "> 0")], "check string, passed boolean, observed string, expected string")
    with pytest.raises(CheckFailed):
        raise_on_failure(results)
    raise_on_failure(results.where(F.col("passed")))
