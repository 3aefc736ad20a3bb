"""Jobs over the sample tables compared with their reference SQL in DuckDB,
on the smallest scale and on the table copy with nulls and repeats."""

import duckdb
import pytest

from compare import diff
from eventide.plans import curation, fields, versions

TABLES = ["event_log", "event_text", "landing_files", "curated_events", "landed_arrays"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_approximate_profile_ranks(spark, duck, folder):
    approx = {(r["stage"], r["field"]): r for r in curation.profile_events_approx(spark, folder).collect()}
    exact = {(r[0], r[1]): r for r in duck.execute(curation.PROFILE_EVENTS_SQL).fetchall()}
    for key, r in approx.items():
        assert r["count"] == exact[key][2]
        if r["count"]:
            assert abs(r["mean"] - exact[key][3]) <= 1e-6 * max(1.0, abs(exact[key][3]))


def test_approximate_keys_within_five_percent(spark, duck, folder):
    got = {r["domain"]: r["approx_keys"] for r in versions.approx_kept_keys_per_domain(spark, folder).collect()}
    want = dict(duck.execute(versions.COUNT_BY_DOMAIN_SQL).fetchall())
    assert got.keys() == want.keys()
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.05 * n + 1
