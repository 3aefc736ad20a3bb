"""Hand-built events covering the edge cases of deduplication.

All rows are made up for the tests: ids, amounts and times are arbitrary.
"""

from eventide.schema import EVENT_SCHEMA

A, T = "account", "transaction"
AT, TT = "account-status-change", "transaction-new-value"


def data(id=None, amount=None, currency=None, **kw):
    return (kw.get("dest"), kw.get("orig"), amount, currency, id, kw.get("new"), kw.get("old"), kw.get("reason"))


# (event_id, timestamp, domain, event_type, data)
EDGE_ROWS = [
    ("e01", "2024-01-01T10:00:00", A, AT, data(1)),
    ("e02", "2024-02-29T23:59:59", A, AT, data(1)),
    ("e03", "2023-12-31T23:59:59", T, TT, data(1, 10.0, "USD")),
    ("e04", "2024-01-01T00:00:00", T, TT, data(1, 20.5, "BRL")),
    ("e05", "2024-03-01T12:00:00", T, TT, data(2, 1.25, "USD")),
    ("e06", "2024-03-01T12:00:00", T, TT, data(2, 2.5, "USD")),
    ("e07", "2024-03-02T08:00:00", T, TT, data(3, 4.0, "USD")),
    ("e07", "2024-03-02T09:00:00", T, TT, data(4, 8.0, "EUR")),
    ("e08", "2024-03-03T08:00:00", T, TT, data(5, 16.0, "BRL")),
    ("e08", "2024-03-03T08:00:00", T, TT, data(5, 16.0, "BRL")),
    ("e09", "2024-04-01T00:00:00", A, AT, data(None)),
    ("e10", "2024-04-02T00:00:00", A, AT, None),
    ("e11", None, A, AT, data(6)),
    ("e12", "2022-06-15T00:00:00", A, AT, data(6)),
    ("e13", "not-a-date", A, AT, data(6)),
    ("e14", "not-a-date", A, AT, data(7)),
    ("e15", "2024-05-01T00:00:00", "ab", "c", data(8)),
    ("e16", "2024-05-02T00:00:00", "a", "bc", data(8)),
]

EDGE_KEPT_IDS = ["e02", "e04", "e06", "e07", "e07", "e08", "e10", "e12", "e14", "e15", "e16"]


def edge_events(spark):
    return spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA)
