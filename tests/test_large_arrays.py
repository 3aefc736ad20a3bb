"""Array files read by several tasks hold the same elements as files read whole."""

import json

import pytest

from eventide.plans import landing_folder

# made up for the test: brackets, quotes and commas inside strings
EVENTS = [
    {"event_id": f"e{i}", "timestamp": "2023-01-02T03:04:05", "domain": "account", "event_type": "account-status-change", "data": {"id": i, "reason": 'a "[{", b\\\\",'}}
    for i in range(40)
]
WHOLE = json.dumps(EVENTS, indent=2)
FILES = {
    "indented": WHOLE,
    "one_line": json.dumps(EVENTS[:3]),
    "touching": "[" + "},\n{".join(json.dumps(e)[1:-1] for e in EVENTS[:5]).join("{}") + "]\n",
    "leading_commas": '[1\n, 2\n, 3,\n"x,"\n,[4,\n5],\n null]',
    "crlf": WHOLE.replace("\n", "\r\n"),
    "none": "[]",
    "none_on_lines": "[\n\n]\n",
    "truncated": WHOLE[:-300],
    "cut_at_comma": "[\n1,\n2,\n",
    "comma_at_end": "[\n1,\n2,\n]",
    "two_commas": "[\n1,\n,\n2]",
    "comma_first": "[\\n,\\n1]",
    "text_after": "[\n1,\n2]\n3",
    "two_arrays": "[1,\n2]\n[3,\n4]",
    "object": '{"a": 1,\n"b": 2}',
    "wrong_bracket": "[\n1},\n{2\n]",
    "blank": " \n ",
}


@pytest.fixture
def folder(spark, scratch):
    for name, text in FILES.items():
        with open(f"{scratch}/{name}.json", "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield scratch
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_events_of_a_folder(spark, folder):
    got = landing_folder.array_events(spark, folder).where("file_name = 'indented.json'").collect()
    assert sorted((r.event_id, r.data.id, r.data.reason) for r in got) == sorted((e["event_id"], e["data"]["id"], e["data"]["reason"]) for e in EVENTS)
