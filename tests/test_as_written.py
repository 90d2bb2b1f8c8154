"""Numbers keep their digits, and only a payload's own member names and a real instant count."""

import json

from headwire.operators import contract, topic_stats
from headwire.operators.events import decode_archive, decode_topic

ID = "00000000-0000-4000-8000-000000000001"
#: Made-up payloads: member text as sent, and as it must be read.
NUMBERS = {'{"headline": 7.50, "source": 1e3}': ("7.50", "1e3"), '{"source":-0.10,"headline" : 12}': ("12", "-0.10"),
           '{"headline": "7.50", "source": "1e3"}': ("7.50", "1e3"), '{"x": {"headline": 1.0}, "headline": 7.500, "source": true}': ("7.500", "true"),
           '{"headline": "say \\"source\\": 2.50", "source": 2.5}': ('say "source": 2.50', "2.5"), '{"headline": 12345678901234567890}': ("12345678901234567890", None)}


def body(**members):
    return json.dumps({"id": ID, "headline": "h", "source": "s", "timestamp": 1} | members)


def test_numbers_are_read_as_written(spark):
    topic = spark.createDataFrame([(0, i, None, text.encode()) for i, text in enumerate(NUMBERS)],
                                  "partition int, offset long, timestamp timestamp, value binary")
    lines = spark.createDataFrame(list(enumerate(NUMBERS)), "line_no long, line string")
    want = list(NUMBERS.values())
    assert [(r.headline, r.source) for r in decode_topic(topic).orderBy("offset").collect()] == want
    assert [(r.headline, r.source) for r in decode_archive(lines).orderBy("line_no").collect()] == want


def test_raw_times_are_the_numbers_as_written(spark):
    times = ["1700000000.50", "1.70e9", "1700000000", "-0.5"]
    bodies = [(i, f'{{"timestamp": {t}}}') for i, t in enumerate(times)] + [(9, '{"timestamp": "1.70"}')]
    got = contract.parse_event_times(spark.createDataFrame(bodies, "request_seq long, body string")).orderBy("request_seq").collect()
    assert [r.raw_time for r in got] == [*times, "1.70"] and all(r.event_time for r in got)


def test_only_own_names_and_real_instants_decide(spark):
    inner = body()[:-1] + ', "more": {"a": 1, "a": 2}, "list": [{"b": 1, "b": 2}]}'
    outer = body()[:-1] + ', "source": "again"}'
    bodies = {inner: [], outer: [("body", "malformed")], body(timestamp=1e30): [("timestamp", "bad_time")], body(timestamp="9" * 25): [("timestamp", "bad_time")],
              body(timestamp=1e15): [("timestamp", "bad_time")], body(timestamp=1.5e12): []}
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_seq long, body string")
    found = {}
    for r in contract.rejection_details(requests).collect():
        found.setdefault(r.request_seq, []).append((r.field, r.code))
    assert found == {i: errors for i, errors in enumerate(bodies.values()) if errors}
    assert {r.request_seq for r in contract.normalize_events(requests).where("timestamp is not null").collect()} == {0, 5}


def test_two_objects_are_not_one(spark):
    rows = [(None, b'{"a":1},{"b":2}]'), (None, b'{"a":1}')]
    got = topic_stats.payload_members(spark.createDataFrame(rows, "timestamp timestamp, value binary")).collect()
    assert {(r.member, r.type): r.messages for r in got} == {("a", "number"): 1, (None, "unreadable"): 1}
