"""Hand-built payloads and a five-file stream replay with known answers."""

import datetime as dt
import json


from headwire.operators.contract import check_requests
from headwire.operators.events import decode_topic
from headwire.operators.quality import filter_invalid, silver_rows
from headwire.operators.verdicts import label_requests
from headwire.streaming.runner import run_stream, update_writer

UTC = dt.timezone.utc

# A made-up event in the gateway's shape; ids differ only in their last digit.
BASE = {"id": "aaaaaaaa-0000-4000-8000-000000000001", "headline": "ALFA wins a large contract.",
        "source": "wire-view", "timestamp": "2024-01-01T10:00:00+00:00"}


def idn(n):
    return BASE["id"][:-1] + str(n)


def body(**changes):
    event = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            event.pop(k)
        else:
            event[k] = v
    return json.dumps(event)


# Seventeen made-up payloads: (seq, body, gateway verdict, silver outcome).
CASES = [
    (1, body(id=idn(1)), "accepted", "kept"),
    (2, body(id=idn(1), headline="ALFA loses a customer."), "duplicate", "dropped"),
    (3, body(id=idn(1)), "duplicate", "dropped"),
    (4, body(id=idn(1).upper()), "duplicate", "kept"),
    (5, body(id=idn(2), headline=""), "rejected", "quarantined"),
    (6, body(id=idn(2)), "accepted", "kept"),
    (7, body(id=idn(3), headline=" \t"), "rejected", "kept"),
    (8, body(id=idn(4), headline=...), "rejected", "quarantined"),
    (9, body(id=idn(5), source=""), "accepted", "kept"),
    (10, body(id=idn(6), source=None), "rejected", "quarantined"),
    (11, body(id=idn(7), timestamp="nope"), "rejected", "quarantined"),
    (12, body(id="abc"), "rejected", "kept"),
    (13, body(id=...), "rejected", "kept"),
    (14, body(id=...), "rejected", "dropped"),
    (15, body(id=idn(8), headline=7), "rejected", "kept"),
    (16, json.dumps({**BASE, "id": idn(9), "timestamp": "2024-01-01T23:30:00-05:00", "lang": "en"}), "accepted", "kept"),
    (17, body(id=idn(0))[:20], "rejected", "quarantined"),
]


def test_gateway_and_silver_rules_differ(spark):
    at = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    reqs = spark.createDataFrame([(s, at, b) for s, b, _, _ in CASES], "request_seq long, received_at timestamp, body string")
    no_seen_ids = spark.createDataFrame([], "id string")
    verdicts = {r.request_seq: r.verdict for r in label_requests(check_requests(reqs), no_seen_ids).collect()}
    assert verdicts == {s: v for s, _, v, _ in CASES}

    msgs = spark.createDataFrame([(0, s, at, b.encode()) for s, b, _, _ in CASES],
                                 "partition int, offset long, timestamp timestamp, value binary")
    bronze = decode_topic(msgs).withColumnRenamed("offset", "seq").drop("partition", "broker_time")
    kept = {r.seq: r for r in silver_rows(bronze).collect()}
    quarantined = {r.seq for r in filter_invalid(bronze).collect()}
    for seq, _, _, outcome in CASES:
        assert (seq in kept) == (outcome == "kept"), seq
        assert (seq in quarantined) == (outcome == "quarantined"), seq
    assert kept[15].headline == "7"
    assert kept[16].event_date == dt.date(2024, 1, 2)


# Five made-up arrival files (id, source, event time on 2024-01-01), the fourth one late.
FILES = [
    [("a", "x", "12:00")],
    [("b", "x", "13:00")],
    [("c", "y", "13:01")],
    [("a", "x", "12:01"), ("d", "x", "12:02")],
    [("a", "x", "13:02")],
]


def _update_sink(stream, work):
    run_stream(update_writer(stream, f"{work}/out", f"{work}/checkpoint"))


def _append_sink(stream, work):
    run_stream(stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint"),
                        f"{work}/out")
