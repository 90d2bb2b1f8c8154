"""Decoding topic payloads and archive lines, checked against the Python model."""

import collections

import pytest

from headwire.plans import archive_reports, topic
from tests import model
from tests.helpers import diff, micros, spark_rows, table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_topic_decode_matches_model(spark, folder):
    got = spark_rows(topic.topic_decode(spark, folder),
                     ["partition", "offset", "id", "headline", "source", "timestamp"])
    want = collections.Counter()
    for r in table(folder, "topic_messages"):
        text = r["value"].decode("utf-8", "replace")
        i, h, s, t = model.decode(text)
        want[(r["partition"], r["offset"], i, h, s, micros(t))] += 1
    assert got == want, diff(got, want)


def test_archive_scan_matches_model(spark, folder):
    got = spark_rows(archive_reports.jsonl_archive_scan(spark, folder),
                     ["line_no", "id", "headline", "source", "timestamp"])
    want = collections.Counter()
    for r in table(folder, "archive_lines"):
        if model.is_blank(r["line"]):
            continue
        i, h, s, t = model.decode(r["line"])
        want[(r["line_no"], i, h, s, micros(t))] += 1
    assert got == want, diff(got, want)


def test_decode_odd_payloads(spark):
    # Made-up payloads covering each lenient-decoding rule.
    from headwire.operators.events import decode_topic
    rows = [
        (0, 1, b'{"id": "a", "headline": 7, "source": null, "timestamp": "2024-01-01T10:00:00-05:00", "x": 1}'),
        (0, 2, b'[{"id": 1}]'),
        (0, 3, b'{"id": "b", "headl'),
        (0, 4, b''),
        (0, 5, b'{"timestamp": 1705507751}'),
        (0, 6, b'{"timestamp": "1705507751292"}'),
        (0, 7, b'{"timestamp": "2024-02-30T00:00:00Z", "headline": " x "}'),
        (0, 8, b'{"timestamp": "2024"}'),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary") \
        .selectExpr("partition", "offset", "value", "timestamp'2024-01-01 00:00:00' AS timestamp")
    got = {r[0]: r[1:] for r in spark_rows(decode_topic(df), ["offset", "id", "headline", "source", "timestamp"])}
    assert got[1] == ("a", "7", None, 1704121200000000)
    assert got[2] == got[3] == got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, 1705507751000000)
    assert got[6] == (None, None, None, 1705507751292000)
    assert got[7] == (None, " x ", None, None)
    # Only digits: a decimal number, so epoch seconds, never the year 2024.
    assert got[8] == (None, None, None, 2024000000)


def test_only_one_whole_json_object_counts(spark):
    # Made-up payloads: text around or after an object, and JSON dialects.
    from headwire.operators.contract import validate_contract
    from headwire.operators.events import decode_topic
    good = ('{"id": "123e4567-e89b-12d3-a456-426614174000", "headline": "x", "source": "s", "timestamp": 1e9}')
    bad = [good + " junk", good + good, f"{good},{good}", good + "]", good.replace('"', "'"), good.replace("1e9", "NaN"), good[:-1]]
    rows = [(i, text) for i, text in enumerate([good, f" {good} ", *bad])]
    requests = spark.createDataFrame(rows, "request_seq long, body string")
    assert {r.request_seq for r in validate_contract(requests).where("valid").collect()} == {0, 1}
    messages = requests.selectExpr("0 AS partition", "request_seq AS offset", "CAST(body AS binary) AS value",
                                   "timestamp'2024-01-01' AS timestamp")
    assert {r.offset for r in decode_topic(messages).where("id IS NOT NULL").collect()} == {0, 1}


def test_times_and_ids_end_where_the_text_ends(spark):
    # Made-up members: a final newline, and exponents, which only JSON numbers may have.
    from headwire.operators.contract import canonical_ids, parse_event_times
    bodies = [r'{"id": "123e4567-e89b-12d3-a456-426614174000\n", "timestamp": "2024-01-01T00:00:00Z\n"}',
              r'{"id": "123e4567-e89b-12d3-a456-426614174000", "timestamp": "1705507751\n"}',
              '{"id": "x", "timestamp": "1e9"}', '{"id": "x", "timestamp": 1e9}']
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_seq long, body string")
    assert {r.request_seq for r in canonical_ids(requests).where("canonical_id IS NOT NULL").collect()} == {1}
    assert {r.request_seq for r in parse_event_times(requests).where("event_time IS NOT NULL").collect()} == {3}


def test_utc_date_and_hour_of_far_years(spark):
    from pyspark.sql import functions as F

    from headwire.functions import utc_date, utc_hour
    at = spark.sql("SELECT timestamp'2300-01-01 23:59:59.999999Z' AS t")
    assert at.select(utc_date(F.col("t")).cast("string"), utc_hour(F.col("t"))).first()[:] == ("2300-01-01", 23)
