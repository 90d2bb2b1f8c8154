"""Streams end where their batch twins are, also when stopped and restarted."""

import collections

import pytest

from headwire.plans import streams, topic
from tests import model
from tests.helpers import diff, micros, spark_rows, table

EV = ["partition", "offset", "id", "headline", "source", "timestamp"]
FIVE_MIN = 300_000_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def decoded(folder):
    out = []
    for r in table(folder, "topic_messages"):
        text = r["value"].decode("utf-8", "replace")
        o, _ = model.load_object(text)
        i, h, s, t = model.decode(text)
        out.append(dict(p=r["partition"], o=r["offset"], b=micros(r["timestamp"]), id=i, h=h, s=s, t=micros(t),
                        obj=o is not None))
    return out


def test_bronze_lands_every_message_once(spark, folder):
    once = spark_rows(streams.bronze_job(spark, folder), EV)
    assert once == spark_rows(topic.topic_decode(spark, folder), EV)
    resumed = spark_rows(streams.bronze_job_resume(spark, folder), EV)
    assert resumed == once, diff(resumed, once)


def test_archive_keeps_first_message_per_id(spark, folder, decoded):
    first = {}
    for m in sorted((m for m in decoded if m["obj"]), key=lambda m: (m["b"], m["p"], m["o"])):
        first.setdefault(m["id"], (m["id"], m["p"], m["o"], m["h"], m["s"], m["t"]))
    want = collections.Counter(first.values())
    cols = ["id", "partition", "offset", "headline", "source", "timestamp"]
    got = spark_rows(streams.archive_job(spark, folder), cols)
    assert got == want, diff(got, want)
    resumed = spark_rows(streams.archive_job_resume(spark, folder), cols)
    assert resumed == want, diff(resumed, want)


def test_running_counts(spark, folder, decoded):
    by_source = collections.Counter(m["s"] for m in decoded)
    got = spark_rows(streams.running_source_counts(spark, folder), ["source", "count"])
    assert got == collections.Counter(by_source.items())
    labels = collections.Counter((m["s"], model.wordlist(m["h"])[1]) for m in decoded)
    want = collections.Counter((s, l, n) for (s, l), n in labels.items())
    assert spark_rows(streams.running_sentiment_counts(spark, folder), ["source", "sentiment", "count"]) == want
    resumed = spark_rows(streams.sentiment_counts_resume(spark, folder), ["source", "sentiment", "count"])
    assert resumed == want, diff(resumed, want)


def test_window_counts(spark, folder, decoded):
    timed = [m for m in decoded if m["t"] is not None]
    tumbling = collections.Counter(m["t"] // FIVE_MIN * FIVE_MIN for m in timed)
    want = collections.Counter((w, w + FIVE_MIN, n) for w, n in tumbling.items())
    got = spark_rows(streams.windowed_counts(spark, folder), ["window_start", "window_end", "count"])
    assert got == want, diff(got, want)
    sliding = collections.Counter()
    for m in timed:
        w = m["t"] // FIVE_MIN * FIVE_MIN
        sliding[w] += 1
        sliding[w - FIVE_MIN] += 1
    want = collections.Counter((w, w + 2 * FIVE_MIN, n) for w, n in sliding.items())
    got = spark_rows(streams.sliding_window_counts(spark, folder), ["window_start", "window_end", "count"])
    assert got == want, diff(got, want)
    by_src = collections.Counter((m["t"] // FIVE_MIN * FIVE_MIN, m["s"]) for m in timed)
    got = spark_rows(streams.windowed_source_counts(spark, folder), ["window_start", "source", "count"])
    assert got == collections.Counter((w, s, n) for (w, s), n in by_src.items())
    by_lbl = collections.Counter((m["t"] // FIVE_MIN * FIVE_MIN, model.wordlist(m["h"])[1]) for m in timed)
    got = spark_rows(streams.windowed_sentiment_counts(spark, folder), ["window_start", "sentiment", "count"])
    assert got == collections.Counter((w, s, n) for (w, s), n in by_lbl.items())
    waves = dict(((w, n) for w, _, n in spark_rows(
        streams.windowed_counts_multi_batch(spark, folder), ["window_start", "window_end", "count"])))
    assert all(n <= tumbling[w] for w, n in waves.items())


def test_stream_dedup(spark, folder, decoded):
    got = streams.stream_dedup(spark, folder).collect()
    ids = collections.Counter(r.id for r in got)
    assert set(ids) == {m["id"] for m in decoded} and max(ids.values()) == 1
    coords = {(m["p"], m["o"]): m["id"] for m in decoded}
    assert all(coords[(r.partition, r.offset)] == r.id for r in got)
    horizon = streams.stream_dedup_horizon(spark, folder).collect()
    # Within a horizon, rows behind the watermark are dropped even when their id is new.
    assert {r.id for r in horizon} <= set(ids)
    assert all(coords[(r.partition, r.offset)] == r.id for r in horizon)


def test_topic_to_silver(spark, folder, decoded):
    first = {}
    for m in sorted(decoded, key=lambda m: (m["b"], m["p"], m["o"])):
        if model.silver_valid(m["h"], m["s"], m["t"]):
            first.setdefault(m["id"], (m["id"], m["p"], m["o"], m["h"], m["s"], m["t"]))
    got = spark_rows(streams.topic_to_silver(spark, folder), EV[2:3] + EV[:2] + EV[3:])
    assert got == collections.Counter(first.values()), diff(got, collections.Counter(first.values()))


def test_live_sentiment_totals(spark, folder, decoded):
    rows = streams.live_sentiment_job(spark, folder).collect()
    assert {r.sentiment for r in rows} <= {"positive", "negative", "neutral"}
    per_source = collections.Counter()
    for r in rows:
        per_source[r.source] += r["count"]
    assert per_source == collections.Counter(m["s"] for m in decoded)
