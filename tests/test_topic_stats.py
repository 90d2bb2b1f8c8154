"""Topic statistics, checked against brute-force Python versions."""

import collections
import math

import pytest

from headwire.plans import topic
from tests import model
from tests.helpers import diff, micros, spark_rows, table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def decoded(folder):
    out = []
    for r in table(folder, "topic_messages"):
        i, h, s, t = model.decode(r["value"].decode("utf-8", "replace"))
        out.append(dict(p=r["partition"], o=r["offset"], b=micros(r["timestamp"]), id=i, h=h, s=s, t=micros(t),
                        v=r["value"]))
    return out


def test_late_rows_brute_force(spark, folder):
    msgs = sorted(decoded(folder), key=lambda m: (m["b"], m["p"], m["o"]))
    want, prior = collections.Counter(), None
    for m in msgs:
        if m["t"] is None:
            continue
        if prior is not None and m["t"] < prior - 600_000_000:
            want[(m["p"], m["o"], m["s"], m["t"], (prior - m["t"]) / 1e6)] += 1
        prior = m["t"] if prior is None else max(prior, m["t"])
    got = spark_rows(topic.late_rows(spark, folder), ["partition", "offset", "source", "timestamp", "lateness_seconds"])
    assert got == want, diff(got, want)


def test_redelivered_brute_force(spark, folder):
    msgs = sorted(decoded(folder), key=lambda m: (m["b"], m["p"], m["o"]))
    first, want = {}, collections.Counter()
    for m in msgs:
        if m["v"] in first:
            want[(m["p"], m["o"], *first[m["v"]])] += 1
        else:
            first[m["v"]] = (m["p"], m["o"])
    got = spark_rows(topic.redelivered_messages(spark, folder),
                     ["partition", "offset", "first_partition", "first_offset"])
    assert got == want, diff(got, want)


def test_blank_headlines(spark, folder):
    want = collections.Counter((m["p"], m["o"], model.is_blank(m["h"]), m["h"] == "")
                               for m in decoded(folder) if m["h"] is not None)
    got = spark_rows(topic.blank_headlines(spark, folder), ["partition", "offset", "is_blank", "is_empty"])
    assert got == want, diff(got, want)


def test_estimates_within_bounds(spark, folder):
    msgs = decoded(folder)
    r = topic.approx_distinct_ids(spark, folder).first()
    exact = len({m["id"] for m in msgs if m["id"] is not None})
    assert r.messages == len(msgs) and abs(r.distinct_ids_estimate - exact) <= 0.02 * exact
    import datetime as dt
    groups = collections.defaultdict(list)
    for m in msgs:
        if m["id"] is not None and m["t"] is not None:
            day = (model.EPOCH + dt.timedelta(microseconds=m["t"])).date().isoformat()
            groups[(day, m["s"])].append(m["id"])
    got = {(k[0], k[1]): (k[2], k[3]) for k in spark_rows(
        topic.approx_distinct_ids_per_source_day(spark, folder),
        ["event_date", "source", "messages", "distinct_ids_estimate"])}
    assert set(got) == set(groups)
    for k, ids in groups.items():
        n, est = got[k]
        assert n == len(ids) and abs(est - len(set(ids))) <= 0.05 * len(set(ids)), k


def test_top_keywords_and_lag_quantiles(spark, folder):
    msgs = decoded(folder)
    toks = collections.Counter(t for m in msgs if m["h"] is not None for t in model.tokens(m["h"]))
    top = spark_rows(topic.approx_top_keywords(spark, folder), ["keyword", "count_estimate"])
    c20 = sorted(toks.values(), reverse=True)[min(19, len(toks) - 1)]
    assert len(top) == min(20, len(toks))
    for k, est in top:
        assert toks[k] >= 0.95 * c20 and abs(est - toks[k]) <= 0.05 * toks[k]
    listed = {k for k, _ in top}
    assert all(k in listed for k, n in toks.items() if n > 1.05 * c20)
    lags = collections.defaultdict(list)
    for m in msgs:
        if m["t"] is not None:
            lags[m["s"]].append((m["b"] - m["t"]) / 1e6)
    rows = topic.arrival_lag_quantiles(spark, folder).collect()
    assert {r.source for r in rows} == set(lags)
    for r in rows:
        xs = sorted(lags[r.source])
        n = len(xs)
        assert r.messages == n
        for p, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            exact = math.ceil(p * n)
            lo = xs[max(0, math.floor(exact - 0.01 * n) - 1)] if exact - 0.01 * n >= 1 else xs[0]
            hi = xs[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
            assert lo <= v <= hi, (r.source, p, v, lo, hi)


def test_wordlist_sentiment(spark, folder):
    want = collections.Counter((m["p"], m["o"], *model.wordlist(m["h"])) for m in decoded(folder))
    got = spark_rows(topic.wordlist_sentiment(spark, folder), ["partition", "offset", "score", "sentiment"])
    assert got == want, diff(got, want)
    fallback = spark_rows(topic.sentiment_fallback(spark, folder), ["partition", "offset", "sentiment"])
    assert fallback == collections.Counter(
        (m["p"], m["o"], "neutral" if len(m["h"] or "") > topic.MAX_SCORED_CHARS else model.wordlist(m["h"])[1])
        for m in decoded(folder))


def test_outlet_lateness(spark, folder):
    msgs = decoded(folder)
    late = collections.defaultdict(list)
    for p, o, s, t, lateness in spark_rows(topic.late_rows(spark, folder),
                                           ["partition", "offset", "source", "timestamp", "lateness_seconds"]):
        late[s].append(lateness)
    totals = collections.Counter(m["s"] for m in msgs)
    got = {r.source: (r.messages, r.late_messages, r.max_lateness_seconds)
           for r in topic.outlet_lateness(spark, folder).collect()}
    assert got == {s: (n, len(late[s]), max(late[s]) if late[s] else None) for s, n in totals.items()}
