"""Event versions, story coverage, payload members, daily silver runs and jobs that keep running."""

import collections
import json
import re

import pytest

from headwire.operators import history
from headwire.plans import lakehouse, streams, topic
from tests import model
from tests.helpers import diff, micros, spark_rows, table

DAY = 86_400_000_000
SIX_HOURS = 21_600_000_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def arrivals(folder):
    """Decoded messages in arrival order: broker time, partition, offset, is an object, and the event."""
    out = []
    for r in table(folder, "topic_messages"):
        text = r["value"].decode("utf-8", "replace")
        i, h, s, t = model.decode(text)
        out.append((micros(r["timestamp"]), r["partition"], r["offset"], model.load_object(text)[0] is not None, i, h, s, micros(t)))
    return sorted(out, key=lambda m: m[:3])


def test_event_revisions(spark, folder):
    versions = collections.defaultdict(list)
    for b, _, _, _, i, h, s, t in arrivals(folder):
        if i is not None and model.silver_valid(h, s, t) and (not versions[i] or versions[i][-1][:3] != (h, s, t)):
            versions[i].append((h, s, t, b))
    want = collections.Counter((i, n + 1, *v, vs[n + 1][3] if n + 1 < len(vs) else None)
                               for i, vs in versions.items() for n, v in enumerate(vs))
    assert want
    got = spark_rows(topic.event_revision_history(spark, folder),
                     ["id", "version", "headline", "source", "timestamp", "valid_from", "valid_to"])
    assert got == want, diff(got, want)


def test_story_coverage(spark, folder):
    first = {}
    for r in sorted(table(folder, "bronze_news"), key=lambda r: r["seq"]):
        if model.silver_valid(r["headline"], r["source"], r["timestamp"]):
            first.setdefault(r["id"], r)
    stories = collections.defaultdict(list)
    for r in first.values():
        story = re.sub(r"[\s\x1c-\x1f]+", " ", r["headline"].lower()).strip(" ")
        if story:
            stories[story].append((micros(r["timestamp"]), r["source"]))
    want = collections.Counter()
    for story, reports in stories.items():
        spells = []
        for t, s in sorted(reports):
            if not spells or t - spells[-1][-1][0] > SIX_HOURS:
                spells.append([])
            spells[-1].append((t, s))
        want.update((story, x[0][0], x[-1][0], x[0][1], len({s for _, s in x}), len(x)) for x in spells)
    assert want
    got = spark_rows(lakehouse.first_to_report(spark, folder),
                     ["story", "first_report", "last_report", "first_source", "outlets", "reports"])
    assert got == want, diff(got, want)


def test_often_resent_event_keeps_only_its_changes(spark):
    # Made-up messages: one event resent every ten minutes, changed after five hours and changed back after eight.
    rows = [("a", "late" if 30 <= i < 48 else "early", "X", i * 600, 0, i) for i in range(100)]
    messages = spark.createDataFrame(rows, "id string, headline string, source string, at long, partition int, offset long").selectExpr(
        "*", "timestamp_seconds(0) AS timestamp", "timestamp_seconds(at) AS broker_time")
    got = history.event_revisions(messages).selectExpr("version", "headline", "unix_seconds(valid_from)", "unix_seconds(valid_to)").collect()
    assert sorted(map(tuple, got)) == [(1, "early", 0, 18000), (2, "late", 18000, 28800), (3, "early", 28800, None)]


@pytest.mark.parametrize("hours, spells", [(2, [(0, 7200), (14401, 28801)]), (0, [(t, t) for t in (0, 7200, 14401, 21601, 28801)])])
def test_silence_of_just_the_limit_keeps_a_story_going(spark, hours, spells):
    # Made-up reports of one story; neighbours are two hours apart, but for a second more after the first two.
    times = [0, 7200, 14401, 21601, 28801]
    events = spark.createDataFrame([("Rates  rise", s, t) for t in times for s in "BA"], "headline string, source string, at long").selectExpr(
        "headline", "source", "timestamp_seconds(at) AS timestamp")
    got = history.story_coverage(events, hours).selectExpr("unix_seconds(first_report)", "unix_seconds(last_report)", "first_source", "outlets").collect()
    assert sorted(map(tuple, got)) == [(a, b, "A", 2) for a, b in spells]


def test_payload_members(spark, folder):
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    seen = collections.defaultdict(list)
    for r in table(folder, "topic_messages"):
        o, _ = model.load_object(r["value"].decode("utf-8", "replace"))
        found = [(None, "unreadable")] if o is None else [(k, names[type(v)]) for k, v in o.items()]
        for key in found:
            seen[key].append(micros(r["timestamp"]))
    want = collections.Counter((*k, len(v), min(v)) for k, v in seen.items())
    got = spark_rows(topic.payload_member_profile(spark, folder), ["member", "type", "messages", "first_seen"])
    assert got == want, diff(got, want)


def test_member_types_of_odd_payloads(spark):
    # Made-up payloads: every JSON type, an empty object, a repeated member and texts that aren't one object.
    texts = [json.dumps({"a": 1, "b": "x", "c": None, "d": True, "e": [1], "f": {"g": 2}, "é": 1.5}), "{}",
             '{"a": 1, "a": 2}', '{"a": 1} {"b": 2}', "[1]", "", '"{}"']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary").selectExpr("value", "timestamp'2024-01-01' AS timestamp")
    from headwire.operators.topic_stats import payload_members
    got = {(r.member, r.type): r.messages for r in payload_members(df).collect()}
    assert got == {("a", "number"): 2, ("b", "string"): 1, ("c", "null"): 1, ("d", "boolean"): 1, ("e", "array"): 1,
                   ("f", "object"): 1, ("é", "number"): 1, (None, "unreadable"): 4}


def test_daily_silver_runs(spark, odd):
    inserted, added = set(), collections.Counter()
    for b, _, _, _, i, h, s, t in arrivals(odd):
        if model.silver_valid(h, s, t) and i not in inserted:
            inserted.add(i)
            added[b // DAY, t // DAY] += 1
    want = {(run, date, n, sum(m for (r, d), m in added.items() if d == date and r <= run)) for (run, date), n in added.items()}
    got = {tuple(r) for r in lakehouse.daily_silver_runs(spark, odd)
           .selectExpr("unix_date(run_date)", "unix_date(event_date)", "rows_added", "partition_rows").collect()}
    assert want and got == want


def test_jobs_keep_running_until_stopped(spark, folder):
    want = collections.defaultdict(collections.Counter)
    archived = set()
    for _, _, _, is_object, i, h, s, _ in arrivals(folder):
        want[s]["bronze"] += 1
        want[s][model.wordlist(h)[1]] += 1
        if is_object and i not in archived:
            archived.add(i)
            want[s]["archive"] += 1
    kinds = ("bronze", "archive", "positive", "negative", "neutral")
    got = spark_rows(streams.always_on_feed_job(spark, folder),
                     ["source", "bronze_rows", "archived_events", "positive", "negative", "neutral"])
    assert got == collections.Counter((s, *[c[k] for k in kinds]) for s, c in want.items())
