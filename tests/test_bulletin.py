"""Hours are published once; published and late counts together are all timed events."""

import collections

from headwire.plans import streams
from tests.helpers import day_of, decoded_topic, diff, spark_rows

HOUR, DELAY = 3_600_000_000, 600_000_000


def test_bulletin_matches_a_plain_version(spark, odd):
    timed = [m for m in decoded_topic(odd) if m["time"] is not None]
    closed, latest, events, late = {}, None, collections.Counter(), collections.Counter()
    hours = {m["time"] // HOUR * HOUR for m in timed}
    for day in sorted({day_of(m["arrived"]) for m in timed}):
        today = [m for m in timed if day_of(m["arrived"]) == day]
        for m in today:
            hour = m["time"] // HOUR * HOUR
            (late if hour in closed else events)[hour, m["source"]] += 1
        latest = max(m["time"] for m in today) if latest is None else max(latest, *(m["time"] for m in today))
        closed.update({h: day for h in hours if h not in closed and h + HOUR <= latest - DELAY})
    want = collections.Counter((*key, events[key], late[key], closed[key[0]]) for key in {*events, *late} if key[0] in closed)
    got = spark_rows(streams.hourly_bulletin_job(spark, odd), ["hour", "source", "events", "late_events", "published_on"])
    assert got == want, diff(got, want)
    assert sum(late.values()) > 50 and any(h not in closed for h in hours)
