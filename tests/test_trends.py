"""Rising keywords from stored daily counts, against counting the headlines again."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from headwire.operators import trends
from headwire.plans import archive_reports
from tests import model
from tests.helpers import diff, spark_rows

COLUMNS = ["day", "rank", "keyword", "count", "week_before", "rise"]


def plain_version(events):
    days = collections.defaultdict(collections.Counter)
    for headline, day in events:
        days[day].update(model.tokens(headline))
    out = collections.Counter()
    for day in (d for d in days if d >= min(days) + dt.timedelta(days=7)):
        week = sum((days[day - dt.timedelta(days=i)] for i in range(1, 8) if day - dt.timedelta(days=i) in days), collections.Counter())
        risen = sorted((-(7 * n - week[w]), w.encode("utf-32-be"), w, n) for w, n in days[day].items() if 7 * n > week[w])[:10]
        out.update((day.isoformat(), rank, w, n, week[w], -rise) for rank, (rise, _, w, n) in enumerate(risen, 1))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trends_match_a_plain_version(spark, sf001, odd, name):
    folder = sf001 if name == "sf0.01" else odd
    events = archive_reports.archive_events(spark, folder).where("headline is not null and timestamp is not null")
    want = plain_version([(r.headline, r.day) for r in events.select("headline", F.to_date("timestamp").alias("day")).collect()])
    got = spark_rows(archive_reports.trending_keywords(spark, folder), COLUMNS)
    assert got == want and len(got) > 100, diff(got, want)


def test_new_lines_touch_only_their_days(spark, tmp_path):
    """Made-up headlines on twelve days, then a late one for the tenth."""
    path = str(tmp_path / "counts")
    rows = [(f"old word{i}", dt.datetime(2024, 1, 1 + i, 12)) for i in range(12)]
    late = [("old late late", dt.datetime(2024, 1, 10, 9)), (None, dt.datetime(2024, 1, 11)), ("no time", None)]
    schema = "headline string, timestamp timestamp"
    trends.store_daily_keywords(spark.createDataFrame(rows, schema), path, run="first")
    files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):  # a run that is repeated counts once
        trends.store_daily_keywords(spark.createDataFrame(late, schema), path, run="late")
    new = set(tmp_path.rglob("*.parquet"))
    assert files < new and {f.parent.parent.name for f in new - files} == {"day=2024-01-10"}
    want = plain_version([(h, t.date()) for h, t in rows + late if h and t])
    stored = spark.read.parquet(path)
    assert spark_rows(trends.trending_keywords(stored), COLUMNS) == want
    day = dt.date(2024, 1, 10)
    assert spark_rows(trends.trending_keywords(stored, first=day, last=day), COLUMNS) == collections.Counter(
        {k: n for k, n in want.items() if k[0] == "2024-01-10"})
