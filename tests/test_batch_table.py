"""Packing while a stream writes: no row is lost or seen twice, and few files remain."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from headwire.plans import streams
from headwire.streaming.batch_table import BatchTable, latest_rows
from tests import model
from tests.helpers import day_of, decoded_topic, diff, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def batch(spark, i):
    return spark.range(10 * i, 10 * i + 10).repartition(3)


def ids(table):
    return sorted(r.id for r in table.read().collect())


def test_packing_keeps_every_row_once_at_any_moment(spark, tmp_path):
    written = BatchTable(spark, str(tmp_path))
    for i in range(5):
        written.write(batch(spark, i), i)
    early_reader = written.read()
    written.pack()
    assert written.files_written == 15 and written.files() == 1 and ids(written) == list(range(50))
    written.write(batch(spark, 5), 5)
    written.write(batch(spark, 4), 4)  # the stream repeats a batch that is packed already
    os.makedirs(tmp_path / "batch_id=6")  # a batch that is being written
    os.makedirs(tmp_path / "_packing-cut-off")
    assert ids(written) == ids(BatchTable(spark, str(tmp_path))) == list(range(60))
    assert early_reader.count() == 50
    assert [r.n for r in written.read().groupBy("batch_id").agg(F.count("*").alias("n")).orderBy("batch_id").collect()] == [50, 10]
    written.pack()
    assert written.files() == 1 and ids(written) == list(range(60))
    assert not (tmp_path / "batch_id=0").exists() and (tmp_path / "packed=0-4.0").exists()
    for i in (7, 8):
        BatchTable(spark, str(tmp_path)).write(batch(spark, i), i)
    later = BatchTable(spark, str(tmp_path))
    later.pack()
    later.pack()
    assert ids(later) == [*range(60), *range(70, 90)] and (tmp_path / "batch_id=7").exists()  # not its own to remove


def test_large_folders_are_left_alone(spark, tmp_path):
    written = BatchTable(spark, str(tmp_path), file_bytes=10_000)
    for i in range(6):
        written.write(spark.range(1000 * i, 1000 * i + 1000, 1, 1), i)
        written.pack()
    assert ids(written) == list(range(6000)) and 1 < len(written.parts()) < 6


def test_snapshots_keep_the_latest_value_of_each_group(spark, tmp_path):
    changes = BatchTable(spark, str(tmp_path))
    for i, rows in enumerate([[("a", 1), ("b", 1)], [("a", 3)], [(None, 2), ("b", 4)], [("a", 9)]]):
        changes.write(spark.createDataFrame(rows, "k string, n long"), i)
        if i in (1, 2):
            changes.pack(latest_rows(["k"]))
            assert changes.read().count() == (2, 3)[i - 1]
    assert {r.k: r.n for r in latest_rows(["k"])(changes.read()).collect()} == {"a": 9, "b": 4, None: 2}


def test_sentiment_counts_as_of_every_day(spark, folder):
    arrivals = decoded_topic(folder)
    counts, want = collections.Counter(), collections.Counter()
    for day in sorted({day_of(m["arrived"]) for m in arrivals}):
        counts.update((m["source"], model.wordlist(m["headline"])[1]) for m in arrivals if day_of(m["arrived"]) == day)
        want.update((day, *key, n) for key, n in counts.items())
    got = spark_rows(streams.sentiment_counts_as_of(spark, folder), ["as_of", "source", "sentiment", "count"])
    assert got == want, diff(got, want)


def test_compaction_changes_no_row(spark, sf001):
    arrivals = decoded_topic(sf001)
    first = {}
    for m in arrivals:
        if m["is_object"]:
            first.setdefault(m["id"], m)
    got = {r.table_name: r for r in streams.feed_compaction_job(spark, sf001).collect()}
    for name, rows in (("bronze", arrivals), ("archive", list(first.values()))):
        chars = sum(len(m["headline"] or "") for m in rows)
        assert (got[name].rows, got[name].ids, got[name].headline_chars) == (len(rows), len({m["id"] for m in rows} - {None}), chars)
        assert got[name].files_before >= 50 and got[name].files_after == 1
