"""Repairs of silver on small made-up rows, and reading a topic between offsets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headwire.plans import backfill
from headwire.sources import lake
from headwire.operators.quality import silver_rows

SCHEMA = "partition int, offset long, broker_time timestamp, id string, headline string, source string, timestamp timestamp"


def message(offset, id_, day, headline="h"):
    at = dt.datetime(2024, 1, 1, 12, offset, tzinfo=dt.timezone.utc)
    return 0, offset, at, id_, headline, "s", dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


LANDED = [message(1, "a", 1), message(5, "b", 2), message(6, "c", 3), message(7, None, 4), message(8, "d", 5)]
MISSED = [message(2, "b", 6), message(3, "a", 7), message(4, None, 4), message(9, "c", 1), message(10, "new", 5), message(11, "bad", 5, "")]


def rows(df):
    return sorted(((r.offset, r.id, str(r.event_date)) for r in df.collect()), key=str)


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(LANDED, SCHEMA), spark.createDataFrame(MISSED, SCHEMA)


def test_only_dates_that_change_are_written(spark, frames, tmp_path):
    landed, missed = frames
    path = str(tmp_path / "silver")
    lake.write_silver(silver_rows(landed, backfill.ORDER), path)
    files = {f for f in tmp_path.rglob("*.parquet")}
    report = {str(r.event_date): tuple(r)[1:] for r in backfill.repair_silver(missed, path).collect()}
    assert report == {"2024-01-02": (1, 0, 0), "2024-01-04": (1, 1, 1), "2024-01-05": (0, 1, 2), "2024-01-06": (0, 1, 1)}
    everything = rows(silver_rows(landed.unionByName(missed), backfill.ORDER))
    assert rows(spark.read.parquet(path)) == everything
    untouched = {f for f in files if f.parent.name in ("event_date=2024-01-01", "event_date=2024-01-03")}
    assert untouched and all(f.exists() for f in untouched)
    assert backfill.repair_silver(missed, path).count() == 0


def test_a_repair_that_was_cut_off_can_be_repeated(spark, frames, tmp_path):
    landed, missed = frames
    want = silver_rows(landed.unionByName(missed), backfill.ORDER)
    for done in ("2024-01-02", "2024-01-06"):  # the row of id b moves from the first of these dates to the second
        path = str(tmp_path / done)
        lake.write_silver(silver_rows(landed, backfill.ORDER), path)
        part = want.where(F.col("event_date") == done)
        if part.isEmpty():
            part.drop("event_date").write.mode("overwrite").parquet(f"{path}/event_date={done}")
        else:
            lake.replace_partitions(part, path, ["event_date"])
        backfill.repair_silver(missed, path)
        assert rows(spark.read.parquet(path)) == rows(want)
