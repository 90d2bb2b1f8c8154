"""Slices of a table in order of time: every row once, and work for more than one task."""

import json

from pyspark.sql import functions as F

from headwire.plans import lakehouse

DAY = 86_400


def messages(spark):
    """Made-up messages of two days, in one file's order of time."""
    value = json.dumps({"id": "ID", "headline": "Rates rise", "source": "wire", "timestamp": "2024-01-01T00:00:00Z"})
    return spark.range(0, 400, 1, 1).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.replace(F.lit(value), F.lit("ID"), F.col("id").cast("string")), "utf-8").alias("value"),
        F.lit("headline_events").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * (DAY // 200)).alias("timestamp"), F.lit(0).alias("timestampType"))


def test_each_daily_load_reads_its_day_in_several_tasks(spark, tmp_path, monkeypatch):
    messages(spark).write.parquet(str(tmp_path / "topic_messages.parquet"))
    tasks, load = [], lakehouse.load_into_silver

    def counted(new_events, *args, **options):
        tasks.append(new_events.rdd.getNumPartitions())
        load(new_events, *args, **options)

    monkeypatch.setattr(lakehouse, "load_into_silver", counted)
    rows = lakehouse.daily_silver_runs(spark, str(tmp_path)).orderBy("run_date").collect()
    assert [(r.rows_added, r.partition_rows) for r in rows] == [(200, 200), (200, 400)]
    assert len(tasks) == 2 and min(tasks) > 1
