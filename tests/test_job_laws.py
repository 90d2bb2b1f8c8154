"""Job-level laws: reruns replace, restarts keep state, a broken model fails the job."""

import collections

import pytest
from headwire.plans import gateway, jobs
from headwire.sources.tables import fresh_dir, stream_table
from tests.helpers import spark_rows

COLS = ["id", "seq", "headline", "source", "timestamp", "event_date"]


def test_silver_rerun_replaces_both_tables(spark, sf001):
    work = fresh_dir(spark, "silver-rerun")
    bronze = spark.read.parquet(f"{sf001}/bronze_news.parquet")
    jobs.silver_job(bronze, f"{work}/silver", f"{work}/quarantine")
    first = (spark_rows(spark.read.parquet(f"{work}/silver"), COLS),
             spark_rows(spark.read.parquet(f"{work}/quarantine"), COLS[:5]))
    jobs.silver_job(bronze, f"{work}/silver", f"{work}/quarantine")
    again = (spark_rows(spark.read.parquet(f"{work}/silver"), COLS),
             spark_rows(spark.read.parquet(f"{work}/quarantine"), COLS[:5]))
    assert first == again


def test_seen_merge_rerun_changes_nothing(spark, sf001):
    seen_path = f"{fresh_dir(spark, 'seen-rerun')}/seen"
    spark.read.parquet(f"{sf001}/seen_ids.parquet").write.parquet(seen_path)
    reqs = spark.read.parquet(f"{sf001}/ingest_requests.parquet")
    gateway.merge_seen_ids(reqs, seen_path)
    once = spark_rows(spark.read.parquet(seen_path), ["id", "accepted_at"])
    gateway.merge_seen_ids(reqs, seen_path)
    assert spark_rows(spark.read.parquet(seen_path), ["id", "accepted_at"]) == once


def test_live_job_fails_when_the_model_cannot_load(spark, sf001):
    work = fresh_dir(spark, "no-model")
    stream = stream_table(spark, sf001, "topic_messages")
    with pytest.raises(Exception, match="(?i)path|exist"):
        jobs.run_live_sentiment(stream, f"{work}/missing-model", f"{work}/out", f"{work}/checkpoint")
