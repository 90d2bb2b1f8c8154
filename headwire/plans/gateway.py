"""Queries over the gateway's request log (``ingest_requests``) and ``seen_ids``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.operators import contract, verdicts
from headwire.operators.events import decode_topic
from headwire.plans import jobs
from headwire.sources.replay import replay
from headwire.sources.tables import fresh_dir, load
from headwire.sources.topic import read_topic_stream


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ingest_requests")


def seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "seen_ids")


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_seq, valid`` under the strict event contract."""
    return contract.validate_contract(requests(spark, tables_dir))


def rejection_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing field of every invalid request, with its code."""
    return contract.rejection_details(requests(spark, tables_dir))


def rejection_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection details per (field, code)."""
    return contract.rejection_code_counts(requests(spark, tables_dir))


def canonical_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical UUID of each request's id text."""
    return contract.canonical_ids(requests(spark, tables_dir))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed UTC instant of each request's time member."""
    return contract.parse_event_times(requests(spark, tables_dir))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests as canonical events."""
    return contract.normalize_events(requests(spark, tables_dir))


def ingest_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """accepted / duplicate / rejected for every request."""
    return verdicts.ingest_verdicts(requests(spark, tables_dir), seen(spark, tables_dir))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway counters over the whole log."""
    return verdicts.ingest_metrics(requests(spark, tables_dir), seen(spark, tables_dir))


def ingest_metrics_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway counters per UTC hour of arrival."""
    return verdicts.ingest_metrics_by_hour(requests(spark, tables_dir), seen(spark, tables_dir))


def source_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway counters and rejected / duplicate shares per outlet as sent."""
    return verdicts.source_rejection_rates(requests(spark, tables_dir), seen(spark, tables_dir))


def retry_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sent by several valid requests, and how many distinct contents they carried."""
    return verdicts.retry_ids(requests(spark, tables_dir))


def merge_seen_ids(requests_df: DataFrame, seen_path: str) -> None:
    """Add the ids accepted from ``requests_df`` to the seen-id table at ``seen_path``, in place.

    Accepted ids are never already present, so the upsert is an append of
    new rows; existing rows are untouched and a rerun appends nothing.
    """
    spark = requests_df.sparkSession
    new_rows = verdicts.new_seen_rows(requests_df, spark.read.parquet(seen_path))
    staged = f"{fresh_dir(spark, 'seen-merge')}/new"
    new_rows.write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(seen_path)


def seen_ids_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seen-id table after merging the request log's accepted ids into a copy of it."""
    seen_path = f"{fresh_dir(spark, 'seen-ids')}/seen_ids"
    seen(spark, tables_dir).write.parquet(seen_path)
    merge_seen_ids(requests(spark, tables_dir), seen_path)
    return spark.read.parquet(seen_path).select("id", "accepted_at")


def run_ingest(spark: SparkSession, tables_dir: str) -> str:
    """Run the gateway job over the whole request log; returns its state folder.

    The job works on its own copy of the seen-id table (``<state>/seen_ids``),
    which it extends with the ids it accepts.
    """
    state, seen_path = _fresh_state(spark, tables_dir, "ingest")
    jobs.ingest_job(requests(spark, tables_dir), seen_path, state, run="whole-log")
    return state


def _fresh_state(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """A new state folder for the gateway, and in it a copy of the seen-id table."""
    state = fresh_dir(spark, label)
    jobs.start_seen_ids(seen(spark, tables_dir), f"{state}/seen_ids")
    return state, f"{state}/seen_ids"


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages the gateway publishes: ``request_seq, key, value`` (UTF-8 JSON)."""
    topic = spark.read.parquet(f"{run_ingest(spark, tables_dir)}/topic")
    return topic.select(F.col("offset").alias("request_seq"), "key", "value")


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gateway job; return the published events decoded back from the topic."""
    topic = spark.read.parquet(f"{run_ingest(spark, tables_dir)}/topic")
    return decode_topic(topic).select(F.col("offset").alias("request_seq"), "id", "headline", "source", "timestamp")


def ingest_job_resume(spark: SparkSession, tables_dir: str, waves: int = 3) -> DataFrame:
    """Run the gateway as a stream over requests arriving in waves, restarting it after each.

    Every wave appends the next slice of the log (in ``request_seq`` order)
    to an inbox folder and restarts the stream on the same checkpoint.
    Returns the verdicts of all requests after the last wave.
    """
    state, seen_path = _fresh_state(spark, tables_dir, "ingest-stream")
    log = requests(spark, tables_dir)

    def restart(_wave: int) -> None:
        jobs.run_ingest_stream(_arriving(log, f"{state}/inbox"), seen_path, state, f"{state}/checkpoint", run="stream")

    replay(log, F.col("request_seq"), f"{state}/inbox", waves, restart)
    return spark.read.parquet(f"{state}/verdicts").select("request_seq", "id", "verdict")


def _arriving(log: DataFrame, inbox: str) -> DataFrame:
    """The files of ``inbox``, which hold requests like ``log``, as a stream."""
    return log.sparkSession.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(inbox)


def run_ingest_in_two(spark: SparkSession, tables_dir: str, share: float = 0.5) -> str:
    """Take the first ``share`` of the request log as a stream and the rest as a separate batch run.

    Both runs share the topic and the seen-id table, but no other progress.
    Returns their state folder.
    """
    state, seen_path = _fresh_state(spark, tables_dir, "ingest-runs")
    log = requests(spark, tables_dir)
    cut = log.agg(F.percentile_approx("request_seq", share, 10000)).first()[0]
    log.where(F.col("request_seq") <= cut).write.parquet(f"{state}/inbox")
    jobs.run_ingest_stream(_arriving(log, f"{state}/inbox"), seen_path, state, f"{state}/checkpoint", run="stream")
    jobs.ingest_job(log.where(F.col("request_seq") > cut), seen_path, state, run="batch")
    return state


def ingest_successive_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events on the topic after a streaming run and a later batch run of the gateway, each once."""
    topic = spark.read.parquet(f"{run_ingest_in_two(spark, tables_dir)}/topic")
    return decode_topic(topic).select("id", "headline", "source", "timestamp")


def gateway_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway, then bronze landing from the published topic, then silver; returns silver."""
    state = run_ingest(spark, tables_dir)
    work = fresh_dir(spark, "gateway-lake")
    bronze_path, checkpoint = f"{work}/bronze", f"{work}/checkpoint"
    jobs.run_bronze_stream(read_topic_stream(spark, f"{state}/topic"), bronze_path, checkpoint)
    silver_path, quarantine_path = f"{work}/silver", f"{work}/quarantine"
    jobs.silver_job(spark.read.parquet(bronze_path), silver_path, quarantine_path,
                    order=["broker_time", "partition", "offset"])
    return spark.read.parquet(silver_path).select("id", "headline", "source", "timestamp", "event_date")
