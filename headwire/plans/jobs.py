"""The feed's jobs, wired from operators to sources and sinks.

Paths, formats and the scorer are arguments.  Stream jobs keep their
progress and their per-key state (ids already accepted or archived) in a
checkpoint, and write every micro-batch's output to its own
``batch_id=<n>`` folder, overwritten if the batch runs again, so a restart
or a replayed batch neither loses nor repeats output.  A stream job ends
when it has read all input present, or, given an ``interval``, keeps looking
for new input that often and returns its running query.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headwire.functions import canonical_uuid
from headwire.operators.contract import check_requests
from headwire.operators.events import DECODED_COLUMNS, decode_topic, encode_events
from headwire.operators.quality import filter_invalid, silver_rows
from headwire.operators.reports import preview, report_table
from headwire.operators.sentiment import classify, load_classifier
from headwire.operators.verdicts import claim_stream, gateway_counts, label_claimed_batch, label_requests
from headwire.sources import lake
from headwire.sources.archive import archive_lines
from headwire.sources.id_store import BUCKETS, IdStore
from headwire.sources.tables import fresh_dir
from headwire.streaming.batch_table import BatchTable
from headwire.streaming.first_seen import first_rows, with_new_keys
from headwire.streaming.operators import event_watermark, running_counts
from headwire.streaming.runner import batch_folder, run_stream, update_writer

EVENT_COLUMNS = ["request_seq", "received_at", "id", "headline", "source", "timestamp"]
COUNTERS = ("total_requests", "accepted_events", "rejected_events", "duplicate_events")
SEEN_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("accepted_at", T.TimestampType())])


# ---------------------------------------------------------------- gateway

def write_ingest_outputs(labelled: DataFrame, batch_id: int, state_dir: str, seen_path: str, run: str, *,
                         topic_partitions: int = 8) -> None:
    """Write one batch of labelled requests, each output into this run's own ``batch_id`` folder.

    Outputs under ``state_dir``: ``verdicts``, ``rejections`` (field and code
    per failing field), ``topic`` (the published messages) and ``metrics``
    (one row of this batch's counters, observed while the verdicts are
    written; see ``gateway_counters``).  The accepted ids go to the seen-id
    table.  Messages are keyless; the topic partition is a hash of the id and
    the offset is the request sequence.
    """
    spark = labelled.sparkSession

    def folder(output: str) -> str:
        return batch_folder(f"{state_dir}/{output}/run={run}", batch_id)

    counted = Observation()
    (labelled.select(*EVENT_COLUMNS, "verdict", F.col("_errors").alias("errors")).observe(counted, *gateway_counts())
     .write.mode("overwrite").parquet(folder("verdicts")))
    write_counters(spark, counted.get, folder("metrics"))
    verdicts = spark.read.parquet(folder("verdicts"))
    (verdicts.filter(F.col("verdict") == "rejected")
     .select("request_seq", F.explode("errors").alias("e"))
     .select("request_seq", F.col("e.field").alias("field"), F.col("e.code").alias("code"))
     .write.mode("overwrite").parquet(folder("rejections")))
    accepted = verdicts.filter(F.col("verdict") == "accepted")
    messages = encode_events(accepted).select(
        "key", "value",
        F.lit("headline_events").alias("topic"),
        F.pmod(F.xxhash64("id"), F.lit(topic_partitions)).cast("int").alias("partition"),
        F.col("request_seq").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    messages.write.mode("overwrite").parquet(folder("topic"))
    IdStore(spark, seen_path).put(accepted.select("id", F.col("received_at").alias("accepted_at")), f"{run}-{batch_id}")


def write_counters(spark: SparkSession, counters: dict, path: str) -> None:
    """Write counters observed during another write as one row; a counter that saw no row is 0."""
    row = [F.lit(counters.get(name, 0)).cast("long").alias(name) for name in COUNTERS]
    spark.range(1, numPartitions=1).select(*row).write.mode("overwrite").parquet(path)


def start_seen_ids(ids: DataFrame, seen_path: str, *, buckets: int = BUCKETS) -> None:
    """Start a seen-id table with ids accepted before (``id, accepted_at``), in canonical form.

    Every run reads the table in ``buckets`` tasks.
    """
    known = ids.select(canonical_uuid(F.col("id")).alias("id"), "accepted_at").where("id is not null")
    IdStore(ids.sparkSession, seen_path, buckets=buckets).put(known, "earlier")


def read_seen_ids(spark: SparkSession, seen_path: str) -> DataFrame:
    """The seen-id table (``id, accepted_at``) with what every run added."""
    return spark.read.schema(SEEN_SCHEMA).option("recursiveFileLookup", "true").parquet(seen_path)


def ingest_job(requests: DataFrame, seen_path: str, state_dir: str, *, run: str) -> None:
    """The gateway over a table of requests, as one batch.

    Every run has a name.  Runs share the seen-id table and ``state_dir``:
    each adds its messages, verdicts and counters to those of earlier runs
    and treats their accepted ids as duplicates.  Repeating a run under its
    name replaces what it wrote, so an interrupted run can be retried.  The
    seen-id table (see ``start_seen_ids``) is bucketed, so a run shuffles its
    own ids only.
    """
    seen_ids = IdStore(requests.sparkSession, seen_path)
    labelled = label_requests(check_requests(requests), lambda firsts: seen_ids.without_known(firsts, but_not_of=f"{run}-0"),
                              (*EVENT_COLUMNS, "_errors"))
    write_ingest_outputs(labelled, 0, state_dir, seen_path, run)


def gateway_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    """The gateway's counters over all runs: sums of the per-batch metrics rows."""
    metrics = spark.read.parquet(f"{state_dir}/metrics")
    return metrics.agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])


def run_ingest_stream(requests_stream: DataFrame, seen_path: str, state_dir: str, checkpoint: str, *, run: str,
                      interval: str | None = None) -> StreamingQuery:
    """The gateway as a stream; resumable from ``checkpoint``.

    Claimed ids live in the stream's state store (the seen-id table enters it
    as a stream of files), so a retry after a restart is still a duplicate
    and each batch only looks up its own ids.  Each micro-batch is written
    once to ``state_dir/staging`` and labelled from there, so the stateful
    plan is evaluated once per batch.  Outputs are those of ``ingest_job``,
    under the name ``run``.
    """
    seen_stream = (requests_stream.sparkSession.readStream.schema(SEEN_SCHEMA)
                   .option("recursiveFileLookup", "true").parquet(seen_path))
    stream = claim_stream(check_requests(requests_stream), seen_stream, (*EVENT_COLUMNS, "_errors"))

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = batch_folder(f"{state_dir}/staging/run={run}", batch_id)
        batch.write.mode("overwrite").parquet(staged)
        labelled = label_claimed_batch(batch.sparkSession.read.parquet(staged))
        write_ingest_outputs(labelled, batch_id, state_dir, seen_path, run)

    return run_stream(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), interval=interval)


def ingest_outputs(spark: SparkSession, state_dir: str) -> dict:
    """The gateway's tables over all runs: verdicts, rejections, topic and a one-row metrics frame."""
    tables = {name: spark.read.parquet(f"{state_dir}/{name}") for name in ("verdicts", "rejections", "topic")}
    return tables | {"metrics": gateway_counters(spark, state_dir)}


# ------------------------------------------------------------- archiver

def archive_tables(spark: SparkSession, out_dir: str) -> tuple[BatchTable, BatchTable]:
    """The archiver's outputs: an index (id and message coordinates) and the archive (one JSON line per event)."""
    return BatchTable(spark, f"{out_dir}/index"), BatchTable(spark, f"{out_dir}/archive", fmt="text")


def write_archive_batch(firsts: DataFrame, batch_id: int, index: BatchTable, lines: BatchTable) -> None:
    """Write one micro-batch of newly archived events to both tables."""
    spark = firsts.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone")
    index.write(firsts, batch_id)
    lines.write(archive_lines(spark.read.schema(firsts.schema).parquet(batch_folder(index.path, batch_id)), tz), batch_id)


def run_archive_stream(topic_stream: DataFrame, out_dir: str | tuple[BatchTable, BatchTable], checkpoint: str, *,
                       interval: str | None = None) -> StreamingQuery:
    """Archive the first message of each id, once; resumable.  ``out_dir`` may also be the ``archive_tables`` in it.

    Payloads that are not JSON objects are skipped.  Which ids were archived
    is kept in the stream's state store, so it survives restarts and each
    batch only looks up its own ids.
    """
    decoded = decode_topic(topic_stream, object_flag=True).filter(F.col("is_object")).select(*DECODED_COLUMNS)
    outputs = archive_tables(topic_stream.sparkSession, out_dir) if isinstance(out_dir, str) else out_dir

    def process(batch: DataFrame, batch_id: int) -> None:
        write_archive_batch(first_rows(batch, "id", ["broker_time", "partition", "offset"]), batch_id, *outputs)

    writer = with_new_keys(decoded, "id").writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return run_stream(writer, interval=interval)


# ---------------------------------------------------------------- bronze

BRONZE_COLUMNS = ["partition", "offset", "broker_time", "id", "headline", "source", "timestamp"]


def run_bronze_stream(topic_stream: DataFrame, bronze_path: str, checkpoint: str, *, fmt: str = lake.DEFAULT_FORMAT,
                      interval: str | None = None) -> StreamingQuery:
    """Land every topic message, valid or not, in bronze; resumable, exactly once per message."""
    decoded = decode_topic(topic_stream).select(*BRONZE_COLUMNS)
    return run_stream(lake.bronze_writer(decoded, checkpoint, fmt=fmt), bronze_path, interval=interval)


def run_bronze_batches(topic_stream: DataFrame, bronze: BatchTable, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
    """Land every topic message in a bronze table that can be packed while the stream runs; resumable."""
    decoded = decode_topic(topic_stream).select(*BRONZE_COLUMNS)
    return run_stream(decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(bronze.write), interval=interval)


# ---------------------------------------------------------------- silver

def silver_job(bronze: DataFrame, silver_path: str, quarantine_path: str, *, order: list[str] | None = None,
               mode: str = "overwrite", fmt: str = lake.DEFAULT_FORMAT) -> None:
    """Split bronze into silver (first valid row per id, by ``event_date``) and quarantine.

    With the default ``overwrite`` a rerun on the same bronze leaves both
    tables as after one run.
    """
    lake.write_quarantine(filter_invalid(bronze), quarantine_path, mode=mode, fmt=fmt)
    lake.write_silver(silver_rows(bronze, order), silver_path, mode=mode, fmt=fmt)


def merge_into_silver(new_events: DataFrame, silver_path: str, quarantine_path: str, order: list[str], *,
                      schema: T.StructType | None = None) -> None:
    """Upsert newly landed events into an existing silver table, in place.

    Per exact id (NULL one group) the first valid new row in ``order`` is a
    candidate; it is appended only when silver has no row with that id, so
    existing rows never change and a rerun appends nothing.  Invalid new rows
    are appended to quarantine unless a row with the same message
    coordinates (``partition, offset``) is already there.  Pass silver's
    ``schema`` if the table may still be empty.
    """
    spark = new_events.sparkSession
    reader = spark.read.schema(schema) if schema else spark.read
    current = reader.parquet(silver_path)
    existing = current.select(F.col("id").alias("_id"))
    candidates = silver_rows(new_events, order)
    inserts = candidates.join(existing, candidates["id"].eqNullSafe(existing["_id"]), "left_anti")
    staging = fresh_dir(spark, "silver-merge-staging")
    staged = f"{staging}/silver"
    inserts.withColumn("origin", F.lit("topic")).write.parquet(staged)
    staged_rows = spark.read.parquet(staged)
    lake.write_silver(staged_rows.select(*[
        F.col(c) if c in staged_rows.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
        for c in current.columns]), silver_path, mode="append")

    quarantined = (spark.read.parquet(quarantine_path).select(F.col("partition").alias("_p"), F.col("offset").alias("_o"))
                   .where("_p is not null and _o is not null"))
    bad = filter_invalid(new_events)
    fresh = bad.join(quarantined, (bad["partition"] == quarantined["_p"]) & (bad["offset"] == quarantined["_o"]),
                     "left_anti")
    staged_bad = f"{staging}/quarantine"
    fresh.write.parquet(staged_bad)
    current_q = spark.read.parquet(quarantine_path)
    spark.read.parquet(staged_bad).select(*current_q.columns).write.mode("append").parquet(quarantine_path)


def load_into_silver(new_events: DataFrame, silver_path: str, quarantine_path: str, known_ids: IdStore, *, run: str,
                     order: list[str]) -> None:
    """Add one run of newly landed events to silver: the first valid row, in ``order``, of each id that no run has brought.

    Runs have names and bring different messages.  ``known_ids`` holds the
    ids of all runs, so silver itself isn't read.  Each run has its own
    folder under the dates it touches and under quarantine; repeating a run
    replaces those, so an interrupted run can be retried.
    """
    spark = new_events.sparkSession
    stored_id = F.coalesce(F.concat(F.lit("="), "event_id"), F.lit("null"))  # silver takes NULL as one id
    candidates = silver_rows(new_events, order).withColumnRenamed("id", "event_id").withColumn("id", stored_id)
    staged = f"{fresh_dir(spark, 'silver-load')}/new"
    known_ids.without_known(candidates, but_not_of=run).write.parquet(staged)
    inserts = spark.read.schema(candidates.schema).parquet(staged)
    silver = inserts.drop("id").withColumnRenamed("event_id", "id").withColumn("run", F.lit(run))
    quarantine = filter_invalid(new_events).withColumn("run", F.lit(run))
    with ThreadPoolExecutor() as pool:  # most rows have one date, so a few tasks write silver; the rest goes on beside them
        writes = [pool.submit(lake.replace_partitions, silver, silver_path, ["event_date", "run"]),
                  pool.submit(lake.replace_partitions, quarantine, quarantine_path, ["run"]),
                  pool.submit(known_ids.put, inserts, run)]
    for write in writes:
        write.result()


# ---------------------------------------------------------- live sentiment

def run_live_sentiment(topic_stream: DataFrame, model_path: str, out_dir: str, checkpoint: str, *,
                       interval: str | None = None) -> StreamingQuery:
    """Label each message with the saved classifier and keep running counts per outlet and label.

    The model is loaded before the stream starts, so a model that fails to
    load fails the job.  Each batch's changed groups go to ``out_dir``.
    """
    model = load_classifier(model_path)
    return run_label_counts(classify(decode_topic(topic_stream), model), out_dir, checkpoint, interval=interval)


def run_label_counts(labelled_stream: DataFrame, out_dir: str, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
    """Keep running counts per outlet and label of messages with a ``sentiment`` column.

    Late rows count: event time is not a grouping key, so the declared
    watermark drops nothing here.
    """
    counts = running_counts(event_watermark(labelled_stream), ["source", "sentiment"])
    return run_stream(update_writer(counts, out_dir, checkpoint), interval=interval)


# ---------------------------------------------------------------- reports

def report_job(events: DataFrame, work_path: str, *, show: bool = True, k: int = 10) -> DataFrame:
    """The four archive reports in one frame; the decoded archive is written once and reused.

    With ``show`` the first 20 archived rows are printed untruncated.
    ``work_path`` must not exist yet; the decoded archive is written there.
    """
    events.write.parquet(work_path)
    scanned = events.sparkSession.read.parquet(work_path)
    if show:
        preview(scanned, ["line_no"]).show(20, truncate=False)
    return report_table(scanned, k)
