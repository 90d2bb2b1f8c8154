"""Stream jobs over the topic, run until they have read everything present.

``topic_messages`` is read as a stream of its own files, or, for the
restart queries, replayed into a topic folder in broker-time waves with a
restart of the stream after each wave.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwire.functions import utc_date
from headwire.operators import sentiment
from headwire.operators.events import decode_archive, decode_topic
from headwire.plans import jobs
from headwire.sources.replay import replay, replay_days
from headwire.sources.tables import fresh_dir, load, stream_table
from headwire.sources.topic import publish, read_topic_stream
from headwire.streaming.bulletin import read_bulletin, run_hourly_bulletin
from headwire.streaming.operators import (event_watermark, running_counts, stream_dedup as dedup_stream,
                                          stream_dedup_horizon as dedup_horizon, windowed_counts as window_counts)
from headwire.streaming.batch_table import BatchTable
from headwire.streaming.runner import finish, latest_per_key, run_stream, take_snapshot, update_writer

TOPIC = "topic_messages"
LABELLED = "labelled_headlines"
EVENT_COLUMNS = ["partition", "offset", "id", "headline", "source", "timestamp"]


def _replayed_topic(spark: SparkSession, tables_dir: str, waves: int, run_wave) -> None:
    """Replay the topic table into a fresh topic folder in ``waves``; ``run_wave(folder)`` after each."""
    folder = f"{fresh_dir(spark, 'topic')}/messages"
    replay(load(spark, tables_dir, TOPIC), F.col("timestamp"), folder, waves, lambda _i: run_wave(folder))


# ---------------------------------------------------------------- bronze

def bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every topic message in bronze with its partition and offset; return the table."""
    work = fresh_dir(spark, "bronze")
    jobs.run_bronze_stream(stream_table(spark, tables_dir, TOPIC), f"{work}/bronze", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/bronze").select(*EVENT_COLUMNS)


def bronze_job_resume(spark: SparkSession, tables_dir: str, waves: int = 3) -> DataFrame:
    """Bronze landing stopped and restarted on its checkpoint after each arrival wave."""
    work = fresh_dir(spark, "bronze-resume")
    _replayed_topic(spark, tables_dir, waves, lambda folder: jobs.run_bronze_stream(
        read_topic_stream(spark, folder), f"{work}/bronze", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/bronze").select(*EVENT_COLUMNS)


def topic_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze landing from the topic stream, then silver and quarantine; returns silver."""
    work = fresh_dir(spark, "topic-lake")
    jobs.run_bronze_stream(stream_table(spark, tables_dir, TOPIC), f"{work}/bronze", f"{work}/checkpoint")
    silver_path = f"{work}/silver"
    jobs.silver_job(spark.read.parquet(f"{work}/bronze"), silver_path, f"{work}/quarantine",
                    order=["broker_time", "partition", "offset"])
    return spark.read.parquet(silver_path).select(*EVENT_COLUMNS, "event_date")


# -------------------------------------------------------------- archiver

ARCHIVE_COLUMNS = ["id", "partition", "offset", "headline", "source", "timestamp"]


def _archive_result(spark: SparkSession, out: str) -> DataFrame:
    """Archived events read back from the JSON lines, with the coordinates of their messages.

    Each id is archived once, so the lines and the id index match one to
    one (NULL ids compare equal).
    """
    index, lines = (written.read() for written in jobs.archive_tables(spark, out))
    events = archived_events(lines)
    index = index.select(F.col("id").alias("_id"), "partition", "offset")
    return events.join(index, events["id"].eqNullSafe(index["_id"])).select(*ARCHIVE_COLUMNS)


def archived_events(lines: DataFrame) -> DataFrame:
    return decode_archive(lines.select(F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))).drop("line_no")


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic as JSON lines, first message per id; returns the archive read back."""
    work = fresh_dir(spark, "archive")
    jobs.run_archive_stream(stream_table(spark, tables_dir, TOPIC), work, f"{work}/checkpoint")
    return _archive_result(spark, work)


def archive_job_resume(spark: SparkSession, tables_dir: str, waves: int = 3) -> DataFrame:
    """The archiver stopped and restarted from its checkpoint and id state after each wave."""
    work = fresh_dir(spark, "archive-resume")
    _replayed_topic(spark, tables_dir, waves, lambda folder: jobs.run_archive_stream(
        read_topic_stream(spark, folder), work, f"{work}/checkpoint"))
    return _archive_result(spark, work)


# ---------------------------------------------------------- running counts

def running_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time message count per outlet, kept by a stream in update mode."""
    work = fresh_dir(spark, "source-counts")
    counts = running_counts(decode_topic(stream_table(spark, tables_dir, TOPIC)), ["source"])
    run_stream(update_writer(counts, f"{work}/out", f"{work}/checkpoint"))
    return latest_per_key(spark, f"{work}/out", ["source"])


def _labelled_stream(stream: DataFrame) -> DataFrame:
    return sentiment.with_wordlist_sentiment(decode_topic(stream))


def running_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time word-list label counts per outlet over the topic stream (watermark declared)."""
    work = fresh_dir(spark, "sentiment-counts")
    jobs.run_label_counts(_labelled_stream(stream_table(spark, tables_dir, TOPIC)), f"{work}/out", f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/out", ["source", "sentiment"])


def sentiment_counts_resume(spark: SparkSession, tables_dir: str, waves: int = 3) -> DataFrame:
    """Running sentiment counts restarted from their checkpoint after each arrival wave."""
    work = fresh_dir(spark, "sentiment-resume")
    _replayed_topic(spark, tables_dir, waves, lambda folder: jobs.run_label_counts(
        _labelled_stream(read_topic_stream(spark, folder)), f"{work}/out", f"{work}/checkpoint"))
    return latest_per_key(spark, f"{work}/out", ["source", "sentiment"])


def sentiment_counts_as_of(spark: SparkSession, tables_dir: str, waves: int = 4) -> DataFrame:
    """Label counts per outlet as they stood at the end of each day, from a stream that is restarted after each wave.

    The stream counts per day of arrival, so its batches don't matter.  Its
    changes are merged into a snapshot after every wave but the last.
    """
    work = fresh_dir(spark, "sentiment-as-of")
    keys, finished = ["day", "source", "sentiment"], []

    def count_wave(folder: str) -> None:
        if finished:
            take_snapshot(spark, f"{work}/out", keys)
        labelled = _labelled_stream(read_topic_stream(spark, folder)).withColumn("day", utc_date(F.col("broker_time")))
        run_stream(update_writer(running_counts(labelled, keys), f"{work}/out", f"{work}/checkpoint"))
        finished.append(folder)

    _replayed_topic(spark, tables_dir, waves, count_wave)
    return totals_by_day(latest_per_key(spark, f"{work}/out", keys), ["source", "sentiment"])


def totals_by_day(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Running totals of ``count`` per ``keys`` on every ``day`` that occurs, from a group's first day on: ``as_of, keys..., count``."""
    days = [r["day"] for r in daily.select("day").distinct().orderBy("day").collect()]  # one row per calendar day
    calendar = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    later = F.filter(calendar, lambda day: day > F.col("day"))
    # A day without a change of its own adds nothing, but is reported too.
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.filter(later, lambda day: F.col("next_day").isNull() | (day < F.col("next_day")))
    total = F.sum("count").over(Window.partitionBy(*keys).orderBy("day"))
    return (daily.withColumn("next_day", next_day).withColumn("total", total)
            .select(F.explode(F.concat(F.array("day"), until)).alias("as_of"), *keys, F.col("total").alias("count")))


# ---------------------------------------------------------- window counts

def _run_windows(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, *, slide: str | None = None,
                 keys: list | None = None) -> None:
    counts = window_counts(event_watermark(stream), "10 minutes" if slide else "5 minutes", slide, keys)
    run_stream(update_writer(counts, out, checkpoint))


def _windowed(spark: SparkSession, tables_dir: str, label: str, *, slide=None, keys=None, labelled=False):
    work = fresh_dir(spark, label)
    stream = decode_topic(stream_table(spark, tables_dir, TOPIC))
    if labelled:
        stream = sentiment.with_wordlist_sentiment(stream)
    _run_windows(spark, stream, f"{work}/out", f"{work}/checkpoint", slide=slide, keys=keys)
    return latest_per_key(spark, f"{work}/out", ["window_start", "window_end", *(keys or [])])


def windowed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per 5-minute event-time window under a 10-minute watermark."""
    return _windowed(spark, tables_dir, "windows")


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per 10-minute window sliding every 5 minutes."""
    return _windowed(spark, tables_dir, "sliding-windows", slide="5 minutes")


def windowed_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outlet and 5-minute window."""
    return _windowed(spark, tables_dir, "source-windows", keys=["source"])


def windowed_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list labels per 5-minute window."""
    return _windowed(spark, tables_dir, "sentiment-windows", keys=["sentiment"], labelled=True)


def windowed_counts_multi_batch(spark: SparkSession, tables_dir: str, waves: int = 8) -> DataFrame:
    """Window counts over a topic arriving in many waves; rows behind the watermark are dropped."""
    work = fresh_dir(spark, "windows-waves")
    _replayed_topic(spark, tables_dir, waves, lambda folder: _run_windows(
        spark, decode_topic(read_topic_stream(spark, folder)), f"{work}/out", f"{work}/checkpoint"))
    return latest_per_key(spark, f"{work}/out", ["window_start", "window_end"])


def hourly_bulletin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlet's hourly counts as published when the hour closed, and the events that came too late for them.

    The topic arrives day by day, and the stream is restarted after each day.
    """
    work = fresh_dir(spark, "bulletin")
    folder, keys = f"{work}/topic", ["source"]

    def restart(_day: int) -> None:
        run_hourly_bulletin(decode_topic(read_topic_stream(spark, folder)), f"{work}/out", f"{work}/checkpoint", keys=keys)

    replay_days(load(spark, tables_dir, TOPIC), utc_date(F.col("timestamp")), folder, restart)
    return read_bulletin(spark, f"{work}/out", keys)


# ----------------------------------------------------------------- dedup

def _run_dedup(stream: DataFrame, out: str, checkpoint: str) -> None:
    run_stream(stream.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint), out)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message of each id on the topic stream; repeats skipped with no time limit."""
    work = fresh_dir(spark, "dedup")
    decoded = decode_topic(stream_table(spark, tables_dir, TOPIC)).select(*EVENT_COLUMNS)
    _run_dedup(dedup_stream(decoded), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*ARCHIVE_COLUMNS)


def stream_dedup_horizon(spark: SparkSession, tables_dir: str, waves: int = 4) -> DataFrame:
    """Dedup by id within a 10-minute event-time horizon over a topic arriving in waves."""
    work = fresh_dir(spark, "dedup-horizon")
    _replayed_topic(spark, tables_dir, waves, lambda folder: _run_dedup(
        dedup_horizon(decode_topic(read_topic_stream(spark, folder)).select(*EVENT_COLUMNS)),
        f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*ARCHIVE_COLUMNS)


# -------------------------------------------------------- live sentiment

def train_split(rated: DataFrame) -> DataFrame:
    """Rated items the classifier may learn from: ``item_id`` not divisible by 5."""
    return rated.filter(F.pmod(F.col("item_id"), F.lit(5)) != 0)


def fit_and_save_classifier(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit the headline classifier on the training split of the rated headlines and save it."""
    model = sentiment.fit_classifier(train_split(load(spark, tables_dir, LABELLED)))
    model.write().overwrite().save(path)


def live_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier labels per outlet kept by a stream in update mode; returns the final counts."""
    work = fresh_dir(spark, "live-sentiment")
    model_path = f"{work}/model"
    fit_and_save_classifier(spark, tables_dir, model_path)
    jobs.run_live_sentiment(stream_table(spark, tables_dir, TOPIC), model_path, f"{work}/out", f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/out", ["source", "sentiment"])


# ------------------------------------------------------- all jobs at once

def always_on_feed_job(spark: SparkSession, tables_dir: str, portions: int = 6, interval: str = "1 second",
                       max_files_per_batch: int | None = None) -> DataFrame:
    """The bronze, archive and live count jobs, running together while the topic grows in ``portions``.

    The jobs start on an empty topic, look for messages every ``interval``
    and are stopped after the last portion.  One row per outlet: its bronze
    rows, archived events and live label counts.
    """
    work = fresh_dir(spark, "always-on")
    folder, bronze, archive, counts = (f"{work}/{name}" for name in ("topic", "bronze", "archive", "counts"))
    messages = load(spark, tables_dir, TOPIC)
    publish(messages.limit(0), folder)

    def topic() -> DataFrame:
        return read_topic_stream(spark, folder, max_files_per_trigger=max_files_per_batch)

    running = [
        jobs.run_bronze_stream(topic(), bronze, f"{work}/bronze-progress", interval=interval),
        jobs.run_archive_stream(topic(), archive, f"{work}/archive-progress", interval=interval),
        jobs.run_label_counts(_labelled_stream(topic()), counts, f"{work}/counts-progress", interval=interval),
    ]
    try:
        replay(messages, F.col("timestamp"), folder, portions)
        for query in running:
            finish(query)
    finally:
        for query in running:
            query.stop()
    return feed_summary(spark.read.parquet(bronze), _archive_result(spark, archive),
                        latest_per_key(spark, counts, ["source", "sentiment"]))


def feed_summary(bronze: DataFrame, archived: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Per outlet: ``bronze_rows, archived_events, positive, negative, neutral``; NULL is one outlet."""
    def counted(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("source").agg(F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit(kind))

    kinds = ("bronze_rows", "archived_events", "positive", "negative", "neutral")
    counts = (counted(bronze, "bronze_rows").unionByName(counted(archived, "archived_events"))
              .unionByName(label_counts.withColumnRenamed("sentiment", "kind")))
    return counts.groupBy("source").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).alias(kind) for kind in kinds])


def feed_compaction_job(spark: SparkSession, tables_dir: str, portions: int = 50) -> DataFrame:
    """Pack the bronze table and the archive while their jobs keep adding small files.

    The topic arrives in ``portions``, and both jobs write after each.  One
    row per table: its rows, distinct ids and headline characters, how many
    files its job wrote and how many a reader opens now.
    """
    work = fresh_dir(spark, "compaction")
    folder, messages = f"{work}/topic", load(spark, tables_dir, TOPIC)
    publish(messages.limit(0), folder)
    bronze, (index, archive) = BatchTable(spark, f"{work}/bronze"), jobs.archive_tables(spark, f"{work}/archive")
    running = [
        jobs.run_bronze_batches(read_topic_stream(spark, folder), bronze, f"{work}/bronze-progress", interval="200 milliseconds"),
        jobs.run_archive_stream(read_topic_stream(spark, folder), (index, archive), f"{work}/archive-progress", interval="200 milliseconds"),
    ]

    def pack() -> None:
        for table in (bronze, index, archive):
            table.pack()

    def after_portion(i: int) -> None:
        if i % 16 == 15:
            pack()  # the jobs are busy with this portion
        for query in running:
            query.processAllAvailable()

    try:
        replay(messages, F.col("timestamp"), folder, portions, after_portion)
        for query in running:
            finish(query)
    finally:
        for query in running:
            query.stop()
    pack()
    return table_sizes(bronze.read(), bronze, "bronze").unionByName(table_sizes(archived_events(archive.read()), archive, "archive"))


def table_sizes(events: DataFrame, table: BatchTable, name: str) -> DataFrame:
    """One row on the ``events`` in a table and on its files."""
    return events.agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"),
                      F.coalesce(F.sum(F.length("headline")), F.lit(0)).alias("headline_chars")).select(
        F.lit(name).alias("table_name"), "rows", "ids", "headline_chars",
        F.lit(table.files_written).cast("long").alias("files_before"), F.lit(table.files()).cast("long").alias("files_after"))
