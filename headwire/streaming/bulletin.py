"""Hourly counts that are published once, when their hour can no longer change.

An hour closes when the latest event time seen is ``delay`` past its end.
Its counts are then published, and events that come later go to a table of
their own.  Spark's append mode publishes in the same way but drops late
events unseen, so that nobody can tell what the published counts lack.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headwire.functions import utc_date, utc_hour_start
from headwire.functions.times import MICROS_PER_HOUR
from headwire.streaming.batch_table import BatchTable
from headwire.streaming.runner import run_stream

_PROGRESS = "latest long, closed_until long, day date"  # event times in microseconds


def run_hourly_bulletin(events: DataFrame, out_dir: str, checkpoint: str, *, keys: list[str], delay: dt.timedelta = dt.timedelta(minutes=10),
                        interval: str | None = None) -> StreamingQuery:
    """Count events per hour of ``timestamp`` and ``keys``; resumable.  See ``read_bulletin``.

    Each batch reads only the counts of hours that the batch before left
    open, and carries on those that it leaves open itself.  All its outputs
    have their own folder, written again if the batch runs again.  Events
    without a time are left out.
    """
    spark = events.sparkSession
    counts, late, progress = (BatchTable(spark, f"{out_dir}/{name}") for name in ("counts", "late", "progress"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("timestamp is not null").withColumn("hour", utc_hour_start(F.col("timestamp"))).persist()
        try:
            seen = batch.agg(F.unix_micros(F.max("timestamp")).alias("latest"), utc_date(F.max("broker_time")).alias("day")).first()
            before = spark.read.schema(_PROGRESS).parquet(f"{progress.path}/batch_id={batch_id - 1}").first() if batch_id else (None, None, None)
            latest = max((t for t in (seen["latest"], before[0]) if t is not None), default=None)
            closed_until = None if latest is None else latest - delay // dt.timedelta(microseconds=1)

            def closed(until):  # the hours that have ended by then
                return F.lit(False) if until is None else F.unix_micros("hour") + MICROS_PER_HOUR <= until

            late.write(batch.where(closed(before[1])), batch_id)
            now = batch.where(~closed(before[1])).groupBy("hour", *keys).agg(F.count("*").alias("events"))
            if batch_id:
                left_open = spark.read.parquet(f"{counts.path}/batch_id={batch_id - 1}").where("not closed").drop("closed")
                now = now.unionByName(left_open).groupBy("hour", *keys).agg(F.sum("events").alias("events"))
            counts.write(now.withColumn("closed", closed(closed_until)), batch_id)
            progress.write(spark.createDataFrame([(latest, closed_until, seen["day"] or before[2])], _PROGRESS), batch_id)
        finally:
            batch.unpersist()

    return run_stream(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), interval=interval)


def read_bulletin(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """What was published for each closed hour, and what came too late: ``hour, keys..., events, late_events, published_on``.

    ``published_on`` is the arrival date of the messages that closed the
    hour.  Both counts together are all events of the hour so far.
    """
    counts, late, progress = (BatchTable(spark, f"{out_dir}/{name}").read() for name in ("counts", "late", "progress"))
    counts = counts.where("closed").select("hour", *keys, "events", F.lit(0).cast("long").alias("late_events")).unionByName(
        late.groupBy("hour", *keys).agg(F.count("*").alias("late_events")).withColumn("events", F.lit(0).cast("long")))
    closings = (progress.where("closed_until is not null").groupBy("day").agg(F.max("closed_until").alias("closed_until"))
                .orderBy("day").collect())  # one row per calendar day
    days = F.array(*[F.struct(F.lit(c["day"]).alias("day"), F.lit(c["closed_until"]).alias("closed_until")) for c in closings])
    published_on = F.get(F.filter(days, lambda c: F.unix_micros("hour") + MICROS_PER_HOUR <= c["closed_until"]), F.lit(0))["day"] if closings else F.lit(None).cast("date")
    return (counts.groupBy("hour", *keys).agg(F.sum("events").alias("events"), F.sum("late_events").alias("late_events"))
            .withColumn("published_on", published_on))
