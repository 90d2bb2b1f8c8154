"""Comparing the archive with the ids that the archiver remembers, and repairing it from the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.operators.events import decode_archive, decode_topic
from headwire.plans.jobs import archive_tables
from headwire.sources.archive import archive_lines
from headwire.sources.tables import fresh_dir


def _same_id() -> Column:
    """Ids compare exactly, and NULL is one id."""
    return F.col("id").eqNullSafe(F.col("_id"))


def with_ids(lines: DataFrame) -> DataFrame:
    """Archive lines (``value``) with the ``id`` of their event."""
    return decode_archive(lines.select(F.col("value").alias("line_no"), F.col("value").alias("line"))).select("id", F.col("line_no").alias("value"))


def archive_differences(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """Archived ids that have no line, or several: ``id, problem, lines, partition, offset``.

    The ids come from the saved state of the archive stream, and the
    coordinates name the message that it archived for the id.
    """
    index, archive = archive_tables(spark, out_dir)
    saved = spark.read.format("statestore").load(checkpoint).select(F.col("key.*")).toDF("id")
    counts = with_ids(archive.read()).groupBy(F.col("id").alias("_id")).agg(F.count("*").alias("lines"))
    problem = F.when(F.col("lines") == 0, "lost").when(F.col("lines") > 1, "repeated")
    wrong = (saved.join(counts, _same_id(), "left").select("id", F.coalesce("lines", F.lit(0)).alias("lines"))
             .withColumn("problem", problem).where("problem is not null"))
    kept = index.read().select(F.col("id").alias("_id"), "partition", "offset")
    return wrong.join(kept, _same_id()).select("id", "problem", "lines", "partition", "offset")


def repair_archive(messages: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Restore lost events from the topic's ``messages`` and remove surplus lines; returns the differences found.

    The repaired archive replaces the damaged one in a single step, and the
    archiver's state stays, so it goes on skipping the restored ids.
    """
    spark = messages.sparkSession
    found = f"{fresh_dir(spark, 'archive-repair')}/differences"
    archive_differences(spark, out_dir, checkpoint).write.parquet(found)
    differences = spark.read.parquet(found)
    lost = differences.where("problem = 'lost'").select("partition", "offset")
    events = decode_topic(messages.join(lost, ["partition", "offset"], "left_semi"))
    restored = archive_lines(events, spark.conf.get("spark.sql.session.timeZone")).select(F.col("line").alias("value"))
    repeated = differences.where("problem = 'repeated'").select(F.col("id").alias("_id"))

    def repair(lines: DataFrame) -> DataFrame:
        lines = with_ids(lines)
        once = lines.join(repeated, _same_id(), "left_semi").groupBy("id").agg(F.min("value").alias("value"))
        return lines.join(repeated, _same_id(), "left_anti").select("value").unionByName(once.select("value")).unionByName(restored)

    if not differences.isEmpty():
        archive_tables(spark, out_dir)[1].rewrite(repair)
    return differences
