"""Repairing the lake after an outage: fetch missed messages by offset and replace only the silver dates that change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.operators.events import decode_topic
from headwire.operators.quality import filter_invalid, silver_rows
from headwire.plans.jobs import BRONZE_COLUMNS
from headwire.sources import lake
from headwire.sources.tables import folders_in, fresh_dir
from headwire.sources.topic import between_offsets
from headwire.streaming.batch_table import BatchTable

ORDER = ["broker_time", "partition", "offset"]
_PLACE = ["partition", "offset"]


def read_landings(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze as landed by several streams and backfills, each in its own folder under ``bronze_path``."""
    landed = [BatchTable(spark, f"{bronze_path}/{name}").read().select(*BRONZE_COLUMNS) for name in folders_in(spark, bronze_path)]
    rows = landed[0]
    for more in landed[1:]:
        rows = rows.unionByName(more)
    return rows


def missed_offsets(bronze: DataFrame, outage_start: str) -> tuple[dict[int, int], dict[int, int]]:
    """Per topic partition, the first offset that a stream missed when it stopped at ``outage_start``, and the first it read again.

    Offsets rise with arrival time.  Partitions without messages before or
    after the outage are missing from the first or second result.
    """
    before = F.col("broker_time") < F.lit(outage_start).cast("timestamp")
    rows = bronze.groupBy("partition").agg(F.max(F.when(before, F.col("offset"))).alias("last"),
                                           F.min(F.when(~before, F.col("offset"))).alias("next")).collect()  # one row per partition
    return {r["partition"]: r["last"] + 1 for r in rows if r["last"] is not None}, {r["partition"]: r["next"] for r in rows if r["next"] is not None}


def backfill(messages: DataFrame, starts: dict[int, int], ends: dict[int, int], bronze_path: str, silver_path: str, quarantine_path: str, *,
             run: str) -> DataFrame:
    """Add the topic's messages from ``starts`` up to ``ends`` to bronze, quarantine and silver; returns the changed silver dates.

    The lake then holds what it would hold without the outage.  The result
    has one row per ``event_date`` that lost or gained rows: ``removed_rows,
    added_rows, rows_after``.  A repair that was cut off can be run again
    under its name, and a further run changes nothing.
    """
    spark = messages.sparkSession
    landed = BatchTable(spark, f"{bronze_path}/backfill-{run}")
    landed.write(decode_topic(between_offsets(messages, starts, ends)).select(*BRONZE_COLUMNS), 0)
    missed = landed.read().drop("batch_id")
    bad, held = filter_invalid(missed), spark.read.parquet(quarantine_path)
    staged = f"{fresh_dir(spark, 'backfill')}/quarantine"
    bad.join(held.select(*_PLACE), _PLACE, "left_anti").select(*held.columns).write.parquet(staged)
    spark.read.schema(held.schema).parquet(staged).write.mode("append").parquet(quarantine_path)
    return repair_silver(missed, silver_path)


def repair_silver(missed: DataFrame, silver_path: str) -> DataFrame:
    """Give silver the first valid message of each id again, now that ``missed`` ones are known; returns the changed dates.

    Only dates that lose or gain a row are written; all other files stay.
    """
    spark = missed.sparkSession
    staging = fresh_dir(spark, "silver-repair")
    silver = spark.read.parquet(silver_path)
    columns = silver.columns
    found = silver_rows(missed, ORDER).select(*columns)
    rivals = silver.join(found.select(F.col("id").alias("_id")), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    firsts = (rivals.unionByName(found).groupBy(F.col("id").alias("_id")).agg(F.min(F.struct(*ORDER)).alias("_first")))

    def compared(rows):
        return rows.join(firsts, F.col("id").eqNullSafe(F.col("_id")))

    is_first = F.struct(*ORDER) == F.col("_first")
    added = compared(found).where(is_first).join(rivals.select(*_PLACE), _PLACE, "left_anti").select(*columns, F.lit(1).alias("added"))
    removed = compared(rivals).where(~is_first).select(*columns, F.lit(0).alias("added"))
    added.unionByName(removed).write.parquet(f"{staging}/changes")
    changes = spark.read.schema(added.schema).parquet(f"{staging}/changes")
    dates = [r["event_date"] for r in changes.select("event_date").distinct().collect()]  # one row per calendar day

    touched = silver.where(F.col("event_date").isin(dates))
    kept = touched.join(changes.where("added = 0").select(*_PLACE), _PLACE, "left_anti")
    kept.unionByName(changes.where("added = 1").drop("added")).write.parquet(f"{staging}/dates")
    repaired = spark.read.schema(silver.schema).parquet(f"{staging}/dates")
    sizes = repaired.groupBy("event_date").agg(F.count("*").alias("rows_after"))
    report = (changes.groupBy("event_date").agg(F.count_if(F.col("added") == 0).alias("removed_rows"), F.sum("added").alias("added_rows"))
              .join(sizes, "event_date", "left").select("event_date", "removed_rows", "added_rows", F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    report.write.parquet(f"{staging}/report")
    report = spark.read.schema(report.schema).parquet(f"{staging}/report")
    lake.replace_partitions(repaired, silver_path, ["event_date"])
    for row in report.where("rows_after = 0").collect():
        repaired.limit(0).drop("event_date").write.mode("overwrite").parquet(f"{silver_path}/event_date={row['event_date']}")
    return report
