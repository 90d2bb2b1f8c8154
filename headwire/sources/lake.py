"""Bronze, silver and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

DEFAULT_FORMAT = "parquet"


def bronze_writer(stream: DataFrame, checkpoint: str, *, fmt: str = DEFAULT_FORMAT) -> DataStreamWriter:
    """Writer that appends every row of a stream to the bronze table; progress lives in ``checkpoint``.

    The file sink commits each micro-batch once, so a restart on the same
    checkpoint neither loses nor repeats rows.
    """
    return stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)


def read_table(spark: SparkSession, path: str, *, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a whole lake table."""
    return spark.read.format(fmt).load(path)


def write_silver(silver: DataFrame, path: str, *, mode: str = "overwrite", fmt: str = DEFAULT_FORMAT) -> None:
    """Write silver partitioned by ``event_date``; overwrite by default so a rerun replaces it.

    Rows are gathered by date first, so the number of files follows the size
    of the data; Spark splits large dates.
    """
    silver.hint("rebalance", "event_date").write.format(fmt).mode(mode).partitionBy("event_date").save(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``rows`` in place of the partitions that they belong to; all other files stay as they are.

    Partitions without new rows stay too.
    """
    (rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_quarantine(rows: DataFrame, path: str, *, mode: str = "overwrite", fmt: str = DEFAULT_FORMAT) -> None:
    """Write quarantined rows, undeduplicated and unpartitioned."""
    rows.write.format(fmt).mode(mode).save(path)
