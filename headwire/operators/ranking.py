"""Numbering rows and running maxima in a total order without pulling them into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Here the rows are range-partitioned and sorted by Spark, each
partition numbers its own rows, and a table of per-partition sizes (one row
per partition, so its size is bounded by the partition count) supplies the
offsets.  The numbered rows are checkpointed to the shared checkpoint folder
first: range bounds come from sampling, so two evaluations of the sort could
cut partitions differently, and sizes and rows must come from the same cut.
The ordering must be total, i.e. end in a unique key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwire.sources.tables import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order)."""
    mid = F.monotonically_increasing_id()
    numbered = materialize(df.orderBy(*order)
                           .withColumn("_part", F.shiftright(mid, _LOCAL_BITS))
                           .withColumn("_local", mid - F.shiftleft(F.shiftright(mid, _LOCAL_BITS), _LOCAL_BITS)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1).cast("int"))
            .drop("_part", "_local", "_before"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a distributed top-k, then k rows ranked)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def prior_max(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows strictly before each row in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned by it, so
    partitions are balanced even when many rows share one leading value,
    and checkpointed with their partition index.  Each partition's running
    maximum comes from a window inside the partition; the maxima of all
    earlier partitions come from a table with one row per partition (so its
    broadcast is bounded by the partition count).
    """
    parted = materialize(df.repartitionByRange(*[F.col(c) for c in order])
                         .withColumn("_part", F.spark_partition_id()))
    part_max = parted.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.withColumn("_inside", F.max(value).over(inside))
            .join(F.broadcast(earlier), "_part", "left")
            .withColumn(name, F.greatest("_inside", "_before"))
            .drop("_part", "_inside", "_before"))
