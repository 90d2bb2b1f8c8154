"""Ids that earlier runs took, in a table that Spark buckets by id.

A run deals its own new ids to the buckets and reads each bucket beside
them.  Stored ids are neither shuffled nor sorted, however many there are.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.sources.tables import folders_in

BUCKETS = 32


class IdStore:
    """The ids at ``path``, one folder per run that took them, with further ``columns``.

    ``buckets`` counts when the store is new and stays as it is afterwards.
    Ids are never NULL.
    """

    def __init__(self, spark: SparkSession, path: str, *, columns: str = "accepted_at timestamp", buckets: int = BUCKETS):
        self.spark = spark
        found = [name for name in folders_in(spark, path) if name.startswith("by_id_")]
        self.buckets = int(found[0].removeprefix("by_id_")) if found else buckets
        location = f"{path.rstrip('/')}/by_id_{self.buckets}"
        self._table = f"id_store_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} (id string, {columns}, run string) USING parquet "
                  f"PARTITIONED BY (run) CLUSTERED BY (id) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        if found:
            spark.catalog.recoverPartitions(self._table)  # runs of other sessions

    def ids(self, *, but_not_of: str | None = None) -> DataFrame:
        """What all runs stored, or all but one."""
        stored = self.spark.table(self._table)
        return (stored if but_not_of is None else stored.where(F.col("run") != but_not_of)).drop("run")

    def without_known(self, rows: DataFrame, *, but_not_of: str | None = None) -> DataFrame:
        """The ``rows`` (one per id) whose id no run has stored, or none but the one named."""
        known = self.ids(but_not_of=but_not_of).select("id", F.lit(True).alias("_known"))
        dealt = rows.repartition(self.buckets, "id").hint("shuffle_hash")  # the new rows are held, the stored ones pass by
        return dealt.join(known, "id", "left").where("_known is null").drop("_known")

    def put(self, rows: DataFrame, run: str) -> None:
        """Store the ids of ``run``, in place of those it stored before."""
        columns = [c for c in self.spark.table(self._table).columns if c != "run"]
        self.spark.sql(f"INSERT OVERWRITE TABLE {self._table} PARTITION (run = :run) SELECT * FROM {{rows}}", args={"run": run},
                       rows=rows.select(*columns).repartition(self.buckets, "id"))
