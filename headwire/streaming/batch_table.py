"""Tables that a stream writes batch by batch, and that are packed while it goes on.

Each micro-batch has its own folder ``batch_id=<n>``, written again if the
batch runs again.  Packing puts the rows of many such folders into one,
``packed=<first>-<last>.<version>``, which appears by a rename when it is
complete.
Readers take the widest folders first and leave out what those contain, so
they see each row once at any moment, whether or not a packing was cut off.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwire.sources import tables

FILE_BYTES = 128 << 20


class BatchTable:
    """The table at ``path``, for the stream that writes it and for readers; one object at a time may pack it."""

    def __init__(self, spark: SparkSession, path: str, *, fmt: str = "parquet", file_bytes: int = FILE_BYTES):
        self.spark, self.path, self.fmt, self.file_bytes = spark, path.rstrip("/"), fmt, file_bytes
        self.files_written = 0
        self._made: list[str] = []
        self._replaced: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; made for ``foreachBatch``.  One that is packed already is a repetition and not written."""
        if any(first <= batch_id <= last for first, last, name in self._folders() if name.startswith("packed=")):
            return
        name = f"batch_id={batch_id}"
        batch.write.format(self.fmt).mode("overwrite").save(f"{self.path}/{name}")
        self._made.append(name)
        self.files_written += tables.data_files(self.spark, f"{self.path}/{name}")[0]

    def _folders(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and name of each folder; of equal ranges, the newest first."""
        found = []
        for name in tables.folders_in(self.spark, self.path):
            kind, _, batches = name.partition("=")
            if kind in ("batch_id", "packed"):
                first, _, last = batches.partition("-")
                last, _, version = last.partition(".")
                found.append((-int(version or -1), int(first), int(last or first), name))
        return [part[1:] for part in sorted(found)]

    def parts(self) -> list[tuple[int, int, str]]:
        """The folders that hold all rows written by now, each once: first batch, last batch, name."""
        parts, done = [], -1
        for first, last, name in sorted(self._folders(), key=lambda part: (part[0], -part[1])):
            if first > done and tables.is_complete(self.spark, f"{self.path}/{name}"):
                parts.append((first, last, name))
                done = last
        return parts

    def read(self, *, schema: T.StructType | None = None) -> DataFrame:
        """All rows written by now, with the ``batch_id`` that wrote them or the last one packed with them.

        A table without rows needs a ``schema``.
        """
        parts = self.parts()
        if not parts and schema is not None:
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
        return self._rows(parts, schema)

    def _rows(self, parts: list, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        rows = (reader.schema(schema) if schema else reader).load([f"{self.path}/{name}" for _, _, name in parts])
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch_id=|packed=\d+-)(\d+)[^/]*/[^/]*$", 1).cast("long")
        return rows.select("*", batch.alias("batch_id"))

    def files(self) -> int:
        """How many data files a reader opens now."""
        return sum(tables.data_files(self.spark, f"{self.path}/{name}")[0] for _, _, name in self.parts())

    def pack(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Put the newest small folders into one with large files.

        With ``merge``, all rows are merged, and ``merge`` makes the new ones
        from them.  Folders replaced by the packing before this one are
        removed, if this object wrote them; readers that started since then
        don't use them.
        """
        chosen, size = [], 0
        for part in reversed(self.parts()):
            part_size = tables.data_files(self.spark, f"{self.path}/{part[2]}")[1]
            if merge is None and part_size >= self.file_bytes:
                break
            chosen.insert(0, part)
            size += part_size
        if len(chosen) > 1:
            self._replace(chosen, size, merge)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows written by now with what ``change`` makes of them, in one step."""
        parts = self.parts()
        self._replace(parts, sum(tables.data_files(self.spark, f"{self.path}/{name}")[1] for _, _, name in parts), change)

    def _replace(self, chosen: list, size: int, merge: Callable[[DataFrame], DataFrame] | None) -> None:
        rows = self._rows(chosen)
        rows = merge(rows) if merge else rows
        range_ = f"packed={chosen[0][0]}-{chosen[-1][1]}."
        version = 1 + max((int(name.removeprefix(range_)) for _, _, name in self._folders() if name.startswith(range_)), default=-1)
        staged, name = f"{self.path}/_packing-{uuid.uuid4().hex[:12]}", f"{range_}{version}"
        rows.drop("batch_id").coalesce(max(1, math.ceil(size / self.file_bytes))).write.format(self.fmt).save(staged)
        tables.publish_folder(self.spark, staged, f"{self.path}/{name}")
        self._made.append(name)
        for old in self._replaced:
            tables.remove_folder(self.spark, f"{self.path}/{old}")
            self._made.remove(old)
        self._replaced = [part[2] for part in chosen if part[2] in self._made]


def latest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A ``merge`` for tables of changed groups: the row of each group in the latest batch that has it."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge
