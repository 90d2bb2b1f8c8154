"""Running streams, once or until stopped, and keeping their results as tables.

Results of ``update`` mode are kept as one folder per micro-batch,
``<path>/batch_id=<n>``, each overwritten when its batch runs again.  A
replayed batch therefore replaces its earlier output instead of adding to
it, and the current value of a group is its row from the latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headwire.streaming.batch_table import BatchTable, latest_rows


def run_stream(writer: DataStreamWriter, path: str | None = None, *, interval: str | None = None) -> StreamingQuery:
    """Start a stream.  Without ``interval``, process all input present now and wait for the end.

    With ``interval`` (such as "10 seconds") the returned query keeps
    running, and looks for new input that often, until it is stopped (see
    ``finish``).
    """
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if not interval:
        query.awaitTermination()
        _raise_failure(query)
    return query


def finish(query: StreamingQuery) -> None:
    """Let a running stream process what has arrived, then stop it; its checkpoint keeps the progress."""
    query.processAllAvailable()
    query.stop()
    _raise_failure(query)


def _raise_failure(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def update_writer(aggregated: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Writer for an aggregate in update mode: the changed groups of each batch go to the ``BatchTable`` at ``path``."""
    return (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(BatchTable(aggregated.sparkSession, path).write))


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of each group: its row in the latest batch that changed it.

    Reads the last snapshot, if ``take_snapshot`` made one, and the batches after it.
    """
    return latest_rows(keys)(BatchTable(spark, path).read())


def take_snapshot(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Merge the changes kept by ``update_writer`` into one row per group; the stream may be running.

    A snapshot that was cut off is never read, and the changes stay until then.
    """
    BatchTable(spark, path).pack(latest_rows(keys))
