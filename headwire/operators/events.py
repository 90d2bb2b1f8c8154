"""Decoding topic messages and archive lines into events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.functions import encode_event, event_from_members, is_blank, is_object, lenient_members
from headwire.operators.fence import fence

DECODED_COLUMNS = ["partition", "offset", "broker_time", "id", "headline", "source", "timestamp"]


def decode_topic(messages: DataFrame, *, object_flag: bool = False) -> DataFrame:
    """One row per message: partition, offset, broker_time and the four event columns.

    The payload is read as UTF-8 JSON.  Text that is not one JSON object gives
    four NULLs; members follow the lenient rules of ``event_from_members``.
    No message is dropped.  With ``object_flag`` an ``is_object`` column tells
    payloads that were one JSON object from the rest.
    """
    parsed = fence(messages.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("_text"), lenient_members(F.col("value").cast("string")).alias("_m")))
    extra = [is_object(F.col("_m")).alias("is_object")] if object_flag else []
    return parsed.select("partition", "offset", "broker_time", *event_from_members(F.col("_m"), F.col("_text")), *extra)


def decode_archive(lines: DataFrame) -> DataFrame:
    """Events of archive lines (``line_no, line``) under the fixed four-field schema.

    Blank lines give no row; a line that is not one JSON object gives a row of
    NULLs; nothing is inferred.
    """
    parsed = fence(lines.filter(~is_blank(F.col("line")))
                   .select("line_no", "line", lenient_members(F.col("line")).alias("_m")))
    return parsed.select("line_no", *event_from_members(F.col("_m"), F.col("line")))


def encode_events(events: DataFrame) -> DataFrame:
    """Keyless topic messages for events: ``key`` NULL and ``value`` the event's UTF-8 JSON.

    Other columns of ``events`` are kept, so callers can carry coordinates
    such as a request sequence alongside the payload.
    """
    tz = events.sparkSession.conf.get("spark.sql.session.timeZone")
    return events.select(
        "*",
        F.lit(None).cast("binary").alias("key"),
        encode_event(F.col("id"), F.col("headline"), F.col("source"), F.col("timestamp"), tz).alias("value"))
