"""Statistics of the topic: blank headlines, late and redelivered messages, estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.functions import is_blank, member_types, utc_date
from headwire.operators.reports import keyword_order, keyword_counts
from headwire.operators.ranking import prior_max, top_k

ARRIVAL_ORDER = ["broker_time", "partition", "offset"]


def blank_headlines(decoded: DataFrame) -> DataFrame:
    """``partition, offset, is_blank, is_empty`` for every non-NULL headline."""
    h = F.col("headline")
    return decoded.filter(h.isNotNull()).select("partition", "offset", is_blank(h).alias("is_blank"),
                                                (h == "").alias("is_empty"))


def late_rows(decoded: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Messages whose event time is more than ``delay_seconds`` behind the latest event time before them.

    "Before" is arrival order (broker_time, partition, offset), a total
    order; the running maximum of earlier event times is built by
    ``ranking.prior_max`` over range partitions of that order, so neither a
    busy minute nor a single hot timestamp lands in one task.
    """
    timed = decoded.select("partition", "offset", "broker_time", "source", "timestamp") \
        .filter(F.col("timestamp").isNotNull())
    scored = prior_max(timed, ARRIVAL_ORDER, "timestamp", "prior_max")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (scored.filter(F.col("prior_max").isNotNull()
                          & (F.col("timestamp") < F.col("prior_max") - F.expr(f"INTERVAL {delay_seconds} SECONDS")))
            .select("partition", "offset", "source", "timestamp", lateness.cast("double").alias("lateness_seconds")))


def outlet_lateness(decoded: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per outlet: messages, late messages (as in ``late_rows``), their share and the worst lateness.

    Outlets with no late message have zero late messages and a NULL worst
    lateness; NULL source is one group.
    """
    timed = decoded.select("partition", "offset", "broker_time", "source", "timestamp")
    late = (late_rows(timed, delay_seconds).groupBy("source")
            .agg(F.count(F.lit(1)).alias("late_messages"), F.max("lateness_seconds").alias("max_lateness_seconds")))
    totals = timed.groupBy("source").agg(F.count(F.lit(1)).alias("messages"))
    joined = totals.join(late, totals["source"].eqNullSafe(late["source"]), "left")
    late_n = F.coalesce(F.col("late_messages"), F.lit(0)).cast("long")
    return joined.select(totals["source"], "messages", late_n.alias("late_messages"),
                         (late_n / F.col("messages")).alias("late_share"), "max_lateness_seconds")


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload bytes equal an earlier message's, with the earliest copy.

    Payloads are compared by their SHA-256 digest, so their bytes stay out
    of the shuffles.  Only digests that occur twice or more take part in the
    join back; adaptive execution splits a digest with very many messages.
    """
    hashed = messages.select("partition", "offset", "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"))
    order = F.struct(F.col("timestamp").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    firsts = (hashed.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
              .filter(F.col("_n") > 1))
    return (hashed.select("digest", "partition", "offset").join(firsts, "digest")
            .filter((F.col("partition") != F.col("_first.p")) | (F.col("offset") != F.col("_first.o")))
            .select("partition", "offset", F.col("_first.p").alias("first_partition"),
                    F.col("_first.o").alias("first_offset")))


def approx_distinct_ids(decoded: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: exact message count and a HyperLogLog++ estimate of distinct ids."""
    return decoded.agg(F.count(F.lit(1)).alias("messages"),
                       F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids_estimate"))


def approx_distinct_ids_per_source_day(decoded: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per (UTC event date, outlet): exact message count and estimated distinct ids.

    Every group gets one HyperLogLog sketch of up to ``2 ** sketch_bits``
    counters, which is exact for a handful of ids and within about two percent
    for large groups.
    """
    return (decoded.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("event_date"), "source")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(sketch_bits))).cast("double").alias("distinct_ids_estimate")))


def approx_top_keywords(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent headline tokens with their counts.

    Token counts are aggregated with map-side combining, so the shuffle
    carries one row per distinct token per task; the top k is taken per task
    before the final merge.  The counts are exact, which meets any error bound.
    """
    return (top_k(keyword_counts(decoded), keyword_order(), k)
            .select("keyword", F.col("count").cast("double").alias("count_estimate")))


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per outlet: message count and approximate 50th, 90th and 99th percentile of broker lag (s)."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (decoded.filter(F.col("timestamp").isNotNull())
            .groupBy("source").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("source", "messages", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"),
                    F.col("_q")[2].alias("lag_p99")))


def payload_members(messages: DataFrame) -> DataFrame:
    """Which members, of which JSON types, payloads hold: ``member, type, messages, first_seen``.

    Shows new members and changed types, which decoding under the event
    schema skips or turns into NULL.  Payloads that aren't one JSON object
    are the row with a NULL member and type ``unreadable``.
    """
    unreadable = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit("unreadable").alias("type")))
    found = F.coalesce(member_types(F.col("value").cast("string")), unreadable)
    return (messages.select("timestamp", F.inline(found)).groupBy("member", F.lower("type").alias("type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen")))
