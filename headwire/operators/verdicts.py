"""Gateway verdicts: first valid arrival of an id wins.

Verdicts are computed as two aggregations rather than one window over all
requests of an id, so a hot id cannot pile up in one task:

1. ``min(request_seq)`` per canonical id over valid requests (map-side
   combined, one row per id afterwards);
2. minus ids already in the seen table (anti-join of two id-unique sides);
3. the surviving ``request_seq`` values are joined back on ``request_seq``,
   which is unique, so that join cannot skew either.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.functions import canonical_uuid, utc_hour_start
from headwire.operators.contract import canonical_events, check_requests, with_event_columns
from headwire.sources.tables import materialize
from headwire.streaming.first_seen import with_new_keys


def unseen(seen_ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the rows whose canonical id isn't in ``seen_ids``."""
    seen = seen_ids.select(canonical_uuid(F.col("id")).alias("id")).filter(F.col("id").isNotNull())
    return lambda rows: rows.join(seen, "id", "left_anti")


def accepted_seqs(events: DataFrame, keep_new: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``request_seq`` of the first valid request per canonical id that ``keep_new`` keeps."""
    firsts = events.groupBy("id").agg(F.min("request_seq").alias("request_seq"))
    return keep_new(firsts).select("request_seq", F.lit(True).alias("_accepted"))


def label_requests(checked: DataFrame, seen_ids: DataFrame | Callable[[DataFrame], DataFrame], columns: tuple = ()) -> DataFrame:
    """``request_seq``, ``id`` (canonical, NULL when rejected), ``verdict`` and ``columns`` of checked requests.

    ``seen_ids`` holds the ids accepted before, or is a function that keeps
    the rows (``id, request_seq``, one per id) whose id is new.

    The parsed requests feed both the per-id minimum and the join back, so
    the columns that are needed are checkpointed once instead of parsed twice.
    """
    wanted = dict.fromkeys(["request_seq", "id", "valid", *columns])
    events = materialize(with_event_columns(checked).select(*wanted))
    keep_new = unseen(seen_ids) if isinstance(seen_ids, DataFrame) else seen_ids
    accepted = accepted_seqs(events.filter(F.col("valid")).select("id", "request_seq"), keep_new)
    return _with_verdict(events, accepted)


def _with_verdict(events: DataFrame, accepted: DataFrame) -> DataFrame:
    verdict = (F.when(~F.col("valid"), "rejected")
                .when(F.col("_accepted"), "accepted")
                .otherwise("duplicate"))
    return events.join(accepted, "request_seq", "left").withColumn("verdict", verdict).drop("_accepted", "valid")


def claim_stream(checked: DataFrame, seen_ids: DataFrame, columns: tuple = ()) -> DataFrame:
    """Requests of a stream, ids accepted before, and which of their ids the stream sees for the first time.

    ``checked`` is a stream of checked requests; ``seen_ids`` a stream of
    ids accepted before (a file stream over the seen-id table reads each
    file once, so those ids enter the state once and are never rescanned).
    They take part as rows with ``request_seq`` -1.  The state holds ids
    only.  Pass each batch to ``label_claimed_batch``.
    """
    events = with_event_columns(checked).select(*dict.fromkeys(["request_seq", "id", "valid", *columns]))
    seeds = (seen_ids.select(canonical_uuid(F.col("id")).alias("id")).filter(F.col("id").isNotNull())
             .withColumn("request_seq", F.lit(-1).cast("long")))
    return with_new_keys(events.unionByName(seeds, allowMissingColumns=True), "id")


def label_claimed_batch(batch: DataFrame) -> DataFrame:
    """Verdicts for one batch of ``claim_stream``: the first request of a new id is accepted.

    An id that the batch also brings as accepted before is not new.  Other
    valid requests are duplicates; invalid ones are rejected.
    """
    accepted = (batch.filter(F.col("id").isNotNull()).groupBy("id")
                .agg(F.min("request_seq").alias("request_seq"), F.bool_or("_new").alias("_accepted"))
                .filter(F.col("_accepted") & (F.col("request_seq") >= 0)).select("request_seq", "_accepted"))
    return _with_verdict(batch.filter(~F.col("_new") & (F.col("request_seq") >= 0)).drop("_new"), accepted)


def ingest_verdicts(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """``request_seq, id, verdict`` for every request."""
    return label_requests(check_requests(requests), seen_ids)


def gateway_counts() -> list:
    """The gateway's counters as aggregates over a ``verdict`` column."""
    v = F.col("verdict")
    return [F.count(F.lit(1)).alias("total_requests"),
            F.count_if(v == "accepted").alias("accepted_events"),
            F.count_if(v == "rejected").alias("rejected_events"),
            F.count_if(v == "duplicate").alias("duplicate_events")]


def ingest_metrics(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Counters over the whole request log; duplicates are surplus requests.

    One request is accepted per valid id that was not seen before, so the
    counters follow from one row per id.
    """
    per_id = (with_event_columns(check_requests(requests)).groupBy("id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("rejected")))
    seen = seen_ids.select(canonical_uuid(F.col("id")).alias("id"), F.lit(True).alias("seen")).distinct()
    counts = per_id.join(seen, "id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_requests"),
        F.count_if(F.col("id").isNotNull() & F.col("seen").isNull()).alias("accepted_events"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected_events"))
    surplus = F.col("total_requests") - F.col("accepted_events") - F.col("rejected_events")
    return counts.withColumn("duplicate_events", surplus)


def ingest_metrics_by_hour(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Counters per UTC hour of arrival (verdicts still depend on the whole log)."""
    labelled = label_requests(check_requests(requests), seen_ids, ("received_at",))
    return labelled.groupBy(utc_hour_start(F.col("received_at")).alias("hour_start")).agg(*gateway_counts())


def source_rejection_rates(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Gateway outcomes per outlet as sent, to find producers that send bad or repeated events.

    The outlet is the ``source`` member when it is a JSON string (NULL
    otherwise, including unreadable bodies).  Per outlet: the counters of
    ``ingest_metrics`` and the rejected and duplicate shares of its requests.
    """
    outlet = F.when(F.col("source_type") == "STRING", F.col("source_text"))
    labelled = label_requests(check_requests(requests).withColumn("outlet", outlet), seen_ids, ("outlet",))
    counts = labelled.groupBy(F.col("outlet").alias("source")).agg(*gateway_counts())
    return (counts.withColumn("rejected_share", F.col("rejected_events") / F.col("total_requests"))
            .withColumn("duplicate_share", F.col("duplicate_events") / F.col("total_requests")))


def retry_ids(requests: DataFrame) -> DataFrame:
    """Canonical ids sent by two or more valid requests, with how many distinct contents."""
    events = canonical_events(check_requests(requests))
    return (events.groupBy("id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.struct("headline", "source", "timestamp")).alias("versions"),
                 F.min("request_seq").alias("first_seq"))
            .filter(F.col("requests") >= 2))


def new_seen_rows(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Rows to add to the seen-id table: accepted canonical ids and their arrival time."""
    labelled = label_requests(check_requests(requests), seen_ids, ("received_at",))
    return (labelled.filter(F.col("verdict") == "accepted")
            .select("id", F.col("received_at").alias("accepted_at")))
