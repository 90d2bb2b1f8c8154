"""Batch reports over events: volume by outlet and hour, repeated ids, keywords.

Reports count every row they are given (repeats, invalid rows and NULLs
included); NULL is a group of its own.  Orderings are total: ties are broken
by the group value in code-point order, NULL first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwire.functions import tokenize, utc_hour
from headwire.operators.ranking import rank_rows, top_k


def events_per_source(events: DataFrame) -> DataFrame:
    """``source, count, rank``: outlets by volume, rank 1 the busiest."""
    counts = events.groupBy("source").agg(F.count(F.lit(1)).alias("count"))
    return rank_rows(counts, [F.col("count").desc(), F.col("source").asc_nulls_first()]) \
        .select("source", "count", "rank")


def events_per_hour(events: DataFrame) -> DataFrame:
    """``hour, count``: events by UTC hour of day, all dates folded together."""
    return events.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def duplicate_ids(events: DataFrame) -> DataFrame:
    """``id, count`` for ids (NULL one group) on more than one row."""
    return (events.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))


def duplicate_id_count(events: DataFrame) -> DataFrame:
    """One row: how many ids occur more than once (three copies count once)."""
    return duplicate_ids(events).agg(F.count(F.lit(1)).alias("duplicate_ids"))


def keyword_tokens(events: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence of non-NULL headlines: ``keep..., position, keyword``."""
    return (events.filter(F.col("headline").isNotNull())
            .select(*keep, F.posexplode(tokenize(F.col("headline"))).alias("position", "keyword"))
            .withColumn("position", F.col("position").cast("int")))


def keyword_counts(events: DataFrame) -> DataFrame:
    """``keyword, count`` over all token occurrences (the empty token included)."""
    return (events.filter(F.col("headline").isNotNull())
            .select(F.explode(tokenize(F.col("headline"))).alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("count")))


def keyword_counts_by_source(events: DataFrame) -> DataFrame:
    """``source, keyword, count`` token occurrences per outlet."""
    return (events.filter(F.col("headline").isNotNull())
            .select("source", F.explode(tokenize(F.col("headline"))).alias("keyword"))
            .groupBy("source", "keyword").agg(F.count(F.lit(1)).alias("count")))


def keyword_order() -> list:
    """Count descending, then keyword ascending in code-point order."""
    return [F.col("count").desc(), F.col("keyword").asc()]


def top_keywords(events: DataFrame, k: int = 10) -> DataFrame:
    """``keyword, count, rank``: the k most frequent tokens, ties by keyword."""
    return top_k(keyword_counts(events), keyword_order(), k).select("keyword", "count", "rank")


def top_keywords_per(events: DataFrame, group: str, k: int = 10) -> DataFrame:
    """``group, rank, keyword, count``: the k most frequent tokens within each group value.

    Spark trims each task's rows to the top k per group before the shuffle
    (window group limit), so a group never gathers its whole vocabulary.
    """
    counts = (events.filter(F.col("headline").isNotNull())
              .select(group, F.explode(tokenize(F.col("headline"))).alias("keyword"))
              .groupBy(group, "keyword").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(group).orderBy(*keyword_order())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select(group, "rank", "keyword", "count"))


def preview(events: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, not a full sort)."""
    return events.orderBy(*order).limit(n)


def report_table(events: DataFrame, k: int = 10) -> DataFrame:
    """All four reports in one frame: ``report, rank, item, count``.

    ``sources`` ranks outlets by volume, ``hours`` lists hours ascending (NULL
    first), ``duplicate_ids`` is one row with the number of repeated ids and
    ``keywords`` is the top k.  Nothing is cut to a display limit.
    """
    sources = events_per_source(events).select(
        F.lit("sources").alias("report"), "rank", F.col("source").alias("item"), "count")
    hours = rank_rows(events_per_hour(events), [F.col("hour").asc_nulls_first()]).select(
        F.lit("hours").alias("report"), "rank", F.col("hour").cast("string").alias("item"), "count")
    dups = duplicate_id_count(events).select(
        F.lit("duplicate_ids").alias("report"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("item"),
        F.col("duplicate_ids").alias("count"))
    keywords = top_keywords(events, k).select(
        F.lit("keywords").alias("report"), "rank", F.col("keyword").alias("item"), "count")
    return sources.unionByName(hours).unionByName(dups).unionByName(keywords)
