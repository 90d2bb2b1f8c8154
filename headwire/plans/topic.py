"""Batch queries over the topic as captured in ``topic_messages``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headwire.operators import history, sentiment, topic_stats
from headwire.operators.events import decode_topic
from headwire.sources.tables import load


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "topic_messages")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_topic(messages(spark, tables_dir))


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the four event columns; none dropped."""
    return decoded(spark, tables_dir)


def blank_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded headlines that are empty or only white space."""
    return topic_stats.blank_headlines(decoded(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than ten minutes behind the latest event time seen before them."""
    return topic_stats.late_rows(decoded(spark, tables_dir))


def outlet_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: how many messages arrive more than ten minutes late, and the worst lateness."""
    return topic_stats.outlet_lateness(decoded(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload bytes repeat an earlier message."""
    return topic_stats.redelivered_messages(messages(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ids on the topic (within 2%)."""
    return topic_stats.approx_distinct_ids(decoded(spark, tables_dir))


def approx_distinct_ids_per_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per outlet and event date (within 5% each)."""
    return topic_stats.approx_distinct_ids_per_source_day(decoded(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent headline keywords on the topic."""
    return topic_stats.approx_top_keywords(decoded(spark, tables_dir), 20)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet, approximate p50/p90/p99 of broker time minus event time, in seconds."""
    return topic_stats.arrival_lag_quantiles(decoded(spark, tables_dir))


def wordlist_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list score and label of every topic headline."""
    return (sentiment.with_wordlist_sentiment(decoded(spark, tables_dir))
            .select("partition", "offset", "score", "sentiment"))


def payload_member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and JSON types in topic payloads, to notice what producers change."""
    return topic_stats.payload_members(messages(spark, tables_dir))


def event_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of events that were sent again with other content, and when each held."""
    return history.event_revisions(decoded(spark, tables_dir))


MAX_SCORED_CHARS = 512


def sentiment_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic headlines labelled by a Python scorer that fails on long texts; those become neutral.

    The scorer takes up to ``MAX_SCORED_CHARS`` characters.
    """
    scored = sentiment.score_with(decoded(spark, tables_dir), partial(sentiment.wordlist_scorer, MAX_SCORED_CHARS))
    return scored.select("partition", "offset", "headline", "sentiment")
