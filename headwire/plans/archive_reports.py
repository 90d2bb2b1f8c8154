"""Queries over the JSON-lines archive (table ``archive_lines``)."""

from pyspark.sql import DataFrame, SparkSession

from headwire.operators import reports, trends
from headwire.operators.events import decode_archive
from headwire.plans.jobs import report_job as run_report_job
from headwire.sources.tables import fresh_dir, load


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive read under the fixed event schema: ``line_no, id, headline, source, timestamp``."""
    return decode_archive(load(spark, tables_dir, "archive_lines"))


def jsonl_archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank archive line as an event; unreadable lines become rows of NULLs."""
    return archive_events(spark, tables_dir)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 archived events in file order."""
    return reports.preview(archive_events(spark, tables_dir), ["line_no"], 20)


def events_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events per outlet with their rank by volume."""
    return reports.events_per_source(archive_events(spark, tables_dir))


def events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events per UTC hour of day."""
    return reports.events_per_hour(archive_events(spark, tables_dir))


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived ids on more than one line."""
    return reports.duplicate_ids(archive_events(spark, tables_dir))


def duplicate_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many archived ids are on more than one line."""
    return reports.duplicate_id_count(archive_events(spark, tables_dir))


def tokenize_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword occurrence: ``line_no, position, keyword``."""
    return reports.keyword_tokens(archive_events(spark, tables_dir), ["line_no"])


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every keyword in archived headlines."""
    return reports.keyword_counts(archive_events(spark, tables_dir))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent archived keywords."""
    return reports.top_keywords(archive_events(spark, tables_dir), 10)


def keyword_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per outlet."""
    return reports.keyword_counts_by_source(archive_events(spark, tables_dir))


def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report job: outlets, hours, repeated ids and top keywords in one frame."""
    return run_report_job(archive_events(spark, tables_dir), f"{fresh_dir(spark, 'report')}/scan")


def trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's rising headline keywords against the week before, from keyword counts stored per day."""
    stored = f"{fresh_dir(spark, 'daily-keywords')}/counts"
    trends.store_daily_keywords(archive_events(spark, tables_dir), stored, run="archive")
    return trends.trending_keywords(spark.read.parquet(stored))
