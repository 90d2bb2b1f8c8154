"""Queries over the bronze table (``bronze_news``) and the silver table built from it."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwire.functions import utc_date, utc_hour
from headwire.operators import history, quality, reports, sentiment
from headwire.operators.events import decode_topic
from headwire.plans.jobs import load_into_silver, merge_into_silver
from headwire.plans.jobs import silver_job as run_silver_job
from headwire.sources import lake
from headwire.sources.id_store import IdStore
from headwire.sources.replay import sliced
from headwire.sources.tables import fresh_dir, load

SILVER_COLUMNS = ["id", "seq", "headline", "source", "timestamp", "event_date"]


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "bronze_news")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed from bronze (first valid row per id, with ``event_date``)."""
    return quality.silver_rows(bronze(spark, tables_dir)).select(*SILVER_COLUMNS)


def labelled_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.with_wordlist_sentiment(silver(spark, tables_dir))


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows passing the silver rule."""
    return quality.filter_valid(bronze(spark, tables_dir))


def filter_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows bound for quarantine."""
    return quality.filter_invalid(bronze(spark, tables_dir))


def dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid bronze row (smallest ``seq``) per exact id string."""
    return quality.dedup_by_id(bronze(spark, tables_dir)).select("id", "seq", "headline", "source", "timestamp")


def write_silver_tables(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Run the silver job into fresh silver and quarantine folders; returns both paths."""
    out = fresh_dir(spark, "silver-job")
    silver_path, quarantine_path = f"{out}/silver", f"{out}/quarantine"
    run_silver_job(bronze(spark, tables_dir), silver_path, quarantine_path)
    return silver_path, quarantine_path


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver job (silver by event date plus quarantine) and return the silver table."""
    silver_path, _ = write_silver_tables(spark, tables_dir)
    return lake.read_table(spark, silver_path).select(*SILVER_COLUMNS)


def silver_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per event-date partition."""
    return silver(spark, tables_dir).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


SLICE_DAY = datetime.date(2024, 1, 15)


def silver_date_slice(spark: SparkSession, tables_dir: str, day: datetime.date = SLICE_DAY) -> DataFrame:
    """One event-date partition of the written silver table (read with partition pruning)."""
    silver_path, _ = write_silver_tables(spark, tables_dir)
    return (lake.read_table(spark, silver_path).filter(F.col("event_date") == F.lit(day))
            .select(*SILVER_COLUMNS))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per failed silver check."""
    return quality.quarantine_reason_counts(bronze(spark, tables_dir))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bronze, valid, quarantine and silver in one row."""
    return quality.reconcile_layers(bronze(spark, tables_dir))


def id_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze ids that differ only in letter case."""
    return quality.id_case_collisions(bronze(spark, tables_dir))


def source_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet names that differ only by case or surrounding spaces."""
    return quality.source_name_variants(bronze(spark, tables_dir))


def source_duplicate_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: rows, rows with ids, distinct ids and surplus rows."""
    return quality.source_duplicate_rates(bronze(spark, tables_dir))


def daily_source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per event date and outlet."""
    return silver(spark, tables_dir).groupBy("event_date", "source").agg(F.count(F.lit(1)).alias("rows"))


def hourly_volume_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per event date and UTC hour."""
    return (silver(spark, tables_dir)
            .groupBy("event_date", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows")))


def sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list sentiment counts per outlet over silver: which outlets are most bullish or bearish."""
    return sentiment.sentiment_counts(labelled_silver(spark, tables_dir), ["source"])


def daily_sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list sentiment counts per event date and outlet over silver."""
    return sentiment.sentiment_counts(labelled_silver(spark, tables_dir), ["event_date", "source"])


def source_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: positive and negative shares of silver headlines and the net tone."""
    return sentiment.sentiment_share(labelled_silver(spark, tables_dir))


def ticker_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list tone per leading ticker over silver: which tickers get the most bullish or bearish coverage."""
    return sentiment.ticker_tone(labelled_silver(spark, tables_dir))


def top_keywords_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent keywords within each word-list label over silver."""
    return reports.top_keywords_per(labelled_silver(spark, tables_dir), "sentiment", 10)


MERGED_COLUMNS = ["id", "seq", "partition", "offset", "broker_time", "headline", "source", "timestamp", "event_date",
                  "origin"]


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from bronze, then newly landed topic events upserted into it.

    Only valid topic events whose exact id silver does not hold yet are
    added (first by arrival order per id); ``origin`` tells bronze rows from
    merged topic rows.
    """
    out = fresh_dir(spark, "silver-merge")
    silver_path, quarantine_path = f"{out}/silver", f"{out}/quarantine"
    base = silver(spark, tables_dir).select(
        "id", "seq", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("broker_time"), "headline", "source", "timestamp", "event_date",
        F.lit("bronze").alias("origin"))
    lake.write_silver(base, silver_path)
    quarantined = quality.filter_invalid(bronze(spark, tables_dir)).select(
        "seq", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        "id", "headline", "source", "timestamp")
    lake.write_quarantine(quarantined, quarantine_path)
    new_events = decode_topic(load(spark, tables_dir, "topic_messages")).withColumn("seq", F.lit(None).cast("long"))
    merge_into_silver(new_events, silver_path, quarantine_path, ["broker_time", "partition", "offset"])
    return lake.read_table(spark, silver_path).select("id", "headline", "source", "timestamp", "event_date", "origin")


# ------------------------------------------------------------------------
# The same queries in plain SQL over the ``bronze_news`` table, written
# from the rules above; tests run them on DuckDB and compare.

_SILVER_ROWS_SQL = """
    SELECT id, seq, headline, source, "timestamp",
           CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
    FROM bronze_news
    WHERE headline IS NOT NULL AND headline <> '' AND "timestamp" IS NOT NULL AND source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""

_WORDLIST_LABEL_SQL = """
    CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END
"""

_LABELLED_SILVER_SQL = f"""
    SELECT *, {_WORDLIST_LABEL_SQL} AS sentiment FROM (
      SELECT s.*, COALESCE((
        SELECT sum(CASE WHEN t IN ('rallies', 'wins', 'lifts', 'strong') THEN 1
                        WHEN t IN ('slumps', 'loses', 'cuts', 'weak') THEN -1 ELSE 0 END)
        FROM unnest(string_split(lower(s.headline), ' ')) AS u(t)), 0) AS score
      FROM ({_SILVER_ROWS_SQL}) s)
"""

FILTER_VALID_SQL = """
SELECT seq, id, headline, source, "timestamp" FROM bronze_news
WHERE headline IS NOT NULL AND headline <> '' AND "timestamp" IS NOT NULL AND source IS NOT NULL
"""

FILTER_INVALID_SQL = """
SELECT seq, id, headline, source, "timestamp" FROM bronze_news
WHERE NOT (headline IS NOT NULL AND headline <> '' AND "timestamp" IS NOT NULL AND source IS NOT NULL)
"""

DEDUP_BY_ID_SQL = f"SELECT id, seq, headline, source, \"timestamp\" FROM ({_SILVER_ROWS_SQL})"

SILVER_JOB_SQL = f"SELECT * FROM ({_SILVER_ROWS_SQL})"

SILVER_PARTITION_COUNTS_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS rows FROM ({_SILVER_ROWS_SQL}) GROUP BY event_date
"""

SILVER_DATE_SLICE_SQL = f"SELECT * FROM ({_SILVER_ROWS_SQL}) WHERE event_date = DATE '2024-01-15'"

DAILY_SOURCE_VOLUME_SQL = f"""
SELECT event_date, source, CAST(count(*) AS BIGINT) AS rows FROM ({_SILVER_ROWS_SQL}) GROUP BY event_date, source
"""

HOURLY_VOLUME_BY_DATE_SQL = f"""
SELECT event_date, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows
FROM ({_SILVER_ROWS_SQL}) GROUP BY ALL
"""

QUARANTINE_REASON_COUNTS_SQL = """
WITH bad AS (
  SELECT * FROM bronze_news
  WHERE NOT (headline IS NOT NULL AND headline <> '' AND "timestamp" IS NOT NULL AND source IS NOT NULL)),
reasons AS (
  SELECT 'headline_null' AS reason, count_if(headline IS NULL) AS n FROM bad
  UNION ALL SELECT 'headline_empty', count_if(headline = '') FROM bad
  UNION ALL SELECT 'timestamp_null', count_if("timestamp" IS NULL) FROM bad
  UNION ALL SELECT 'source_null', count_if(source IS NULL) FROM bad)
SELECT reason, CAST(n AS BIGINT) AS rows FROM reasons WHERE n > 0
"""

RECONCILE_LAYERS_SQL = f"""
WITH t AS (
  SELECT count(*) AS bronze_rows,
         count_if(headline IS NOT NULL AND headline <> '' AND "timestamp" IS NOT NULL AND source IS NOT NULL)
           AS valid_rows
  FROM bronze_news),
s AS (SELECT count(*) AS silver_rows FROM ({_SILVER_ROWS_SQL})),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT seq, id, headline, source, "timestamp" FROM bronze_news))
SELECT CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       CAST(bronze_rows - valid_rows AS BIGINT) AS quarantined_rows, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(valid_rows - silver_rows AS BIGINT) AS dropped_duplicates,
       CAST(bronze_rows - distinct_rows AS BIGINT) AS repeated_rows
FROM t, s, d
"""

ID_CASE_COLLISIONS_SQL = """
SELECT lower(id) AS lower_id, CAST(count(DISTINCT id) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM bronze_news WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(DISTINCT id) >= 2
"""

SOURCE_NAME_VARIANTS_SQL = """
SELECT lower(trim(source, ' ')) AS norm_source, CAST(count(DISTINCT source) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM bronze_news WHERE source IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source) >= 2
"""

SOURCE_DUPLICATE_RATES_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS rows, CAST(count(id) AS BIGINT) AS id_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids, CAST(count(id) - count(DISTINCT id) AS BIGINT) AS surplus_rows
FROM bronze_news GROUP BY source
"""

SENTIMENT_BY_SOURCE_SQL = f"""
SELECT source, sentiment, CAST(count(*) AS BIGINT) AS count FROM ({_LABELLED_SILVER_SQL}) GROUP BY source, sentiment
"""

DAILY_SENTIMENT_BY_SOURCE_SQL = f"""
SELECT event_date, source, sentiment, CAST(count(*) AS BIGINT) AS count
FROM ({_LABELLED_SILVER_SQL}) GROUP BY event_date, source, sentiment
"""

SOURCE_SENTIMENT_SHARE_SQL = f"""
SELECT source, CAST(count(*) AS BIGINT) AS rows,
       count_if(sentiment = 'positive') / count(*) AS positive_share,
       count_if(sentiment = 'negative') / count(*) AS negative_share,
       count_if(sentiment = 'positive') / count(*) - count_if(sentiment = 'negative') / count(*) AS net_tone
FROM ({_LABELLED_SILVER_SQL}) GROUP BY source
"""

TOP_KEYWORDS_BY_SENTIMENT_SQL = f"""
WITH tokens AS (
  SELECT sentiment, unnest(string_split(lower(headline), ' ')) AS keyword FROM ({_LABELLED_SILVER_SQL})),
counts AS (SELECT sentiment, keyword, count(*) AS count FROM tokens GROUP BY ALL)
SELECT sentiment, CAST(rank AS INTEGER) AS rank, keyword, CAST(count AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, keyword) AS rank FROM counts)
WHERE rank <= 10
"""

TICKER_SENTIMENT_SQL = f"""
WITH tagged AS (
  SELECT regexp_extract(headline, '^ *(?:(?i:watch|breaking|exclusive): *|(?i:update) [0-9]+-)?([A-Z]{{1,6}})(?:[ :]|$)', 1)
           AS ticker, sentiment
  FROM ({_LABELLED_SILVER_SQL}))
SELECT ticker, CAST(count(*) AS BIGINT) AS mentions, CAST(count_if(sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count_if(sentiment = 'negative') AS BIGINT) AS negative,
       (count_if(sentiment = 'positive') - count_if(sentiment = 'negative')) / count(*) AS net_tone
FROM tagged WHERE ticker <> '' GROUP BY ticker
"""


def first_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who reported each story first, how many outlets picked it up and how long it ran, over silver."""
    return history.story_coverage(silver(spark, tables_dir))


def load_silver_by_day(spark: SparkSession, tables_dir: str) -> str:
    """Load silver from the topic in one run per UTC day of arrival; returns the silver path.

    Each run inserts the day's events whose id no earlier run has brought and
    quarantines its invalid rows; repeating a run changes nothing.
    """
    work = fresh_dir(spark, "silver-days")
    arrivals = sliced(decode_topic(load(spark, tables_dir, "topic_messages")), utc_date(F.col("broker_time")))
    known_ids = IdStore(spark, f"{work}/silver-ids", columns="event_date date")
    for row in arrivals.select("_slice").distinct().orderBy("_slice").collect():  # one row per calendar day
        load_into_silver(arrivals.where(F.col("_slice") == row["_slice"]).drop("_slice"), f"{work}/silver", f"{work}/quarantine",
                         known_ids, run=str(row["_slice"]), order=["broker_time", "partition", "offset"])
    return f"{work}/silver"


def partition_changes(silver_table: DataFrame) -> DataFrame:
    """Per arrival day, the event-date partitions that its run added rows to, and their size after it."""
    added = (silver_table.groupBy(utc_date(F.col("broker_time")).alias("run_date"), "event_date")
             .agg(F.count(F.lit(1)).alias("rows_added")))
    so_far = Window.partitionBy("event_date").orderBy("run_date")
    return added.withColumn("partition_rows", F.sum("rows_added").over(so_far))


def daily_silver_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which silver partitions each daily run changed, so that reports on those days can be rerun."""
    return partition_changes(spark.read.parquet(load_silver_by_day(spark, tables_dir)))
