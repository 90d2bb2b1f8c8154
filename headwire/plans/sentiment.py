"""Queries over headlines rated by people (``labelled_headlines`` and ``reader_ratings``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.operators import sentiment
from headwire.operators.sentiment_training import train_and_save, with_saved_model
from headwire.plans.streams import LABELLED, train_split
from headwire.sources.tables import fresh_dir, load


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated item labelled by a classifier fit on the items it may learn from."""
    rated = load(spark, tables_dir, LABELLED)
    model = sentiment.fit_classifier(train_split(rated))
    return sentiment.classify(rated, model).select("item_id", "sentiment")


def sentiment_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier on reader ratings, save it, load it again and label the raters' items with it.

    The saved model's folder also holds its accuracy on ratings kept back from learning.
    """
    path = f"{fresh_dir(spark, 'sentiment-training')}/model"
    train_and_save(load(spark, tables_dir, "reader_ratings"), path)
    return with_saved_model(load(spark, tables_dir, LABELLED), path).select("item_id", "sentiment", "score")


def sentiment_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of rater labels against the word-list scorer."""
    rated = load(spark, tables_dir, LABELLED)
    return sentiment.label_agreement(rated, sentiment.wordlist_sentiment(F.col("headline")))


# The agreement query in plain SQL over ``labelled_headlines``; tests run it on DuckDB.
SENTIMENT_LABEL_AGREEMENT_SQL = """
WITH scored AS (
  SELECT sentiment AS label, COALESCE((
    SELECT sum(CASE WHEN t IN ('rallies', 'wins', 'lifts', 'strong') THEN 1
                    WHEN t IN ('slumps', 'loses', 'cuts', 'weak') THEN -1 ELSE 0 END)
    FROM unnest(string_split(lower(headline), ' ')) AS u(t)), 0) AS score
  FROM labelled_headlines)
SELECT label, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
       CAST(count(*) AS BIGINT) AS items
FROM scored GROUP BY ALL
"""
