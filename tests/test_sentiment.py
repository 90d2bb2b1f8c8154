"""The classifier's held-out quality and the fallback of Python scorers."""

import collections

import pandas as pd
from pyspark.sql import functions as F

from headwire.operators import sentiment, sentiment_training
from headwire.plans import sentiment as plans
from tests import model
from tests.helpers import table


def test_classifier_agrees_on_held_out_items(spark, sf001):
    labelled = {r["item_id"]: r["sentiment"] for r in table(sf001, "labelled_headlines")}
    got = {r.item_id: r.sentiment for r in plans.label_sentiment(spark, sf001).collect()}
    assert set(got) == set(labelled) and set(got.values()) <= {"positive", "negative", "neutral"}
    held = [i for i in labelled if i % 5 == 0]
    agree = sum(got[i] == labelled[i] for i in held) / len(held)
    assert agree >= 0.75, agree


def test_agreement_counts_sum_to_items(spark, sf001):
    rows = table(sf001, "labelled_headlines")
    want = collections.Counter((r["sentiment"], model.wordlist(r["headline"])[1]) for r in rows)
    got = {(r.label, r.predicted): r["items"] for r in plans.sentiment_label_agreement(spark, sf001).collect()}
    assert got == dict(want)


def test_trained_model_labels_the_raters_items(spark, sf001):
    items = {r["item_id"]: r for r in table(sf001, "labelled_headlines")}
    got = plans.sentiment_training_job(spark, sf001).collect()
    assert sorted(r.item_id for r in got) == sorted(items)
    agreed = sum(r.sentiment == items[r.item_id]["sentiment"] for r in got) / len(got)
    assert agreed >= 0.85 and abs(sum(r.score for r in got) / len(got) - agreed) <= 0.1
    assert all(1 / 3 <= r.score <= 1 for r in got)
    labels = collections.defaultdict(set)
    for r in got:
        labels[items[r.item_id]["headline"]].add((r.sentiment, r.score))
    assert all(len(seen) == 1 for seen in labels.values())


def test_saved_model_comes_with_its_accuracy_on_kept_back_ratings(spark, tmp_path):
    # Made-up ratings: every fifth reader says the opposite; one headline and one label are missing.
    rows = [(f"company{i} {'gains' if i % 2 else 'falls'}", "positive" if (i % 2 == 1) != (i % 5 == 0) else "negative") for i in range(2000)]
    ratings = spark.createDataFrame([*rows, (None, "neutral"), ("company falls", None)], "headline string, sentiment string")
    sentiment_training.train_and_save(ratings, f"{tmp_path}/model")
    kept = ratings.where(sentiment_training.is_kept_back(F.col("headline")) & F.col("sentiment").isNotNull()).collect()
    right = sum((r.sentiment == "positive") == ("gains" in r.headline) for r in kept if r.headline)
    judged = spark.read.parquet(f"{tmp_path}/model/judgement").first()
    assert judged.ratings == len(kept) > 100 and abs(judged.accuracy - right / len(kept)) < 0.02
    events = spark.createDataFrame([("zeta gains", 1), ("zeta falls", 2), ("", 3), (None, 4)], "headline string, score int")
    got = {r.headline: r for r in sentiment_training.with_saved_model(events, f"{tmp_path}/model").collect()}
    assert got["zeta gains"].sentiment == "positive" and got["zeta falls"].sentiment == "negative"
    assert 0.7 < got["zeta gains"].score < 0.9  # one reader in five disagrees
    assert got[None].sentiment == "neutral" and got[""].score >= 1 / 3


def flaky_scorer():
    """A made-up scorer that raises on any text containing 'boom'."""
    def score(texts):
        out = []
        for t in texts:
            if "boom" in t:
                raise RuntimeError("scoring failed")
            out.append("positive" if "up" in t else "negative")
        return out
    return score


def test_failing_rows_fall_back_to_neutral(spark):
    # Made-up headlines: two make the scorer raise, one is NULL.
    df = spark.createDataFrame(pd.DataFrame({"k": range(6), "headline": ["up a", "boom", "down", None, "up boom", "up"]}))
    got = {r.k: r.sentiment for r in sentiment.score_with(df.repartition(1), flaky_scorer).collect()}
    assert got == {0: "positive", 1: "neutral", 2: "negative", 3: "neutral", 4: "neutral", 5: "positive"}


def test_python_and_column_wordlist_agree(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labelled_headlines.parquet")
    both = sentiment.score_with(df, sentiment.wordlist_scorer, out="py").withColumn(
        "col", sentiment.wordlist_sentiment(F.col("headline")))
    assert both.filter(F.col("py") != F.col("col")).count() == 0


def test_one_failing_text_costs_few_calls():
    calls = []

    def scorer(texts):
        calls.append(len(texts))
        if "bad" in texts:
            raise ValueError("cannot score this text")
        return ["positive"] * len(texts)

    labels = sentiment._labels_by_halves(scorer, ["fine"] * 7000 + ["bad"] + ["fine"] * 2999, "neutral")
    assert labels.count("neutral") == 1 and labels[7000] == "neutral" and len(labels) == 10000 and len(calls) < 40
