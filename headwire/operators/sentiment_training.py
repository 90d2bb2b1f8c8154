"""Training the headline classifier on noisy ratings, judging it, and giving its labels an honest score.

Naive Bayes takes the words of a headline for independent, so its own
probabilities lie near 1 even where it errs.  Some ratings are therefore kept
back from learning.  They tell how often the labels are right, and how far the
probabilities must be flattened to say the same.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwire.operators.sentiment import NEUTRAL, fit_classifier, load_classifier

#: One headline in this many is kept back from learning.
KEPT_BACK = 10
#: How much flatter the probabilities may be made: each value is tried.
FLATNESS = tuple(2 ** (step / 4) for step in range(33))


def is_kept_back(headline: Column) -> Column:
    """Whether ratings of a headline are kept back to judge the model; all of one headline's ratings are, or none."""
    return F.pmod(F.xxhash64(headline), F.lit(KEPT_BACK)) == 0


def _chances(scores: Column, flatness: Column) -> Column:
    """Probabilities from log scores, evened out by ``flatness`` (1 leaves them as they are)."""
    odds = F.transform(scores, lambda s: F.exp((s - F.array_max(scores)) / flatness))
    return F.transform(odds, lambda o: o / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def _labels(model: PipelineModel) -> Column:
    return F.array(*[F.lit(label) for label in model.stages[-1].getLabels()])


def judge(ratings: DataFrame, model: PipelineModel) -> DataFrame:
    """One row on ratings that the model has not learned from: ``ratings, accuracy, flatness``.

    ``flatness`` is the one under which these ratings are likeliest.  Ratings
    with a label that the model doesn't know count as errors.  Without any
    rating, accuracy is NULL and flatness 1.
    """
    scored = model.transform(ratings.where("sentiment is not null")).select(
        F.coalesce(F.col("_predicted") == F.col("sentiment"), F.lit(False)).cast("int").alias("right"),
        vector_to_array("_raw").alias("scores"), F.array_position(_labels(model), F.col("sentiment")).cast("int").alias("place"))
    surprise = [F.avg(F.when(F.col("place") > 0, -F.log(F.greatest(
        F.element_at(_chances(F.col("scores"), F.lit(f)), F.col("place")), F.lit(1e-300))))) for f in FLATNESS]
    tried = F.array(*[F.struct(s.alias("surprise"), F.lit(f).alias("flatness")) for s, f in zip(surprise, FLATNESS)])
    best = F.array_min(F.filter(tried, lambda t: t["surprise"].isNotNull()))["flatness"]
    return scored.agg(F.count("*").alias("ratings"), F.avg("right").alias("accuracy"), F.coalesce(best, F.lit(1.0)).alias("flatness"))


def train_and_save(ratings: DataFrame, path: str) -> None:
    """Fit the classifier on ``ratings`` (``headline, sentiment``), judge it on those kept back, and save both under ``path``.

    ``path`` must be new: a model in use is never changed under its readers.
    """
    kept_back = F.coalesce(is_kept_back(F.col("headline")), F.lit(False))
    model = fit_classifier(ratings.where(~kept_back))
    model.save(f"{path}/classifier")
    judge(ratings.where(kept_back), model).write.parquet(f"{path}/judgement")


def with_saved_model(events: DataFrame, path: str) -> DataFrame:
    """Add ``sentiment`` and ``score``, the saved model's top label and the probability that it is right.

    The score lies between an even share and 1.  Equal headlines get equal
    labels.  A NULL headline is ``neutral`` with a score of one third.
    """
    model = load_classifier(f"{path}/classifier")
    flatness = events.sparkSession.read.parquet(f"{path}/judgement").first()["flatness"]
    known = F.col("headline").isNotNull()
    return (model.transform(events.drop("sentiment", "score"))
            .withColumn("score", F.when(known, F.array_max(_chances(vector_to_array("_raw"), F.lit(flatness)))).otherwise(F.lit(1 / 3)))
            .withColumn("sentiment", F.when(known, F.col("_predicted")).otherwise(F.lit(NEUTRAL)))
            .select(*[c for c in events.columns if c not in ("sentiment", "score")], "sentiment", "score"))
