"""Headline sentiment: the word-list scorer, a trained classifier, and safe scoring.

Three ways to label a headline ``positive``, ``negative`` or ``neutral``:

* ``wordlist_sentiment`` - the fixed offline rule, a pure Column expression;
* ``fit_classifier`` / ``classify`` - a Spark ML naive Bayes text classifier fit
  on rated headlines; it runs inside the JVM on tables and streams alike;
* ``score_with`` - any Python scorer (a function from a list of texts to a
  list of labels) applied in Arrow batches; a batch that raises is retried
  row by row and only the rows that raise fall back to ``neutral``.
"""

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwire.functions import leading_ticker, tokenize

# The word-list scorer: +1 for each token equal to a positive word, -1 for
# each token equal to a negative word; tokens must match exactly.
POSITIVE_WORDS = ("rallies", "wins", "lifts", "strong")
NEGATIVE_WORDS = ("slumps", "loses", "cuts", "weak")

NEUTRAL = "neutral"


def wordlist_score(headline: Column) -> Column:
    """Integer score of a headline; 0 for NULL."""
    tokens = tokenize(headline)
    pos = F.size(F.filter(tokens, lambda t: t.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(tokens, lambda t: t.isin(*NEGATIVE_WORDS)))
    return F.coalesce(pos - neg, F.lit(0)).cast("int")


def label_of(score: Column) -> Column:
    """``positive`` above zero, ``negative`` below, else ``neutral``."""
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise(NEUTRAL)


def wordlist_sentiment(headline: Column) -> Column:
    """Word-list label of a headline."""
    return label_of(wordlist_score(headline))


def with_wordlist_sentiment(events: DataFrame) -> DataFrame:
    """Add ``score`` and ``sentiment`` from the word-list scorer."""
    return (events.withColumn("score", wordlist_score(F.col("headline")))
            .withColumn("sentiment", label_of(F.col("score"))))


def sentiment_counts(labelled: DataFrame, by: list) -> DataFrame:
    """``by..., sentiment, count`` over labelled rows."""
    return labelled.groupBy(*by, "sentiment").agg(F.count(F.lit(1)).alias("count"))


def sentiment_share(labelled: DataFrame) -> DataFrame:
    """Per outlet: rows, positive and negative shares, and net tone."""
    rows = F.count(F.lit(1))
    return (labelled.groupBy("source")
            .agg(rows.alias("rows"),
                 (F.count_if(F.col("sentiment") == "positive") / rows).alias("positive_share"),
                 (F.count_if(F.col("sentiment") == "negative") / rows).alias("negative_share"))
            .withColumn("net_tone", F.col("positive_share") - F.col("negative_share")))


def ticker_tone(labelled: DataFrame) -> DataFrame:
    """Per leading ticker: mentions, positive and negative labels, and net tone (share difference).

    Headlines that open with no ticker are left out.  Counts are combined
    map-side, so a ticker carrying a large share of all headlines does not
    pile up in one task.
    """
    rows = F.count(F.lit(1))
    pos = F.count_if(F.col("sentiment") == "positive")
    neg = F.count_if(F.col("sentiment") == "negative")
    return (labelled.select(leading_ticker(F.col("headline")).alias("ticker"), "sentiment")
            .filter(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(rows.alias("mentions"), pos.alias("positive"), neg.alias("negative"))
            .withColumn("net_tone", (F.col("positive") - F.col("negative")) / F.col("mentions")))


def label_agreement(rated: DataFrame, predicted: Column) -> DataFrame:
    """Confusion counts ``label, predicted, items`` of rater labels against a scorer."""
    return (rated.select(F.col("sentiment").alias("label"), predicted.alias("predicted"))
            .groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("items")))


# ---------------------------------------------------------------- classifier

def fit_classifier(rated: DataFrame, *, text: str = "headline", label: str = "sentiment") -> PipelineModel:
    """Fit a multinomial naive Bayes classifier on words and word pairs of rated headlines.

    Terms are hashed into a fixed number of features, so the model does not
    grow with the vocabulary, and fitting is one distributed aggregation of
    term counts per label.  Rows with a NULL label are ignored.
    """
    stages = [
        SQLTransformer(statement=f"SELECT *, coalesce({text}, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=1 << 16),
        StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", modelType="multinomial", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(rated.filter(F.col(label).isNotNull()))
    labels = model.stages[-2].labels
    return PipelineModel(stages=model.stages[:-2] + [model.stages[-1],
                         IndexToString(inputCol="_prediction", outputCol="_predicted", labels=labels)])


def classify(events: DataFrame, model: PipelineModel, *, text: str = "headline", out: str = "sentiment") -> DataFrame:
    """Add the classifier's top label as ``out``; a NULL headline is ``neutral``."""
    scored = model.transform(events)
    label = F.when(F.col(text).isNull(), F.lit(NEUTRAL)).otherwise(F.coalesce(F.col("_predicted"), F.lit(NEUTRAL)))
    return scored.withColumn(out, label).select(*events.columns, out)


def load_classifier(path: str) -> PipelineModel:
    """Load a saved classifier; a missing or broken model raises, failing the job."""
    return PipelineModel.load(path)


# ------------------------------------------------------------ python scorers

Scorer = Callable[[list], list]


def score_with(events: DataFrame, scorer_factory: Callable[[], Scorer], *, text: str = "headline",
               out: str = "sentiment", default: str = NEUTRAL) -> DataFrame:
    """Label ``text`` with a Python scorer in Arrow batches, never dropping or failing a row.

    ``scorer_factory`` is called once per Python worker task iterator (not
    per row) to build the scorer.  A batch whose scoring raises is halved until
    only the rows that raise are left; they, NULL texts and unknown labels
    become ``default``.  A factory that raises fails the job.
    """
    allowed = {"positive", "negative", "neutral"}
    _ship_by_value(scorer_factory)

    @F.pandas_udf(T.StringType())
    def _label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = scorer_factory()
        for texts in batches:
            values = texts.tolist()
            present = [i for i, v in enumerate(values) if v is not None]
            labels = [default] * len(values)
            got = _labels_by_halves(scorer, [values[i] for i in present], default)
            for i, g in zip(present, got):
                labels[i] = g if g in allowed else default
            yield pd.Series(labels, dtype="object")

    return events.withColumn(out, _label(F.col(text)))


def _labels_by_halves(scorer: Scorer, texts: list, default: str) -> list:
    """Labels of ``texts``; a text that the scorer raises on, alone, gets ``default``."""
    if not texts:
        return []
    try:
        labels = list(scorer(texts))
        if len(labels) == len(texts):
            return labels
    except Exception:  # whatever a model raises must not fail the job
        pass
    if len(texts) == 1:
        return [default]
    middle = len(texts) // 2
    return _labels_by_halves(scorer, texts[:middle], default) + _labels_by_halves(scorer, texts[middle:], default)


def _ship_by_value(fn: Callable) -> None:
    """Pickle ``fn``'s module with the task, so Python workers need not have it installed."""
    module = sys.modules.get(getattr(getattr(fn, "func", fn), "__module__", ""), None)
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)


def wordlist_scorer(max_chars: int | None = None) -> Scorer:
    """The word-list rule as a Python scorer (for ``score_with``).

    With ``max_chars`` it raises on a longer text, as a model with a limited
    input does.
    """
    pos, neg = set(POSITIVE_WORDS), set(NEGATIVE_WORDS)

    def score(texts: list) -> list:
        out = []
        for t in texts:
            if max_chars is not None and len(t) > max_chars:
                raise ValueError(f"text of {len(t)} characters; at most {max_chars} can be scored")
            s = 0
            for tok in t.lower().split(" "):
                s += (tok in pos) - (tok in neg)
            out.append("positive" if s > 0 else "negative" if s < 0 else NEUTRAL)
        return out

    return score
