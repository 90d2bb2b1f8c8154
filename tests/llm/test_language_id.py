"""Language profiles against a plain count of n-grams, and accuracy on documents kept back."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from headwire.llm import language_id
from headwire.llm.text import bucket
from tests.conftest import tables_root

SCHEMA = "doc_id long, text string, lang string, gram long, n long, score double"
# Made-up texts in two toy languages, with odd rows.
TEXTS = [("the cat and the dog", "a"), ("The end, the start!", "a"), ("der hund und die katze", "b"), ("über der straße", "b"), (None, "a"),
         ("", "b"), ("12 34 --", "a"), ("unknown words", None)]


def grams(text):
    """N-grams of one to three characters inside words with a blank on either side, as their keys."""
    out = collections.Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f" {word} "
        for size in (1, 2, 3):
            for i in range(len(padded) - size + 1):
                gram = padded[i:i + size]
                if gram.strip():
                    out[sum(ord(c) << 21 * (size - 1 - j) for j, c in enumerate(gram))] += 1
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, lang, 1, 2, 0.5) for i, (t, lang) in enumerate(TEXTS)], SCHEMA).cache()


def ranked(counts, size):
    return [g for g, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:size]]


def test_profiles_and_distances_match_a_plain_version(docs):
    size = 25
    profiles = language_id.fit(docs, F.lit(True), size=size)
    want = {lang: ranked(sum((grams(t) for t, known in TEXTS if t and known == lang), collections.Counter()), size) for lang in "ab"}
    assert profiles == want
    for r in language_id.languages(docs, profiles, size=size).collect():
        own = ranked(grams(TEXTS[r.doc_id][0] or ""), size)
        distance = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for lang, p in want.items()}
        best = min(distance, key=lambda lang: (distance[lang], lang))
        assert (r.lang_pred, r.score) == ((best, 1 - distance[best] / (size * len(own))) if own else ("und", 0.0))


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = "Straße und über die 99 Häuser, " * 40
    whole = dict(zip(*language_id.ngram_counts(text)))
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert dict(zip(*language_id.ngram_counts(text))) == whole == grams(text)


def test_empty_tables(spark, docs):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.fit(empty, F.lit(True)) == {}
    assert language_id.languages(empty, {"a": [101]}).collect() == []
    assert {r.lang_pred for r in language_id.languages(docs, {}).collect()} == {"und"}


def test_documents_kept_back_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(tables_root(), "sf0.01", "documents.parquet"))
    kept_back = bucket(F.col("doc_id"), 4) == 2
    found = language_id.languages(docs.where(kept_back), language_id.fit(docs, ~kept_back)).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98
