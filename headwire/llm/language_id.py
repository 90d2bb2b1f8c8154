"""Recognising the language of texts by rank-order profiles of character n-grams.

The profile of a language, or of a text, is the list of its most frequent
n-grams (one to three characters), most frequent first.  A text's language
is the one whose profile is nearest by out-of-place distance: how far each
n-gram of the text stands from its place in the language's profile, or the
length of that profile where it is absent.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
#: Characters that are counted at once, and distinct n-grams that a task holds before it passes them on.
BLOCK, HELD = 1 << 20, 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _merged(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
    """Counts of equal keys added up."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in lower case and their counts.

    Words are runs of letters, with a blank on either side; an n-gram doesn't
    reach beyond its word.  Its key holds 21 bits for each character.
    """
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.int64)
    if (codes == 32).all():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, counts = [], []
    for at in range(1, len(codes) - 1, BLOCK):
        inner = codes[at - 1:at + BLOCK + 1]
        before, here, after = inner[:-2], inner[1:-1], inner[2:]
        letter = here != 32
        pairs = (before << 21) | here
        found = np.concatenate([here[letter], pairs[letter | (before != 32)], ((pairs << 21) | after)[letter]])
        distinct, n = np.unique(found, return_counts=True)
        keys.append(distinct)
        counts.append(n)
    return (keys[0], counts[0]) if len(keys) == 1 else _merged(keys, counts)


def _profile_counts(batches):
    """N-gram counts per language, added up over a whole partition."""
    held = {}

    def flush():
        for lang, (keys, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                                             names=["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        new = {}
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            new.setdefault(lang.as_py(), []).append(ngram_counts(text.as_py()))
        for lang, counted in new.items():
            held[lang] = _merged(*zip(*counted, *([held[lang]] if lang in held else [])))
        if sum(len(keys) for keys, _ in held.values()) > HELD:
            yield from flush()
    yield from flush()


def fit(docs: DataFrame, learn: Column, *, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of each language, from the documents for which ``learn`` holds.

    Counts cover every such document that has a text and a ``lang``.  Only
    the profiles, ``size`` n-grams for each language, reach Spark's driver.
    Equally frequent n-grams are ranked by their characters.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = (known.mapInArrow(_profile_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _nearest(profiles, size):
    """A function from a text to its language and how near that is."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(profiles[lang]) for lang in langs)])).astype(np.int64)
    places = np.full((len(langs), len(known) + 1), -1)  # the last column stands for n-grams in no profile
    for row, lang in zip(places, langs):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text):
        keys, counts = ngram_counts(text or "")
        if not len(keys) or not langs:
            return UNKNOWN, 0.0
        keys = keys[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, keys)
        at = np.where(np.append(known, -1)[at] == keys, at, len(known))
        place = places[:, at]
        distance = np.where(place < 0, size, np.abs(place - np.arange(len(keys)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (size * len(keys))

    return judge


def languages(docs: DataFrame, profiles: dict[str, list[int]], *, size: int = PROFILE) -> DataFrame:
    """The language of each text: ``doc_id, lang_pred, score``.

    ``score`` is 1 for a text whose n-grams stand in the order of the
    language's profile and 0 for one that shares none with it.  Ties go to
    the language whose name comes first.  ``lang_pred`` is ``und``, with a
    score of 0, for NULL texts, texts without a letter, and if there are no
    ``profiles``.  An empty table gives an empty result; repeated rows stay
    repeated; only ``doc_id`` and ``text`` are used.
    """
    def judged(batches):
        judge = _nearest(profiles, size)
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()),
                                              pa.array([score for _, score in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, "doc_id long, lang_pred string, score double")
