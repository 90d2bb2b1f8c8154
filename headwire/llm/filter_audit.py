"""How filters interact: what each removes after others have run, and its fair share over all orders.

Documents are counted by the set of filters that they fail.  From these
counts follows how many documents each coalition of filters removes, and
every other figure is a difference of coalitions.  A filter's Shapley value
is the solution of a least-squares fit to the coalitions, with the kernel's
weights and the constraint that all shares add up.  It is solved once, in
rationals, for any table of coalitions.
"""

import json
from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwire.llm.batches import SPACE, by_piece, span_keys, words

#: What a document fails: too few words, repeated words, many capitals, symbols, the text of an earlier document.
FILTERS = ("A", "B", "C", "D", "E")
_COPY = 1 << FILTERS.index("E")
_CAPITAL, _SYMBOL, _LATER_BYTE = np.zeros((3, 256), bool)
_CAPITAL[65:91] = _SYMBOL[list(b"#$%&*|")] = _LATER_BYTE[0x80:0xC0] = True
_FAILED = "doc_id long, part string, text_key binary, failed int"


def _failed(piece, data, bounds):
    def count(of):
        return np.diff(np.concatenate([[0], np.cumsum(of[data])])[bounds])

    starts, ends, first = words(data, bounds, SPACE)
    keys, n_words = span_keys(data, starts, ends), np.diff(first)
    distinct = np.array([len(np.unique(keys[a:b])) for a, b in zip(first[:-1], first[1:])])
    chars = np.diff(bounds) - count(_LATER_BYTE)
    fails = [n_words < 100, 100 * distinct < 80 * n_words, 100 * count(_CAPITAL) > 10 * chars, count(_SYMBOL) > 0]
    return [piece.column("doc_id"), piece.column("part"), piece.column("text_key"),
            pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` (their ``lang``) by the filters they fail: ``part, failed, n, good, toxic``.

    Bit i of ``failed`` stands for the i-th of ``FILTERS``.  ``good`` and
    ``toxic`` count documents with those labels (``quality`` 1, ``toxic`` 1);
    several labels of one document count as one.

    NULL texts are empty, and a NULL ``lang`` is the part ''.  A document is a
    copy if a smaller doc_id has the same text; one without doc_id never is.
    Equal texts are counted before they meet, so a text that fills a third of
    the table takes a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("text_key"), "text")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    marked = rows.mapInArrow(by_piece("text", _FAILED, _failed), _FAILED).join(marks.hint("merge"), "doc_id", "left").fillna(False)
    group = ["text_key", "failed", "part", "good", "toxic"]
    has_id = F.col("doc_id").isNotNull()
    texts = (marked.groupBy(*group, "doc_id").agg(F.count("*").alias("n"))
             .groupBy(*group).agg(F.sum("n").alias("n"), F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("first"),
                                  F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("without_id")))
    earliest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    originals = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.n")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                             F.struct(F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return (texts.withColumn("earliest", earliest).withColumn("originals", originals).select("part", "good", "toxic", split)
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                           F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the weight of each coalition's value (a bit set) in its Shapley value.

    Solves the normal equations of the least-squares fit of additive shares
    to all coalitions, in which the shares must add up to the value of all
    players.  The last unknown is the multiplier of that constraint.
    """
    everyone = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    rows = [[sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(n)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(everyone + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1:] for row in rows[:n]]


def _steps(filters: Sequence[str]) -> Column:
    """Every step of every order, with the filters that ran before it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "i": i, "before": before})
            before |= 1 << i
    return F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, i int, before int>>"))


def interactions(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per ``part`` of ``failure_counts``.

    Columns: ``part, filter_order, step`` (from 1), ``kept`` after it,
    ``removed`` by it, ``redundant`` (it would remove them, but they are gone),
    ``unique_fails`` (only this filter removes them), ``good_lost``,
    ``toxic_lost``, and ``shapley``: what the filter removes, summed over all
    orders.  Meant for a handful of filters, as there are n! orders.  An empty
    table gives an empty result.
    """
    coalitions, everyone = range(1 << len(filters)), (1 << len(filters)) - 1

    def removed_by_each(column):
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(column)).otherwise(0)) for s in coalitions])

    orders = factorial(len(filters))
    shares = [sum((F.lit(int(orders * w)) * F.col("n")[s] for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(len(filters))]
    tables = (counts.groupBy("part").agg(F.sum("n").alias("total"), *[removed_by_each(c).alias(c) for c in ("n", "good", "toxic")])
              .select("*", F.array(*shares).alias("shares")))
    bit = F.element_at(F.array(*[F.lit(1 << i) for i in range(len(filters))]), F.col("i") + 1)
    after = F.col("before").bitwiseOR(F.col("bit"))

    def at(column, coalition):
        return F.get(F.col(column), coalition)

    def change(column):
        return at(column, F.col("after")) - at(column, F.col("before"))

    return (tables.select("*", _steps(filters)).withColumn("bit", bit).withColumn("after", after)
            .select("part", "filter_order", "step", (F.col("total") - at("n", F.col("after"))).alias("kept"), change("n").alias("removed"),
                    (at("n", F.col("bit")) - change("n")).alias("redundant"),
                    (at("n", F.lit(everyone)) - at("n", F.lit(everyone).bitwiseXOR(F.col("bit")))).alias("unique_fails"),
                    change("good").alias("good_lost"), change("toxic").alias("toxic_lost"), at("shares", F.col("i")).alias("shapley")))
