"""Repeating documents so that sources reach target weights in a training mix."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.store import written


def poisson_steps(mean: float) -> list[float]:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to where they reach 1."""
    if mean <= 0:
        return []
    k = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
    logs = k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1).tolist()


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, *, exponent: float = 0.7) -> DataFrame:
    """``source``, its ``chars``, the mean repetition ``rate`` of its documents, and ``steps`` to draw counts by.

    ``weights`` are the wanted shares of the mix in characters (any scale;
    sources that aren't listed get none).  Without them a source gets its own
    share to the power of ``exponent``, which lifts small sources.  Rates are
    such that the expected mix is as long as ``docs``.
    """
    sizes = written(docs.groupBy("source").agg(F.sum(F.length("text").cast("double")).alias("chars")), "source-sizes").fillna(0.0, ["chars"])
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("chars", F.lit(exponent)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        wanted = sizes.join(table, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"])
    totals = wanted.where("chars > 0").agg(F.sum("chars").alias("c"), F.sum("weight").alias("w")).first()
    scale = (totals.c / totals.w) if totals.w else 0.0
    steps = F.pandas_udf(lambda rates: pd.Series([poisson_steps(r) for r in rates]), "array<double>")
    rate = F.when(F.col("chars") > 0, F.col("weight") * F.lit(scale) / F.col("chars")).otherwise(0.0)
    return wanted.select("source", "chars", rate.alias("rate")).withColumn("steps", steps("rate"))


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, *, exponent: float = 0.7, seed: int = 1) -> DataFrame:
    """The mix in random order: all columns of ``docs``, with ``copy`` (from 0) and ``rate`` added.

    A document is repeated as often as a Poisson variable with its source's
    rate says; the variable is read off a number between 0 and 1 hashed from
    ``seed``, doc_id and text, so every run draws the same.  Counts of 0 leave
    a document out.  Rows are then dealt by another hash over all partitions
    and ordered by it.  Columns of ``docs`` named like the added ones are
    replaced.  Repeated rows draw the same count.  A NULL source is a source;
    sources without any text get no documents.
    """
    rates = source_rates(docs, weights, exponent=exponent)
    kept = F.struct(*[docs[c] for c in docs.columns if c not in ("copy", "rate")]).alias("row")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    drawn = docs.select(kept, F.col("source").alias("from"), draw.alias("draw"))
    count = F.size(F.filter("steps", lambda p: p < F.col("draw")))
    copies = (drawn.join(rates, F.col("from").eqNullSafe(F.col("source"))).withColumn("count", count).where("count > 0")
              .select("row", "rate", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "rate", "copy")
