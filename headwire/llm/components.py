"""Connected components of a graph whose links fill a distributed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.store import written


def _with_lowest(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return pairs.join(lowest, "a")


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links(a, b)`` that isn't the smallest of its component: ``node, root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each
    step is a grouped minimum and a join, so a node with very many links is
    combined before the shuffle and split by the join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _with_lowest(large)
        links = written(small.select("a", F.col("low").alias("b"))
                        .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                        .distinct(), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
