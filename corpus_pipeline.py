"""Preparing a document table for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; ``tables_dir`` holds the labels and the benchmark.  All stages but the
last keep the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from headwire.llm.decontamination import without_contaminated
from headwire.llm.mixing import mixed
from headwire.llm.near_duplicates import keep_one_of_each_group
from headwire.llm.quality_classifier import keep_likely_good
from headwire.llm.quality_rules import keep_good_documents
from headwire.llm.store import written
from headwire.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that repeat themselves, are very short, or hold little but boilerplate."""
    return keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that a model of the labelled ones calls bad."""
    return keep_likely_good(docs, load(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent or more of its five-word shingles."""
    return keep_one_of_each_group(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold passages of the benchmark."""
    return without_contaminated(docs, load(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
