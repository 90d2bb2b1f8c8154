"""Each operation applied to the whole tables of a folder: functions of ``(spark, tables_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwire.llm import (chat, decontamination, filter_audit, html_text, infilling, language_id, language_model, license_scan, mixing,
                          near_duplicates, quality_classifier, quality_rules, urls)
from headwire.llm.text import bucket
from headwire.sources.tables import load


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix in which small sources weigh more: one row per copy of a document, in random order."""
    return mixing.mixed(load(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles, and which one to keep."""
    return near_duplicates.near_duplicate_groups(load(spark, tables_dir, "documents")).drop("text_key")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items."""
    found = decontamination.contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled documents."""
    docs = load(spark, tables_dir, "documents")
    net = quality_classifier.fit(docs, load(spark, tables_dir, "labels"))
    held_out = F.coalesce(bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    return (quality_classifier.with_quality_scores(docs, net)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the repetition rules and aren't mostly boilerplate of their source, and their texts without it."""
    return quality_rules.quality_verdicts(load(spark, tables_dir, "documents"))


#: Rules for urls, most general first.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return urls.url_verdicts(load(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return html_text.page_texts(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan.license_labels(load(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation as a training text for every participant."""
    return chat.perspectives(load(spark, tables_dir, "conversations"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a bigram model of six sevenths of the documents."""
    held_out = F.coalesce(bucket(F.col("doc_id"), 7) == 2, F.lit(False))
    scores = language_model.text_scores(load(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-middle training, with digests of the result and of the text restored from it."""
    texts = infilling.fill_in_middle(load(spark, tables_dir, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language at each step of every order, to see which ones do the same work."""
    return filter_audit.interactions(filter_audit.failure_counts(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language_id.languages(docs, language_id.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
