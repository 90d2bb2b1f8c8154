"""Finding license phrases and notices in texts by voting on diagonals.

Every pair of neighbouring words is joined to the same pair in a table of
templates.  A hit at word p of the text and word t of the template votes for
the diagonal p - t, the place where the template would begin.  Votes on
neighbouring diagonals are merged, since an added or missing word shifts the
rest of a notice, and the spans that get enough votes are compared with the
template word by word.

Uses DataFrame functions only.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwire.llm.store import written
from headwire.llm.text import PLAIN_WORD, let, lower_ascii, words

#: Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Wordings of license notices; a text may deviate from them a little.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
}

#: Templates of up to so many characters are sent to every task; larger ones are joined by a shuffle.
SMALL_CHARS = 1_000_000

#: How far apart diagonals may be to be merged.
DRIFT = 3


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, text, label, exact) for i, (text, label, exact) in enumerate(
        [(t, l, True) for t, l in phrases.items()] + [(t, l, False) for t, l in notices.items()])]
    table = spark.createDataFrame(rows, "template int, wording string, label string, exact boolean")
    return table.select("template", "label", "exact", words(lower_ascii(F.col("wording")), PLAIN_WORD).alias("template_words"))


def _pairs(tokens):
    """A key for each word with the next one."""
    return F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(tokens, i + 1)))


def license_spans(docs: DataFrame, templates: DataFrame, *, small: bool, percent: int = 80) -> DataFrame:
    """Places in texts that have ``percent`` of a template's word pairs (phrases: all): ``text_key`` and ``spans``."""
    found = docs.select(F.xxhash64("text").alias("text_key"), let(words(lower_ascii(F.col("text")), PLAIN_WORD), _pairs).alias("pairs"))
    found = found.select("text_key", F.posexplode("pairs").alias("at", "pair"))
    known = templates.select("template", "exact", F.size("template_words").alias("size"), F.posexplode(_pairs(F.col("template_words"))).alias("of", "pair"))
    hits = found.join(F.broadcast(known) if small else known, "pair").select("text_key", "template", "exact", "size", "at", "of", (F.col("at") - F.col("of")).alias("diagonal")).distinct()
    diagonals = hits.groupBy("text_key", "template", "exact", "size", "diagonal").agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("text_key", "template").orderBy("diagonal", "first")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("text_key", "template", "exact", "size", "span")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last")))
    needed = F.when(F.col("exact"), 100).otherwise(percent)
    return (merged.where(F.col("votes") * 100 >= (F.col("size") - 1) * needed).join(templates.drop("exact"), "template")
            .groupBy("text_key").agg(F.collect_list(F.struct("label", "exact", "start", (F.col("last") + 2 - F.col("start")).alias("length"), "template_words")).alias("spans")))


def license_labels(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The licenses named in each whole text, one row per row of ``docs``.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word (from 0) where one begins.
    ``base_labels`` are the phrases' labels and ``labels`` those of phrases
    and notices, sorted and joined by commas.  ``score`` is the best share of a
    template's words that a place has, 0 without any.

    NULL and empty texts have no words and no labels.  Repeated rows stay
    repeated; an empty table gives an empty result; other columns aren't used.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    small = sum(map(len, [*phrases, *notices])) <= SMALL_CHARS
    spans = written(license_spans(docs, templates, small=small), "license-spans")
    text = lower_ascii(docs["text"])

    def verified(all_words):
        shares = F.transform(F.col("spans"), lambda s: let(F.slice(all_words, s["start"] + 1, s["length"]), lambda there: F.struct(
            s["label"].alias("label"), s["exact"].alias("exact"), s["start"].cast("long").alias("start"),
            F.when(s["exact"], (there == s["template_words"]).cast("double"))
            .otherwise(F.size(F.array_intersect(there, s["template_words"])) / F.size(F.array_distinct(s["template_words"]))).alias("share"))))
        return F.filter(shares, lambda s: s["share"] >= F.when(s["exact"], 1.0).otherwise(0.8))

    places = F.when(F.col("spans").isNotNull(), let(words(text, PLAIN_WORD), verified))
    found = docs.join(spans, F.xxhash64(docs["text"]) == spans["text_key"], "left").select(
        docs["doc_id"], F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_words"),
        F.explode(F.array(F.coalesce(places, F.array().cast("array<struct<label:string,exact:boolean,start:bigint,share:double>>")))).alias("places"))
    base = F.filter("places", lambda p: p["exact"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.col("places")["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"))
