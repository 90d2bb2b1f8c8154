"""Rejecting documents by their own repetition and by lines that a host repeats across documents.

Uses DataFrame functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwire.llm.store import written
from headwire.llm.text import SPACED_WORD, let, words

WINDOW = 8


def _window_keys(items: Column, *steps: int) -> Column:
    """A key for each element with the ones ``steps`` later, as far as there are any."""
    return F.transform(F.slice(items, 1, F.size(items) - steps[-1]), lambda x, i: F.xxhash64(x, *[F.get(items, i + s) for s in steps]))


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight that occur twice or more, the first occurrence included."""
    def covered(keys):
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        repeated = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: x["key"].eqNullSafe(F.get(s, i - 1)["key"]) | x["key"].eqNullSafe(F.get(s, i + 1)["key"])),
            lambda x: x["at"]))
        steps = let(F.sort_array(repeated), lambda p: F.transform(
            p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    # Without a repeated window of four there is none of eight.
    repeats = let(_window_keys(tokens, 1, 2, 3), lambda fours: F.when(
        F.size(F.array_distinct(fours)) < F.size(fours), let(_window_keys(fours, 4), covered)).otherwise(0))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(repeats)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _host_and_text(docs: DataFrame) -> tuple[Column, Column]:
    return F.xxhash64(docs["source"]).alias("host"), F.xxhash64(docs["text"]).alias("text_key")


def boilerplate(docs: DataFrame, max_documents: int) -> DataFrame:
    """The lines that more than ``max_documents`` different documents of a host have: ``host, gone``, one row per host.

    Documents are different when the lines that are rare on the host differ,
    so that a page copied a thousand times doesn't turn its own lines into
    boilerplate, whichever of the host's notices stand around it.  Documents
    without rare lines are compared once more by all lines but those found so.
    """
    worded = F.filter(F.split("text", "\n"), lambda x: x.rlike(SPACED_WORD))
    texts = written(docs.select(*_host_and_text(docs), F.array_distinct(F.transform(worded, _line_key)).alias("lines")).distinct(), "line-keys")
    all_lines = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)).alias("all_lines")
    frequent = written(texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
                       .where(F.col("count") > max_documents).drop("count"), "frequent-lines")
    found = written(texts.select("host", "text_key", all_lines, F.explode("lines").alias("line")).join(frequent, ["host", "line"])
                    .groupBy("host", "text_key", "all_lines").agg(F.collect_list("line").alias("lines"), F.bit_xor("line").alias("shared")),
                    "texts-with-frequent-lines")

    def common(kind: Column) -> DataFrame:
        """Lines in more than ``max_documents`` kinds of documents."""
        return (found.select("host", kind.alias("kind"), F.explode("lines").alias("line")).distinct()
                .groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count"))

    first = written(common(F.col("all_lines").bitwiseXOR(F.col("shared"))), "boilerplate-lines")
    known = (found.select("host", "text_key", "all_lines", F.explode("lines").alias("line")).join(first.withColumn("known", F.col("line")), ["host", "line"], "left")
             .groupBy("host", "text_key", "all_lines").agg(F.collect_list(F.when(F.col("known").isNull(), F.col("line"))).alias("lines"),
                                                           F.coalesce(F.bit_xor("known"), F.lit(0)).alias("known")))
    found = written(known, "texts-with-open-lines")
    lines = first.unionByName(common(F.col("all_lines").bitwiseXOR(F.col("known"))))
    return lines.groupBy("host").agg(F.collect_list("line").alias("gone"))


def _judged(docs: DataFrame, min_words: int, max_repeated_percent: int, max_documents: int, min_chars_left: int) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its figures, its text without boilerplate and whether it is kept."""
    gone = written(boilerplate(docs, max_documents), "boilerplate-of-hosts")
    host, _ = _host_and_text(docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), host).join(gone, "host", "left")
    text = F.coalesce(F.col("doc")["text"], F.lit(""))

    def of_words(w):
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        _repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_lines(lines):
        worded = F.filter(lines, lambda x: x.rlike(SPACED_WORD))
        own = F.when(F.col("gone").isNotNull(), F.array_intersect(F.transform(worded, _line_key), "gone"))
        left = let(own, lambda gone: F.when(F.size(gone) > 0, F.filter(lines, lambda x: ~F.array_contains(gone, _line_key(x)))).otherwise(lines))
        return F.struct(let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        _chars(lines).alias("chars"), left.alias("left"))

    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    depleted = (F.col("chars_left") * 2 < F.col("chars")) & (F.col("chars_left") < min_chars_left)
    return (rows.select("*", F.inline(F.transform(F.array(words(text, SPACED_WORD)), of_words)))
            .select("*", F.inline(F.transform(F.array(F.split(text, "\n")), of_lines)))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("chars_left", _chars(F.col("left")))
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~depleted)
            .withColumn("clean_text", F.when(F.col("kept"), F.array_join("left", "\n"))))


def _chars(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + F.length(F.trim(x)))


def quality_verdicts(docs: DataFrame, *, min_words: int = 20, max_repeated_percent: int = 30, max_documents: int = 10,
                     min_chars_left: int = 50) -> DataFrame:
    """Whether each document is kept, with the figures that decide it and the text to keep.

    ``base_failed`` holds for texts of fewer than ``min_words`` words, or with
    more than ``max_repeated_percent`` of them in repeated eight-word windows.

    Others lose what their host (``source``) repeats.  Lines are compared
    trimmed and in lower case.  A line is boilerplate when more than
    ``max_documents`` different documents of the host have it; see
    ``boilerplate`` for copies.  ``clean_text`` is the text of a kept document
    without such lines, the others in their order.  A document is depleted,
    and rejected, when less than half of its lines' text and fewer than
    ``min_chars_left`` characters remain.

    NULL and empty texts fail.  Documents without a source share one host.
    Repeated rows get the same verdict.  Other columns are not used.
    """
    return (_judged(docs.select("doc_id", "source", "text"), min_words, max_repeated_percent, max_documents, min_chars_left)
            .select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, their ``text`` without boilerplate and the other columns unchanged.

    A column ``n_chars`` follows the shortened text.
    """
    kept = _judged(docs, min_words=20, max_repeated_percent=30, max_documents=10, min_chars_left=50).where("kept")
    clean = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        clean["n_chars"] = F.when(F.col("clean_text") == F.col("doc")["text"], F.col("doc")["n_chars"]).otherwise(length)
    return kept.select(*[clean.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
