"""Silver rules: validity split, first-row dedup and data-quality views of bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwire.functions import utc_date


def silver_rule() -> Column:
    """Headline present and non-empty, event time present, source present.

    Never NULL, so ``~silver_rule()`` is its exact complement.  White-space
    headlines, empty sources and any id pass.
    """
    h = F.col("headline")
    return h.isNotNull() & (h != "") & F.col("timestamp").isNotNull() & F.col("source").isNotNull()


def filter_valid(events: DataFrame) -> DataFrame:
    """Rows that pass the silver rule, repeats kept."""
    return events.filter(silver_rule())


def filter_invalid(events: DataFrame) -> DataFrame:
    """Rows that fail the silver rule, repeats kept: the quarantine."""
    return events.filter(~silver_rule())


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key`` value (NULL is one group): the row smallest in ``order``.

    Expressed as ``min(struct(order..., rest...))`` so Spark combines partial
    minima map-side; a hot key shrinks to one row per task before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def dedup_by_id(events: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Valid rows, one per exact id string, the first in ``order`` (default ``seq``)."""
    return first_per_key(filter_valid(events), "id", order or ["seq"])


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of ``timestamp``."""
    return events.withColumn("event_date", utc_date(F.col("timestamp")))


def silver_rows(bronze: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The silver table's rows: first valid row per id, with ``event_date``."""
    return with_event_date(dedup_by_id(bronze, order))


QUARANTINE_REASONS = ("headline_null", "headline_empty", "timestamp_null", "source_null")


def quarantine_reason_counts(bronze: DataFrame) -> DataFrame:
    """Quarantined rows per failed check; a row failing two checks counts under both."""
    h = F.col("headline")
    checks = {
        "headline_null": h.isNull(),
        "headline_empty": h == "",
        "timestamp_null": F.col("timestamp").isNull(),
        "source_null": F.col("source").isNull(),
    }
    counts = filter_invalid(bronze).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(r)
                                          for r, c in checks.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in QUARANTINE_REASONS])).alias("x"))
    return stacked.select("x.reason", "x.rows").filter(F.col("rows") > 0)


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Row counts of bronze, valid, quarantine and silver in one row, with the gaps between them.

    Each count is its own aggregation; the one-row results are stacked as
    (measure, value) pairs and folded into a single row.
    """
    cols = ["seq", "id", "headline", "source", "timestamp"]
    one = F.count(F.lit(1))
    stacked = (bronze.agg(one.alias("bronze_rows"), F.count_if(silver_rule()).alias("valid_rows"))
               .select(F.explode(F.array(
                   F.struct(F.lit("bronze_rows").alias("m"), F.col("bronze_rows").alias("v")),
                   F.struct(F.lit("valid_rows").alias("m"), F.col("valid_rows").alias("v")))).alias("x"))
               .select("x.m", "x.v")
               .unionByName(dedup_by_id(bronze).agg(F.lit("silver_rows").alias("m"), one.alias("v")))
               .unionByName(bronze.select(*cols).distinct().agg(F.lit("distinct_rows").alias("m"), one.alias("v"))))
    folded = stacked.agg(*[F.max(F.when(F.col("m") == m, F.col("v"))).alias(m)
                           for m in ("bronze_rows", "valid_rows", "silver_rows", "distinct_rows")])
    return folded.select("bronze_rows", "valid_rows",
                         (F.col("bronze_rows") - F.col("valid_rows")).alias("quarantined_rows"), "silver_rows",
                         (F.col("valid_rows") - F.col("silver_rows")).alias("dropped_duplicates"),
                         (F.col("bronze_rows") - F.col("distinct_rows")).alias("repeated_rows"))


def id_case_collisions(bronze: DataFrame) -> DataFrame:
    """Ids that differ only in letter case: spellings and rows per lower-cased id."""
    return (bronze.filter(F.col("id").isNotNull())
            .groupBy(F.lower("id").alias("lower_id"))
            .agg(F.count_distinct("id").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("spellings") >= 2))


def source_name_variants(bronze: DataFrame) -> DataFrame:
    """Outlet names equal after trimming U+0020 and lower-casing, with their spellings and rows."""
    norm = F.lower(F.regexp_replace(F.col("source"), r"^ +| +$", ""))
    return (bronze.filter(F.col("source").isNotNull())
            .groupBy(norm.alias("norm_source"))
            .agg(F.count_distinct("source").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("spellings") >= 2))


def source_duplicate_rates(bronze: DataFrame) -> DataFrame:
    """Per outlet: rows, rows with an id, distinct ids and surplus rows reusing an id."""
    return (bronze.groupBy("source")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("id").alias("id_rows"),
                 F.count_distinct("id").alias("distinct_ids"))
            .withColumn("surplus_rows", F.col("id_rows") - F.col("distinct_ids")))
