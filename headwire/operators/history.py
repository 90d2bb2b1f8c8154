"""How events and stories develop: versions of one event, and coverage of one story across outlets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwire.functions import story_text
from headwire.operators.quality import filter_valid

CONTENT = ("headline", "source", "timestamp")
ARRIVAL = ("broker_time", "partition", "offset")


def event_revisions(decoded: DataFrame) -> DataFrame:
    """Every version of each event, with the period it held: one row per ``id, version``.

    A valid message starts a version when its content differs from that of
    the id's message before it, in arrival order; a plain resend doesn't.
    ``valid_to`` is NULL for the latest version.  Messages without id are
    left out.

    Resends are dropped hour by hour first.  What is left of an id are its
    changes and one message per hour, so an id that is resent very often
    doesn't fill one task.
    """
    messages = filter_valid(decoded).where(F.col("id").isNotNull()).select("id", *CONTENT, *ARRIVAL)
    candidates = _changes(messages, "id", F.date_trunc("hour", "broker_time"))
    arrival = Window.partitionBy("id").orderBy(*ARRIVAL)
    return _changes(candidates, "id").select(
        "id", F.row_number().over(arrival).alias("version"), *CONTENT,
        F.col("broker_time").alias("valid_from"), F.lead("broker_time").over(arrival).alias("valid_to"))


def _changes(messages: DataFrame, *within) -> DataFrame:
    """The messages whose content differs from the one before them in the same group, and each group's first."""
    content = F.struct(*CONTENT)
    before = F.lag(content).over(Window.partitionBy(*within).orderBy(*ARRIVAL))
    return messages.withColumn("_changed", ~content.eqNullSafe(before)).where("_changed").drop("_changed")


def story_coverage(events: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Spells of coverage of each story: who reported first, how many outlets followed, how long it ran.

    Events with the same ``story_text`` are one story.  A silence of more than
    ``max_gap_hours`` ends a spell.  Events without time are left out.

    Time is cut into slots as long as that silence, so a slot never holds the
    end of a spell and the start of the next.  Only one row per outlet and
    slot is put in order, however often a story is told.
    """
    longest = max_gap_hours * 3_600_000_000
    time = F.unix_micros("timestamp")
    slot = time - F.pmod(time, F.lit(max(longest, 1)))
    reports = (events.where("timestamp is not null")
               .select(story_text(F.col("headline")).alias("story"), slot.alias("slot"), "timestamp", "source").where("story <> ''")
               .groupBy("story", "slot", "source")
               .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("reports")))
    in_order = Window.partitionBy("story").orderBy("slot")
    opened = F.min("first").over(Window.partitionBy("story", "slot"))
    told_before = F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("opened") - F.unix_micros("told_before")
    spells = (reports.withColumn("opened", opened).withColumn("told_before", told_before)
              .withColumn("spell", F.max(F.when(F.col("told_before").isNull() | (silence > longest), F.col("slot"))).over(in_order)))
    return (spells.groupBy("story", "spell")
            .agg(F.min("first").alias("first_report"), F.max("last").alias("last_report"),
                 F.min(F.struct("first", "source"))["source"].alias("first_source"),
                 F.count_distinct("source").alias("outlets"), F.sum("reports").alias("reports"))
            .drop("spell"))
