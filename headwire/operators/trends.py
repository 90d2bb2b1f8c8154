"""Rising headline keywords, answered from counts that are stored per day."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwire.functions import utc_date
from headwire.operators.reports import keyword_tokens
from headwire.sources import lake

WEEK = 7


def store_daily_keywords(events: DataFrame, path: str, *, run: str) -> None:
    """Add the keyword counts of ``events`` to the table at ``path``: ``keyword, count`` per ``day`` and ``run``.

    Only days that ``events`` belong to get new files.  Repeating a run
    under its name replaces what it stored.
    """
    timed = events.where("headline is not null and timestamp is not null").withColumn("day", utc_date(F.col("timestamp")))
    counts = keyword_tokens(timed, ["day"]).groupBy("day", "keyword").agg(F.count("*").alias("count"))
    lake.replace_partitions(counts.withColumn("run", F.lit(run)), path, ["day", "run"])


def trending_keywords(stored: DataFrame, k: int = 10, *, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The ``k`` keywords of each day that rose most against the week before: ``day, rank, keyword, count, week_before, rise``.

    ``rise`` is seven times the day's count less that of the seven dates
    before it, so it is about 0 for a keyword at its usual rate; only
    keywords above 0 are listed.  Ties go to the smaller keyword.  The first
    seven dates stored have no whole week before them and are left out.
    With ``first`` or ``last``, only the days needed for them are read.
    """
    start = stored.agg(F.min("day")).first()[0]
    if first is not None:
        stored = stored.where(F.col("day") >= first - dt.timedelta(days=WEEK))
    if last is not None:
        stored = stored.where(F.col("day") <= last)
    daily = stored.groupBy("day", "keyword").agg(F.sum("count").alias("count"))
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-WEEK, -1)
    risen = (daily.withColumn("week_before", F.coalesce(F.sum("count").over(week), F.lit(0)))
             .withColumn("rise", WEEK * F.col("count") - F.col("week_before"))
             .where((F.col("rise") > 0) & (F.col("day") >= F.date_add(F.lit(start).cast("date"), WEEK))))
    if first is not None:
        risen = risen.where(F.col("day") >= first)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "keyword"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "keyword", "count", "week_before", "rise")
