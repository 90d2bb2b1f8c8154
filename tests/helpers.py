"""Collecting Spark results and model results into comparable multisets."""

import collections
import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(t):
    if t is None:
        return None
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def spark_rows(df: DataFrame, cols: list[str]) -> collections.Counter:
    """Rows of ``cols`` as a multiset; timestamps as epoch microseconds, dates as ISO text."""
    sel = []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, T.TimestampType):
            sel.append(F.unix_micros(F.col(c)).alias(c))
        elif isinstance(t, T.DateType):
            sel.append(F.col(c).cast("string").alias(c))
        else:
            sel.append(F.col(c))
    return collections.Counter(tuple(r) for r in df.select(*sel).collect())


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def diff(a: collections.Counter, b: collections.Counter, n: int = 5) -> str:
    return f"only spark: {list((a - b).items())[:n]}\nonly model: {list((b - a).items())[:n]}"


def decoded_topic(folder: str) -> list[dict]:
    """Topic messages in arrival order as the Python model reads them; times in epoch microseconds."""
    from tests import model
    out = []
    for r in table(folder, "topic_messages"):
        text = r["value"].decode("utf-8", "replace")
        i, headline, source, time = model.decode(text)
        out.append(dict(partition=r["partition"], offset=r["offset"], arrived=micros(r["timestamp"]), id=i, headline=headline, source=source,
                        time=micros(time), is_object=model.load_object(text)[0] is not None))
    return sorted(out, key=lambda m: (m["arrived"], m["partition"], m["offset"]))


def day_of(micros_: int) -> str:
    return (EPOCH + dt.timedelta(microseconds=micros_)).date().isoformat()
