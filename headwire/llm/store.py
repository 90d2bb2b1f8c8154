"""Tables that a job writes once and reads several times."""

from pyspark.sql import DataFrame

from headwire.sources.tables import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared job folder and read it back.

    The result has no lineage to recompute: a lost executor only repeats
    reads.  Later steps read just the columns that they use.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
