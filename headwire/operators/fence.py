"""An optimizer fence for columns that are expensive to compute.

Catalyst pushes a filter below the projection that defines its columns and
substitutes the definitions, so a filter on a column derived from a parsed
JSON payload would parse the payload again for every reference.  A filter
cannot move below a generator, so passing the row through a one-element
``inline`` keeps every later filter on the already computed columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
