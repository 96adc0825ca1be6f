"""Keyed deduplication with a deterministic survivor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the first by ``order`` ascending, NULLs last.

    NULL keys form one group.  ``row_number() == 1`` lets Spark insert a
    partial group limit before the shuffle, so every map task forwards at most
    one row per key: a key that holds a third of all rows shrinks to one row
    per input partition before it is exchanged, and the result does not depend
    on input order or partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    rn = "__survivor_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
