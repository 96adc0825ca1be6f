"""Broadcast a join side only when its size is proven small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads only the lookup table.  Beyond the limit the join falls back to a
    shuffle join, so a lookup that grows cannot exhaust executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
