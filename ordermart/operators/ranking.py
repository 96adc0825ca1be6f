"""Global ranks and equal-size buckets without funnelling rows through one task.

A window with no PARTITION BY moves every row to a single task.  Here rows are
range-partitioned on the sort keys instead; each range numbers its own rows and
adds the count of all earlier ranges, which come from a per-partition count
(one small row per partition).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", total_name: str | None = None
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order`` (and, if
    ``total_name`` is given, the number of rows, taken from the same partition counts).

    ``order`` must be a total order (break ties with a unique column), so that
    positions are reproducible.
    """
    # Stored once: a second range partitioning would draw its own sample and cut elsewhere.
    ranged = materialize(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: small by construction, so the offsets are broadcast.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("__all_rows", F.sum("__n").over(Window.partitionBy()))
    out = local.join(F.broadcast(offsets.select("__part", "__offset", "__all_rows")), "__part").withColumn(
        name, (F.col("__offset") + F.col("__local")).cast("long")
    )
    if total_name:
        out = out.withColumn(total_name, F.col("__all_rows"))
    return out.drop("__part", "__local", "__offset", "__all_rows")


def bucket_of(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``total`` rows: sizes differ by at
    most one and earlier buckets are the larger ones (as SQL's NTILE)."""
    base = F.floor(total / buckets)
    rem = total - base * buckets
    big = rem * (base + 1)
    first = F.floor((position - 1) / (base + 1)) + 1
    later = rem + F.floor((position - big - 1) / base) + 1
    return F.when(position <= big, first).otherwise(later).cast("int")
