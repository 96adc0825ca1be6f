"""Exact percentiles per group without holding a group in one task.

Values are first counted per (group, value): a partial aggregation, so a hot
group shrinks to its distinct values before any shuffle.  Those counts are then
range-partitioned on (group, value), so even a group with many distinct values
is spread over several tasks; each task numbers its rows with a running count,
and the counts of earlier ranges of the same group (one small row per range and
group) give each value's rank interval.  The values at the two ranks around each
target position are interpolated.  The percentile at p is linear interpolation
at the 1-based position 1 + p * (n - 1), as SQL's ``percentile_cont``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize


def _same_groups(groups: Sequence[str], left: str, right: str) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{g}").eqNullSafe(F.col(f"{right}.{g}")) for g in groups],
        F.col(f"{left}.__part") == F.col(f"{right}.__part"),
    )


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: Column | str, probs: Sequence[float], prefix: str = "p"
) -> DataFrame:
    """One row per group: ``n`` (non-NULL values) and ``{prefix}0``, ``{prefix}1``, ... for ``probs``."""
    v = F.col(value) if isinstance(value, str) else value
    groups = list(groups)
    counted = (
        df.select(*groups, v.alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy(*groups, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    ranged = counted.repartitionByRange(*[F.asc(g) for g in groups], F.asc("__v")).withColumn(
        "__part", F.spark_partition_id()
    )
    # Stored once: a second range partitioning would draw its own sample and cut elsewhere.
    ranged = materialize(ranged, "ranges")
    running = Window.partitionBy("__part", *groups).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__cum", F.sum("__c").over(running))
    # One row per (range, group): the rows of the group in earlier ranges and in all.
    per_range = ranged.groupBy("__part", *groups).agg(F.sum("__c").alias("__pc"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(
        "__part",
        *groups,
        F.coalesce(F.sum("__pc").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__pc").over(Window.partitionBy(*groups)).alias("n"),
    )
    ranked = (
        local.alias("l")
        .join(per_range.alias("r"), _same_groups(groups, "l", "r"))
        .select(
            *[F.col(f"l.{g}").alias(g) for g in groups],
            F.col("l.__v").alias("__v"),
            (F.col("r.__off") + F.col("l.__cum") - F.col("l.__c") + 1).alias("__lo"),
            (F.col("r.__off") + F.col("l.__cum")).alias("__hi"),
            F.col("r.n").alias("n"),
        )
    )
    picks = []
    for i, p in enumerate(probs):
        pos = 1 + F.lit(float(p)) * (F.col("n") - 1)
        below, above = F.floor(pos), F.ceil(pos)
        frac = pos - below
        at_below = (F.col("__lo") <= below) & (below <= F.col("__hi"))
        at_above = (F.col("__lo") <= above) & (above <= F.col("__hi"))
        picks += [
            F.max(F.when(at_below, F.col("__v"))).alias(f"__b{i}"),
            F.max(F.when(at_above, F.col("__v"))).alias(f"__a{i}"),
            F.max(frac).alias(f"__f{i}"),
        ]
    agg = ranked.groupBy(*groups).agg(F.max("n").alias("n"), *picks)
    return agg.select(
        *groups,
        "n",
        *[
            (F.col(f"__b{i}") + (F.col(f"__a{i}") - F.col(f"__b{i}")) * F.col(f"__f{i}")).alias(f"{prefix}{i}")
            for i in range(len(probs))
        ],
    )
