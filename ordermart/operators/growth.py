"""Previous-period values and period-over-period growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import round_half_away


def growth_pct(current: Column, previous: Column, places: int = 1) -> Column:
    """(current - previous) / previous * 100, rounded; NULL when previous is NULL or 0."""
    ratio = F.try_divide(current - previous, F.nullif(previous, F.lit(0.0))) * 100
    return round_half_away(ratio, places)


def with_previous(
    df: DataFrame,
    value: str,
    period: str,
    prev_name: str,
    growth_name: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add the previous period's value (the previous row with data, NULL periods last)
    and the growth in percent.  The lag is computed once and reused.

    Call this only on data already aggregated to one row per (partition, period):
    without a partition the window runs in a single task.
    """
    w = Window.partitionBy(*partition).orderBy(F.asc_nulls_last(period))
    with_prev = df.withColumn(prev_name, F.lag(value).over(w))
    return with_prev.withColumn(growth_name, growth_pct(F.col(value), F.col(prev_name)))
