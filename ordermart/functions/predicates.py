"""The silver filter and the reasons a bronze row fails it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import ACCEPTED_STATUSES


def is_valid_order() -> Column:
    """True when a bronze row may enter silver.

    The price must be present (zero and negative pass), the quantity positive
    (NULL fails) and the status one of the accepted values, compared exactly.
    Every term is a simple comparison, so Spark pushes it into the Parquet scan.
    """
    return (
        F.col("unit_price").isNotNull()
        & (F.col("quantity") > 0)
        & F.col("status").isin(*ACCEPTED_STATUSES)
    )


def rejection_reasons() -> Column:
    """Array of the failing conditions, in a fixed order; empty for a valid row."""
    reasons = F.array(
        F.when(F.col("unit_price").isNull(), F.lit("missing_price")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity")),
        F.when(
            F.col("status").isNull() | ~F.col("status").isin(*ACCEPTED_STATUSES),
            F.lit("bad_status"),
        ),
    )
    return F.filter(reasons, lambda r: r.isNotNull())
