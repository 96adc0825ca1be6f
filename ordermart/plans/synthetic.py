"""Stand-in order tables at any size, planted defects and duplicates.

Everything runs on executors: ids come from ``spark.range`` and every random
choice is a hash of (seed, purpose, id), so the same parameters give the same
rows on any cluster layout.  The only lookup is the product catalogue, a fixed
few hundred rows, broadcast after a size check.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.draws import choice, randint, uniform
from ordermart.operators.sizing import broadcast_if_small
from ordermart.schemas import ACCEPTED_STATUSES, BRONZE_COLUMNS, SURVIVOR_ORDER

# Sales regions a generated feed draws from unless told otherwise.
DEFAULT_REGIONS = ["Coast", "Harbour", "Hills", "Lakes", "Plains"]

# Defect rates of the generated feed: invalid status, missing price, negated quantity.
DEFAULT_RATES = {"status": 0.05, "price": 0.08, "quantity": 0.05}
INVALID_STATUS = "cancelled_invalid"


def catalogue_products(catalogue: DataFrame) -> DataFrame:
    """Distinct priced products, one category each (the smallest), numbered 1..n."""
    products = (
        catalogue.where(F.col("list_price").isNotNull() & F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.min("category").alias("category"), F.min("list_price").alias("list_price"))
    )
    # A fixed-size lookup: numbering it in one task is cheap and deterministic.
    return products.withColumn("product_no", F.row_number().over(Window.orderBy("product")))


def synthetic_orders(
    spark: SparkSession,
    catalogue: DataFrame,
    n: int,
    seed: int = 42,
    as_of: dt.datetime = dt.datetime(2026, 3, 31, 12, 0, 0),
    customers: list[str] | None = None,
    regions: list[str] | None = None,
    rates: dict[str, float] | None = None,
    duplicates: int = 3,
) -> DataFrame:
    """``n`` orders with ids 0..n-1, defects at the given rates, then exact copies of
    the ``duplicates`` rows with the largest ids."""
    regions = regions or DEFAULT_REGIONS
    rates = {**DEFAULT_RATES, **(rates or {})}
    products = broadcast_if_small(catalogue_products(catalogue))
    n_products = products.count()
    oid = F.col("id")
    if customers:
        customer = choice(seed, "customer", customers, oid)
    else:  # numbered ones, as many as let each order about twenty times
        customer = F.concat(F.lit("Customer "), randint(seed, "customer", 1, max(10, n // 20), oid))
    base = spark.range(n).select(
        oid.alias("order_id"),
        randint(seed, "product", 1, n_products, oid).alias("product_no"),
        customer.alias("customer_name"),
        choice(seed, "region", regions, oid).alias("region"),
        choice(seed, "status", list(ACCEPTED_STATUSES), oid).alias("status"),
        randint(seed, "quantity", 1, 10, oid).alias("quantity"),
        randint(seed, "days_ago", 0, 90, oid).alias("days_ago"),
    )
    stamp = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.col("days_ago"))
    orders = base.join(products, "product_no").select(
        "order_id",
        "customer_name",
        "product",
        "category",
        "quantity",
        F.col("list_price").alias("unit_price"),
        "region",
        "status",
        F.date_format(stamp, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("order_date"),
    )
    orders = inject_defects(orders, seed=seed, rates=rates, key_columns=["order_id"])
    return inject_duplicates(orders, duplicates)


def inject_defects(
    df: DataFrame,
    seed: int = 42,
    rates: dict[str, float] | None = None,
    key_columns: list[str] | None = None,
) -> DataFrame:
    """Independently per row and rule: status becomes ``cancelled_invalid``, unit_price
    becomes NULL (never NaN), quantity is negated.

    Each decision hashes the seed, the rule and the row's own values (or
    ``key_columns``), so reruns and repartitioning plant the same defects.
    """
    rates = {**DEFAULT_RATES, **(rates or {})}
    keys = [F.col(c) for c in (key_columns or BRONZE_COLUMNS)]
    hit = {rule: uniform(seed, f"defect:{rule}", *keys) < rates[rule] for rule in DEFAULT_RATES}
    return df.withColumns(
        {
            "status": F.when(hit["status"], F.lit(INVALID_STATUS)).otherwise(F.col("status")),
            "unit_price": F.when(hit["price"], F.lit(None).cast("double")).otherwise(F.col("unit_price")),
            "quantity": F.when(hit["quantity"], -F.col("quantity")).otherwise(F.col("quantity")),
        }
    ).select(*df.columns)


def inject_duplicates(df: DataFrame, k: int = 3) -> DataFrame:
    """Every row plus an exact copy of the ``k`` rows with the largest order_id
    (NULL last; ties by the other columns ascending, NULLs last).

    ``orderBy(...).limit(k)`` runs as a top-k per partition merged on the driver,
    so only ``k`` rows move, whatever the table size.
    """
    if k <= 0:
        return df
    order = [F.desc_nulls_last("order_id"), *[F.asc_nulls_last(c) for c in SURVIVOR_ORDER]]
    return df.unionByName(df.orderBy(*order).limit(k))
