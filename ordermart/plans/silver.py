"""Silver: the valid, deduplicated, typed orders every mart reads.

bronze -> valid_orders (filter) -> dedup_orders (one survivor per order_id)
       -> stg_sales (typed date, total_amount)

The filter runs before deduplication, so an order whose first copy is invalid
but whose later copy is valid still reaches silver.  The filter is pushed into
the Parquet scan; the only shuffle is the one on ``order_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import order_day_strict
from ordermart.functions.predicates import is_valid_order, rejection_reasons
from ordermart.operators.dedup import keep_first_per_key
from ordermart.schemas import BRONZE_COLUMNS, SURVIVOR_ORDER

STG_COLUMNS = [*BRONZE_COLUMNS, "total_amount"]


def valid_orders(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the silver filter, repeats kept, nine columns unchanged."""
    return bronze.select(*BRONZE_COLUMNS).where(is_valid_order())


def rejected_orders(bronze: DataFrame) -> DataFrame:
    """Bronze rows the silver filter drops, with every failing reason.

    Together with :func:`valid_orders` it holds every bronze row exactly once,
    because both derive from the same predicate (a NULL comparison counts as a failure).
    """
    reasons = rejection_reasons()
    return (
        bronze.select(*BRONZE_COLUMNS)
        .where(~F.coalesce(is_valid_order(), F.lit(False)))
        .withColumn("reasons", reasons)
    )


def dedup_orders(bronze: DataFrame) -> DataFrame:
    """One valid row per order_id; the survivor is the first by the other eight columns
    ascending with NULLs last, so conflicting copies resolve the same way every run."""
    return keep_first_per_key(valid_orders(bronze), ["order_id"], SURVIVOR_ORDER)


def stg_sales(bronze: DataFrame) -> DataFrame:
    """Silver: dedup_orders with order_date typed as a DATE and total_amount added.

    A kept row whose date text is not a calendar day fails the job; rows the
    filter or the deduplication removed cannot fail it.
    """
    return dedup_orders(bronze).select(
        *BRONZE_COLUMNS[:-1],
        order_day_strict(F.col("order_date")).alias("order_date"),
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("total_amount"),
    )


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
VALID_ORDERS_SQL = """
SELECT order_id, customer_name, product, category, quantity, unit_price, region, status, order_date
FROM bronze_orders
WHERE unit_price IS NOT NULL AND quantity > 0 AND status IN ('completed', 'pending', 'processing')
"""

DEDUP_ORDERS_SQL = f"""
SELECT order_id, customer_name, product, category, quantity, unit_price, region, status, order_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY customer_name ASC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST,
               quantity ASC NULLS LAST, unit_price ASC NULLS LAST, region ASC NULLS LAST,
               status ASC NULLS LAST, order_date ASC NULLS LAST) AS rn
  FROM ({VALID_ORDERS_SQL}) v
) ranked
WHERE rn = 1
"""

STG_SALES_SQL = f"""
SELECT order_id, customer_name, product, category, quantity, unit_price, region, status,
       CAST(substr(order_date, 1, 10) AS DATE) AS order_date,
       CAST(quantity * unit_price AS DOUBLE) AS total_amount
FROM ({DEDUP_ORDERS_SQL}) d
"""

REJECTED_ORDERS_SQL = """
SELECT order_id, customer_name, product, category, quantity, unit_price, region, status, order_date,
       list_filter([
         CASE WHEN unit_price IS NULL THEN 'missing_price' END,
         CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
         CASE WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'processing')
              THEN 'bad_status' END], lambda x: x IS NOT NULL) AS reasons
FROM bronze_orders
WHERE NOT coalesce(unit_price IS NOT NULL AND quantity > 0
                   AND status IN ('completed', 'pending', 'processing'), false)
"""


def with_stg_sales(sql: str) -> str:
    """Prefix a query over ``stg_sales`` with silver's reference SQL as a CTE."""
    return f"WITH stg_sales AS ({STG_SALES_SQL})\n{sql}"
