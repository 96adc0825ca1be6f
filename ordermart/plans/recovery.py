"""Orders that silver loses to a defect which can be mended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.predicates import is_valid_order
from ordermart.operators.dedup import keep_first_per_key
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.catalogue import list_prices
from ordermart.plans.silver import DEDUP_ORDERS_SQL, SURVIVOR_ORDER, valid_orders
from ordermart.schemas import BRONZE_COLUMNS


def recovered_orders(bronze: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rejected orders that are valid after repair, with what was repaired and their amount.

    A missing price becomes the product's list price, a negated quantity gets its sign back,
    and a status loses outer white space and capitals.  Orders of which silver has a valid row,
    and rows without order_id, are left alone.  Of several rows the one that comes first as
    written is kept, as in silver.
    """
    columns = list(BRONZE_COLUMNS)
    rejected = bronze.select(*columns).where(~F.coalesce(is_valid_order(), F.lit(False)) & F.col("order_id").isNotNull())
    lost = rejected.join(valid_orders(bronze).select("order_id"), "order_id", "left_anti")
    priced = lost.join(broadcast_if_small(list_prices(catalogue)), "product", "left")
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    quantity = F.when((F.col("quantity") < 0) & (F.col("quantity") > -(2**31)), -F.col("quantity")).otherwise(F.col("quantity"))
    mended = {"unit_price": F.coalesce("unit_price", "list_price"), "quantity": quantity, "status": status}
    changed = [
        F.when(~F.col(column).eqNullSafe(F.col(f"written.{column}")), F.lit(name))
        for name, column in (("price", "unit_price"), ("quantity", "quantity"), ("status", "status"))
    ]
    rows = priced.select(F.struct(*columns).alias("written"), *[mended.get(c, F.col(c)).alias(c) for c in columns])
    first = keep_first_per_key(rows.where(is_valid_order()), ["order_id"], [f"written.{c}" for c in SURVIVOR_ORDER])
    return first.select(
        *columns,
        F.array_compact(F.array(*changed)).alias("repairs"),
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("total_amount"),
    )


# Reference SQL (DuckDB dialect) over views named bronze_orders and product_catalogue; used by the tests.
RECOVERED_ORDERS_SQL = rf"""
WITH prices AS (SELECT product, min(list_price) AS list_price FROM product_catalogue WHERE list_price IS NOT NULL
                GROUP BY 1 HAVING COUNT(DISTINCT list_price) = 1),
mended AS (
  SELECT b.*, coalesce(unit_price, list_price) AS p, CASE WHEN quantity < 0 AND quantity > -2147483648 THEN -quantity ELSE quantity END AS q,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s
  FROM bronze_orders b LEFT JOIN prices USING (product)
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ({DEDUP_ORDERS_SQL}) WHERE order_id IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_name NULLS LAST, product NULLS LAST, category NULLS LAST,
    quantity NULLS LAST, unit_price NULLS LAST, region NULLS LAST, status NULLS LAST, order_date NULLS LAST) AS rn
  FROM mended WHERE p IS NOT NULL AND q > 0 AND s IN ('completed', 'pending', 'processing'))
SELECT order_id, customer_name, product, category, q AS quantity, p AS unit_price, region, s AS status, order_date,
       list_filter([CASE WHEN p IS DISTINCT FROM unit_price THEN 'price' END, CASE WHEN q <> quantity THEN 'quantity' END,
                    CASE WHEN s <> status THEN 'status' END], lambda x: x IS NOT NULL) AS repairs,
       CAST(q * p AS DOUBLE) AS total_amount
FROM ranked WHERE rn = 1
"""
