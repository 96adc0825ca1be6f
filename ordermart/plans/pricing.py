"""The list price in force when an order was placed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import is_valid_date_text
from ordermart.plans.silver import DEDUP_ORDERS_SQL


def order_list_prices(orders: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Each order with its product's latest list price at or before the moment of the order.

    ``orders`` has order_id, product, unit_price and order_date as text.  A change to no price
    ends the one before it.  Orders without a valid date or product have no list price.

    Orders and changes of a product are sorted together and the last change is carried forward,
    so no order meets more than one price.  That happens day by day, each day starting with the
    price it opens with: the orders of a popular product are so spread over all its days.
    """
    moment = F.when(is_valid_date_text("order_date"), F.col("order_date").try_cast("timestamp_ntz"))
    placed = orders.select("order_id", "product", moment.alias("ordered_at"), "unit_price")
    day = F.to_date("at")
    price = F.struct("valid_from", "list_price").alias("price")
    # Copies of a change are one change.
    changes = price_changes.groupBy("product", "valid_from").agg(F.max("list_price").alias("list_price"))
    changes = changes.where("product IS NOT NULL AND valid_from IS NOT NULL").select("product", F.col("valid_from").alias("at"), price)

    # A day's last price opens all days up to the next change's, or up to the last order's.
    closing = changes.groupBy("product", day.alias("day")).agg(F.max("price").alias("price"))
    until = placed.agg(F.to_date(F.max("ordered_at")).alias("last_day"))  # one row
    next_day = F.lead("day").over(Window.partitionBy("product").orderBy("day"))
    spans = closing.withColumn("next", next_day).crossJoin(F.broadcast(until))
    spans = spans.withColumn("next", F.coalesce("next", "last_day")).where("next > day")
    openings = spans.select("product", F.explode(F.sequence(F.date_add("day", 1), "next")).alias("day"), "price")

    # Of rows at one moment, a change comes before an order and a day's opening before both.
    dated = F.col("ordered_at").isNotNull() & F.col("product").isNotNull()
    opened = openings.select("product", "day", F.lit(0).alias("kind"), F.col("day").cast("timestamp_ntz").alias("at"), "price")
    changed = changes.select("product", day.alias("day"), F.lit(1).alias("kind"), "at", "price")
    ordered = placed.where(dated).select(
        "product", F.to_date("ordered_at").alias("day"), F.lit(2).alias("kind"), F.col("ordered_at").alias("at"), "order_id", "unit_price"
    )
    rows = opened.unionByName(changed).unionByName(ordered, allowMissingColumns=True)
    in_force = F.last("price", ignorenulls=True).over(Window.partitionBy("product", "day").orderBy("at", "kind"))
    priced = rows.withColumn("price", in_force).where("kind = 2").select(
        "order_id", "product", F.col("at").alias("ordered_at"), "unit_price", "price.list_price", "price.valid_from"
    )
    nothing = F.lit(None)
    undated = placed.where(~dated).withColumns({"list_price": nothing.cast("double"), "valid_from": nothing.cast("timestamp_ntz")})
    return priced.unionByName(undated).withColumn("difference", F.col("unit_price") - F.col("list_price"))


# Reference SQL (DuckDB dialect) over views named bronze_orders and price_changes; used by the tests.
ORDER_LIST_PRICES_SQL = f"""
WITH placed AS (
  SELECT order_id, product, unit_price,
         CASE WHEN TRY_CAST(substr(order_date, 1, 10) AS DATE) IS NOT NULL THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END AS ordered_at
  FROM ({DEDUP_ORDERS_SQL}))
SELECT order_id, p.product, ordered_at, unit_price, list_price, valid_from, unit_price - list_price AS difference
FROM placed p ASOF LEFT JOIN (SELECT DISTINCT * FROM price_changes) c ON p.product = c.product AND p.ordered_at >= c.valid_from
"""
