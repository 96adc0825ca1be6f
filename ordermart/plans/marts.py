"""The four gold marts, each one aggregation over silver.

Every mart is a partial (map-side) aggregation followed by one shuffle on its
group keys; the group key spaces (regions x months, products, customers,
months) are far smaller than silver, so nothing order-level crosses the
network.  Row order is part of each mart's result and is applied last.

With ``keys``, columns such as a snapshot's name, each mart is built once for every value of
these columns, as if silver held nothing else.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import month_of
from ordermart.functions.numbers import money_avg, money_sum, round_half_away
from ordermart.operators.growth import with_previous
from ordermart.plans.silver import with_stg_sales


def mart_order(name: str) -> list:
    """The row order that is part of each mart's result."""
    orders = {
        "revenue_by_region": [F.asc_nulls_last("region"), F.asc_nulls_last("date")],
        "top_products": [
            F.desc_nulls_first("total_revenue"),
            F.asc_nulls_last("product"),
            F.asc_nulls_last("category"),
        ],
        "customer_summary": [F.desc_nulls_first("total_revenue"), F.asc_nulls_last("customer_name")],
        "monthly_trends": [F.asc_nulls_last("month")],
    }
    return orders[name]


def in_mart_order(name: str, df: DataFrame) -> DataFrame:
    return df.orderBy(*mart_order(name))


def _ordered(name: str, df: DataFrame, ordered: bool) -> DataFrame:
    return in_mart_order(name, df) if ordered else df


def revenue_by_region(silver: DataFrame, ordered: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Orders and revenue per region and calendar month, sorted by region then month.

    A NULL order_id adds revenue but not an order; NULL region and NULL month are groups.
    """
    df = silver.groupBy(*keys, "region", month_of("order_date").alias("date")).agg(
        F.count("order_id").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )
    return _ordered("revenue_by_region", df, ordered)


def top_products(silver: DataFrame, ordered: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Orders, units, revenue and mean order value (2 places) for every product and
    category, highest revenue first, ties by product then category."""
    df = (
        silver.groupBy(*keys, "product", "category")
        .agg(
            F.count("order_id").alias("total_orders_by_product"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum("total_amount").alias("total_revenue"),
            money_avg("total_amount").alias("avg_order_value"),
        )
        .withColumn("avg_order_value", round_half_away(F.col("avg_order_value"), 2))
    )
    return _ordered("top_products", df, ordered)


def customer_summary(silver: DataFrame, ordered: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Per exact customer name: orders, revenue, unrounded mean order value and the
    first and latest order date, highest revenue first, ties by name."""
    df = silver.groupBy(*keys, "customer_name").agg(
        F.count("order_id").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        money_avg("total_amount").alias("avg_customer_orders_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
    )
    return _ordered("customer_summary", df, ordered)


def monthly_totals(silver: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders and revenue per month (NULL month a group of its own)."""
    return silver.groupBy(*keys, month_of("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )


def monthly_trends(silver: DataFrame, ordered: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly orders and revenue with the previous month's revenue and growth in percent.

    The previous month is the previous one with data (gaps are not filled) and the
    NULL month sorts last.  The unpartitioned window sees one row per month only.
    """
    df = with_previous(
        monthly_totals(silver, keys),
        value="total_revenue",
        period="month",
        prev_name="prev_month_revenue",
        growth_name="revenue_growth_pct",
        partition=keys,
    )
    return _ordered("monthly_trends", df, ordered)


def revenue_subtotals(silver: DataFrame) -> DataFrame:
    """Orders and revenue by region, category and month, with every subtotal and the total.

    ``level`` names the columns that a row keeps, such as ``region+month`` or ``total``; the
    others are NULL.  A row with an unknown region is told from a subtotal by its level alone.
    Silver is reduced to single cells first, so only those are counted eight times.
    """
    columns = ("region", "category", "month")
    cells = silver.groupBy("region", "category", month_of("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"), money_sum("total_amount").alias("total_revenue")
    )
    kept = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    totals = cells.cube(*columns).agg(
        F.when(F.grouping_id() == 7, "total").otherwise(kept).alias("level"),
        F.sum("total_orders").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    return totals.where("total_orders IS NOT NULL").select("level", *columns, "total_orders", "total_revenue")


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
REVENUE_BY_REGION_SQL = with_stg_sales("""
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS date,
       COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM stg_sales
GROUP BY 1, 2
ORDER BY region ASC NULLS LAST, date ASC NULLS LAST
""")

TOP_PRODUCTS_SQL = with_stg_sales("""
SELECT product, category, COUNT(order_id) AS total_orders_by_product,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(printf('%.15g', CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(total_amount)) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS avg_order_value
FROM stg_sales
GROUP BY product, category
ORDER BY total_revenue DESC NULLS FIRST, product ASC NULLS LAST, category ASC NULLS LAST
""")

CUSTOMER_SUMMARY_SQL = with_stg_sales("""
SELECT customer_name, COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(total_amount) AS avg_customer_orders_value,
       MIN(order_date) AS first_order, MAX(order_date) AS most_recent_order
FROM stg_sales
GROUP BY customer_name
ORDER BY total_revenue DESC NULLS FIRST, customer_name ASC NULLS LAST
""")

MONTHLY_TRENDS_SQL = with_stg_sales("""
, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
  FROM stg_sales GROUP BY 1
), lagged AS (
  SELECT *, LAG(total_revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue
  FROM monthly
)
SELECT month, total_orders, total_revenue, prev_month_revenue,
       CAST(round(CAST(printf('%.15g',
            (total_revenue - prev_month_revenue) / NULLIF(prev_month_revenue, 0) * 100)
            AS DECIMAL(38, 18)), 1) AS DOUBLE) AS revenue_growth_pct
FROM lagged
ORDER BY month ASC NULLS LAST
""")

REVENUE_SUBTOTALS_SQL = with_stg_sales("""
, dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_sales)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS level,
       region, category, month, COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM dated GROUP BY CUBE (region, category, month) HAVING COUNT(*) > 0
""")
