"""Why revenue changed from one month to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_of
from ordermart.functions.numbers import money_sum, round_half_away
from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.silver import with_stg_sales


def revenue_change_drivers(silver: DataFrame) -> DataFrame:
    """Each month's change in revenue, split by what caused it.

    ``gained`` and ``lost`` come from products sold in only one of the two months.  For products
    sold in both, ``volume_effect`` values the change in units at the previous price and
    ``price_effect`` the change in the average price at the units of this month.  The four add up
    to ``revenue_change``.  A month is compared with the one before it that has orders; orders
    without date are left out, and those without product count as one product.
    """
    dated = silver.where("order_date IS NOT NULL").groupBy("product", month_of("order_date").alias("month"))
    sold = materialize(dated.agg(F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue")), "sold")
    # The window sees one row for each month.
    in_order = Window.orderBy("month")
    months = sold.select("month").distinct().select("month", F.lag("month").over(in_order).alias("before"), F.lead("month").over(in_order).alias("after"))
    months = materialize(months, "months")

    # Every month's sales stand on both sides of a comparison: a union does what a self-join would.
    sales, nothing = F.struct("units", "revenue"), F.lit(None).cast("struct<units:bigint,revenue:double>")
    ranked = sold.join(broadcast_if_small(months), "month")
    now = ranked.where("before IS NOT NULL").select("product", "month", sales.alias("now"), nothing.alias("was"))
    was = ranked.where("after IS NOT NULL").select("product", F.col("after").alias("month"), nothing.alias("now"), sales.alias("was"))
    both = now.unionByName(was).groupBy("product", "month").agg(F.max("now").alias("now"), F.max("was").alias("was"))

    new, old = F.col("now.revenue"), F.col("was.revenue")
    kept = F.col("now").isNotNull() & F.col("was").isNotNull()
    old_price = old / F.col("was.units")
    effects = {
        "revenue_change": F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0)),
        "gained": F.when(F.col("was").isNull(), new),
        "lost": F.when(F.col("now").isNull(), -old),
        "volume_effect": F.when(kept, (F.col("now.units") - F.col("was.units")) * old_price),
        "price_effect": F.when(kept, new - old_price * F.col("now.units")),
    }
    sums = [round_half_away(F.coalesce(money_sum(effect), F.lit(0.0)), 2).alias(name) for name, effect in effects.items()]
    compared = both.groupBy("month").agg(*sums)
    previous = broadcast_if_small(months.select("month", F.col("before").alias("previous_month")))
    return compared.join(previous, "month").select("month", "previous_month", *effects)


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.  Sums become
# decimals before they are rounded, so that the order of adding doesn't decide about a half.
REVENUE_CHANGE_DRIVERS_SQL = with_stg_sales("""
, sold AS (
  SELECT product, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(quantity) AS units, SUM(total_amount) AS revenue
  FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM sold)),
now AS (SELECT months.*, product, units, revenue FROM sold JOIN months USING (month) WHERE previous_month IS NOT NULL),
was AS (SELECT months.*, product, units, revenue FROM months JOIN sold ON sold.month = previous_month)
SELECT coalesce(n.month, w.month) AS month, coalesce(n.previous_month, w.previous_month) AS previous_month,
       CAST(round(CAST(SUM(coalesce(n.revenue, 0) - coalesce(w.revenue, 0)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS revenue_change,
       CAST(round(CAST(coalesce(SUM(n.revenue) FILTER (w.month IS NULL), 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS gained,
       CAST(round(CAST(coalesce(-SUM(w.revenue) FILTER (n.month IS NULL), 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS lost,
       CAST(round(CAST(coalesce(SUM((n.units - w.units) * w.revenue / w.units), 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS volume_effect,
       CAST(round(CAST(coalesce(SUM((n.revenue / n.units - w.revenue / w.units) * n.units), 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS price_effect
FROM now n FULL JOIN was w ON n.month = w.month AND n.product IS NOT DISTINCT FROM w.product
GROUP BY 1, 2
""")
