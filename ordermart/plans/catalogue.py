"""Silver orders against the product catalogue.

The catalogue is a fixed-size lookup (a few hundred products), so it is
broadcast; the size is checked before each broadcast, and a catalogue that grew
past the limit would be joined by shuffle instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_sum
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.silver import with_stg_sales


def enrich_products(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every silver row with the catalogue category and list price of its product.

    Catalogue rows are reduced to distinct (product, category, list_price) first; a
    product listed twice yields two rows and an unmatched one keeps NULL catalogue columns.
    """
    cat = catalogue.select(
        "product", F.col("category").alias("catalogue_category"), "list_price"
    ).distinct()
    joined = silver.join(broadcast_if_small(cat), "product", "left")
    return joined.select(
        "order_id",
        "product",
        "category",
        "catalogue_category",
        "list_price",
        (F.col("unit_price") == F.col("list_price")).alias("price_matches"),
    )


def list_prices(catalogue: DataFrame) -> DataFrame:
    """Products whose priced catalogue rows all agree on one list price."""
    return (
        catalogue.where(F.col("list_price").isNotNull())
        .groupBy("product")
        .agg(F.min("list_price").alias("list_price"), F.countDistinct("list_price").alias("n"))
        .where(F.col("n") == 1)
        .select("product", "list_price")
    )


def price_deviation_report(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogued product with one list price: how silver prices deviate from it."""
    joined = silver.join(broadcast_if_small(list_prices(catalogue)), "product")
    return joined.groupBy("product", "list_price").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("unit_price") != F.col("list_price")).alias("off_price_orders"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        money_sum((F.col("unit_price") - F.col("list_price")) * F.col("quantity")).alias("revenue_gap"),
    )


def catalogue_gaps(catalogue: DataFrame, silver: DataFrame) -> DataFrame:
    """Catalogue problems (repeated rows, two categories, missing prices) and silver
    products missing from the catalogue, each with the product's silver row count."""
    repeated = (
        catalogue.groupBy("product", "category", "list_price")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("product", F.lit("repeated_row").alias("issue"))
    )
    two_cats = (
        catalogue.groupBy("product")
        .agg(F.countDistinct("category").alias("n"))
        .where(F.col("n") >= 2)
        .select("product", F.lit("two_categories").alias("issue"))
    )
    unpriced = catalogue.where(F.col("list_price").isNull()).select(
        "product", F.lit("missing_price").alias("issue")
    )
    sold = (
        silver.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    listed = broadcast_if_small(catalogue.select("product").distinct())
    missing = sold.join(listed, "product", "left_anti").select(
        "product", F.lit("not_in_catalogue").alias("issue")
    )
    issues = repeated.unionByName(two_cats).unionByName(unpriced).unionByName(missing).distinct()
    return issues.join(sold, "product", "left").select(
        "product", "issue", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


# Reference SQL (DuckDB dialect) over the queries' input views; used by the tests.
ENRICH_PRODUCTS_SQL = with_stg_sales("""
SELECT s.order_id, s.product, s.category, c.catalogue_category, c.list_price,
       s.unit_price = c.list_price AS price_matches
FROM stg_sales s
LEFT JOIN (SELECT DISTINCT product, category AS catalogue_category, list_price FROM product_catalogue) c
  ON s.product = c.product
""")

PRICE_DEVIATION_REPORT_SQL = with_stg_sales("""
, lp AS (SELECT product, min(list_price) AS list_price FROM product_catalogue
         WHERE list_price IS NOT NULL GROUP BY product HAVING COUNT(DISTINCT list_price) = 1)
SELECT s.product, lp.list_price, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE s.unit_price <> lp.list_price) AS off_price_orders,
       min(s.unit_price) AS min_unit_price, max(s.unit_price) AS max_unit_price,
       CAST(SUM(CAST((s.unit_price - lp.list_price) * s.quantity AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_gap
FROM stg_sales s JOIN lp ON s.product = lp.product
GROUP BY s.product, lp.list_price
""")

CATALOGUE_GAPS_SQL = with_stg_sales("""
, sold AS (SELECT product, COUNT(*) AS orders FROM stg_sales WHERE product IS NOT NULL GROUP BY 1),
issues AS (
  SELECT product, 'repeated_row' AS issue FROM product_catalogue
    GROUP BY product, category, list_price HAVING COUNT(*) > 1
  UNION SELECT product, 'two_categories' FROM product_catalogue
    GROUP BY product HAVING COUNT(DISTINCT category) >= 2
  UNION SELECT product, 'missing_price' FROM product_catalogue WHERE list_price IS NULL
  UNION SELECT product, 'not_in_catalogue' FROM sold
    WHERE product NOT IN (SELECT product FROM product_catalogue WHERE product IS NOT NULL))
SELECT i.product, i.issue, CAST(coalesce(sold.orders, 0) AS BIGINT) AS orders
FROM issues i LEFT JOIN sold ON i.product = sold.product
""")
