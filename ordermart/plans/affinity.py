"""Products bought by the same customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.silver import with_stg_sales

# Products of one customer that are paired in one row; larger sets are paired block by block.
BLOCK_PRODUCTS = 500


def product_affinity(silver: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that some customer bought both of, with its lift.

    ``lift`` compares the customers who bought both with the number to expect if the two
    products were bought independently; above 1 they go together.  Customers and products are
    exact texts and each customer counts once.

    A customer's products are cut into blocks of about ``block``, and each pair of blocks is a
    row of its own: an account that buys everything becomes many rows on many tasks, and no
    table is joined with itself on the customer.
    """
    bought = silver.where("customer_name IS NOT NULL AND product IS NOT NULL").select("customer_name", "product").distinct()
    bought = materialize(bought, "bought")
    customers = bought.agg(F.count_distinct("customer_name").alias("n"))
    products = bought.groupBy("product").agg(F.count("*").alias("customers"))
    # Numbers instead of names keep the counting of pairs small.
    products = materialize(products.withColumn("number", F.monotonically_increasing_id()), "products")
    numbered = bought.join(broadcast_if_small(products.select("product", "number")), "product")

    own = F.count("*").over(Window.partitionBy("customer_name"))
    blocks = F.ceil(own / block)
    cut = numbered.select("customer_name", "number", blocks.alias("blocks"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("number"), "blocks"))
    met = cut.select("customer_name", "number", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    sets = met.groupBy("customer_name", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("number", "block")).alias("items")
    )
    # Two products meet once: in their block's own row, or in the row of their two blocks.
    firsts = sets.select("low", "high", "items", F.explode("items").alias("first"))
    partners = F.filter(
        "items", lambda b: (b["number"] > F.col("first.number")) & ((F.col("low") == F.col("high")) | (b["block"] != F.col("first.block")))
    )
    pairs = firsts.select("first", F.explode(partners).alias("second")).select(F.col("first.number").alias("a"), F.col("second.number").alias("b"))
    both = pairs.groupBy("a", "b").agg(F.count("*").alias("customers_both"))

    def named(side: str) -> DataFrame:
        return broadcast_if_small(products.select(F.col("number").alias(side), F.struct("product", "customers").alias(f"of_{side}")))

    named_pairs = both.join(named("a"), "a").join(named("b"), "b")
    first, second = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    # One row: the number of customers.
    return named_pairs.crossJoin(F.broadcast(customers)).select(
        first["product"].alias("product_a"),
        second["product"].alias("product_b"),
        first["customers"].alias("customers_a"),
        second["customers"].alias("customers_b"),
        "customers_both",
        (F.col("customers_both") * F.col("n") / (first["customers"].cast("double") * second["customers"])).alias("lift"),
    )


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
PRODUCT_AFFINITY_SQL = with_stg_sales("""
, bought AS (SELECT DISTINCT customer_name, product FROM stg_sales WHERE customer_name IS NOT NULL AND product IS NOT NULL),
sizes AS (SELECT product, COUNT(*) AS customers FROM bought GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, any_value(x.customers) AS customers_a, any_value(y.customers) AS customers_b,
       COUNT(*) AS customers_both,
       COUNT(*) * (SELECT COUNT(DISTINCT customer_name) FROM bought) / (any_value(x.customers)::DOUBLE * any_value(y.customers)) AS lift
FROM bought a JOIN bought b ON a.customer_name = b.customer_name AND a.product < b.product
JOIN sizes x ON x.product = a.product JOIN sizes y ON y.product = b.product
GROUP BY 1, 2
""")
