"""Products that customers haven't bought yet and are likely to buy next."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.affinity import product_affinity

# Products that a product speaks for at most, and how many buyers count as none to go by.
PARTNERS, DOUBT = 30, 20
# Shares of customers are whole numbers of this fraction, so that sums don't depend on their order.
UNIT = 1e9


def _partners(known: DataFrame, customers: int) -> DataFrame:
    """(product, partner, extra): by how much buyers of ``product`` buy ``partner`` more often than everybody.

    Only what exceeds chance by two standard deviations counts.
    """
    pairs = product_affinity(known)
    both = pairs.select(F.col("product_a").alias("product"), F.col("product_b").alias("partner"), F.col("customers_a").alias("buyers"),
                        F.col("customers_b").alias("others"), "customers_both")
    both = both.unionByName(pairs.select(F.col("product_b").alias("product"), F.col("product_a").alias("partner"),
                                         F.col("customers_b").alias("buyers"), F.col("customers_a").alias("others"), "customers_both"))
    chance = F.col("buyers") * F.col("others") / F.lit(float(customers))
    extra = (F.col("customers_both") - chance - 2 * F.sqrt(chance + 1)) / (F.col("buyers") + DOUBT)
    both = both.select("product", "partner", F.floor(extra * UNIT).alias("extra")).where("extra > 0")
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("extra"), "partner"))
    return both.withColumn("place", place).where(F.col("place") <= PARTNERS).drop("place")


def product_recommendations(silver: DataFrame, as_of: dt.date, n: int = 10) -> DataFrame:
    """The ``n`` likeliest new products of every customer known on ``as_of``, best first, and
    whether the customer bought them later.

    A product's score is the share of all customers who bought it, plus how much more often it is
    bought along with the customer's own products (their mean).  Later rows only tell
    ``bought_later``.  Equal scores go by product name.

    A product without such a bonus can only be among the best ``n`` if it is among the ``n``
    most bought of the customer's new products, so only these and the partners of the customer's
    own products are scored.
    """
    rows = silver.where("customer_name IS NOT NULL AND product IS NOT NULL AND order_date IS NOT NULL")
    known = materialize(rows.where(F.col("order_date") <= F.lit(as_of)).select("customer_name", "product").distinct(), "bought")
    sets = materialize(known.groupBy("customer_name").agg(F.collect_set("product").alias("own")), "sets")
    customers, largest = sets.agg(F.count("*"), F.coalesce(F.max(F.size("own")), F.lit(0))).first()
    if not customers:
        return known.select("customer_name", F.lit(1).alias("rank"), "product", F.lit(False).alias("bought_later"))
    share = F.floor(F.col("buyers") * (UNIT / customers)).alias("share")
    shares = materialize(known.groupBy("product").agg(F.count("*").alias("buyers")).select("product", share), "shares")

    # Nobody needs more of the most bought products than the largest set and n more: one row.
    most = shares.orderBy(F.desc("share"), "product").limit(largest + n)
    most = most.agg(F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("order"), "product"))).alias("most"))
    most = most.select(F.col("most.product").alias("most"))
    new = F.slice(F.array_except(F.slice("most", F.lit(1), F.size("own") + n), "own"), 1, n)
    usual = sets.crossJoin(F.broadcast(most)).select("customer_name", F.explode(new).alias("product"), F.lit(0).cast("long").alias("extra"))

    partners = broadcast_if_small(materialize(_partners(known, customers), "partners"))
    led = known.join(partners, "product").select("customer_name", F.col("partner").alias("product"), "extra")
    scored = led.unionByName(usual).groupBy("customer_name", "product").agg(F.sum("extra").alias("extra"))
    scored = scored.join(known, ["customer_name", "product"], "left_anti").join(broadcast_if_small(shares), "product")
    scored = scored.join(sets.select("customer_name", F.size("own").alias("owned")), "customer_name")
    score = F.col("share") * F.col("owned") + F.col("extra")
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("customer_name").orderBy(score.desc(), "product")))
    later = rows.where(F.col("order_date") > F.lit(as_of)).select("customer_name", "product", F.lit(True).alias("later")).distinct()
    found = best.where(F.col("rank") <= n).join(later, ["customer_name", "product"], "left")
    return found.select("customer_name", "rank", "product", F.col("later").isNotNull().alias("bought_later"))
