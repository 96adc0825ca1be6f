"""Analytical views over silver: rankings, cohorts, growth, distributions and forecasts.

All of them aggregate first and run windows only over aggregated rows, so a hot
customer or product never becomes one oversized window partition.
"""

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_of
from ordermart.functions.numbers import money_sum
from ordermart.operators.growth import with_previous
from ordermart.operators.materialize import materialize
from ordermart.operators.quantiles import exact_percentiles
from ordermart.operators.ranking import bucket_of, with_global_position
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.silver import with_stg_sales

DEFAULT_AS_OF = dt.date(2026, 3, 31)


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("order_date").isNotNull()).withColumn("month", month_of("order_date"))


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k (ties by name).

    The limit is the feature: Spark keeps a top-k per partition and merges them,
    so no global sort of all customers is needed.
    """
    totals = (
        silver.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count("order_id").alias("total_orders"), money_sum("total_amount").alias("total_revenue"))
    )
    top = totals.orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_name")))
    return top.select(
        rank.cast("int").alias("rank_no"), "customer_name", "total_orders", "total_revenue"
    ).orderBy("rank_no")


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Customers grouped by first-order month and counted in each later month they order."""
    per_month = (
        _dated(silver)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name", "month")
        .agg(money_sum("total_amount").alias("revenue"))
    )
    cohorted = per_month.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_name"))
    ).withColumn("months_after", F.months_between("month", "cohort").cast("int"))
    grid = cohorted.groupBy("cohort", "months_after").agg(
        F.count(F.lit(1)).alias("customers"), money_sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort")
    )
    return grid.select(
        "cohort", "months_after", "customers", size.alias("cohort_size"), "revenue"
    ).orderBy("cohort", "months_after")


def running_revenue(silver: DataFrame) -> DataFrame:
    """Cumulative revenue by month per region and for all regions (region ``ALL``)."""
    by_region = _dated(silver).groupBy("region", "month").agg(money_sum("total_amount").alias("revenue"))
    overall = by_region.groupBy("month").agg(money_sum("revenue").alias("revenue"))
    rows = by_region.unionByName(overall.withColumn("region", F.lit("ALL")))
    w = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "region", "month", "revenue", F.sum("revenue").over(w).alias("cumulative_revenue")
    ).orderBy(F.asc_nulls_last("region"), "month")


def order_value_percentiles(silver: DataFrame) -> DataFrame:
    """Exact quartiles and 95th percentile of total_amount per category (linear interpolation).

    Counts per (category, amount) are combined map-side and ranked with a
    sort-based window (see :func:`exact_percentiles`), so a category holding most
    rows never has to fit in one task's memory.
    """
    pct = exact_percentiles(silver, ["category"], "total_amount", [0.25, 0.5, 0.75, 0.95])
    extra = silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.max("total_amount").alias("max_amount")
    )
    return extra.join(pct, extra["category"].eqNullSafe(pct["category"]), "left").select(
        extra["category"],
        "orders",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        F.col("p3").alias("p95"),
        "max_amount",
    )


def status_mix_by_month(silver: DataFrame) -> DataFrame:
    """Orders and revenue per month and status, with the status's share of the month's revenue."""
    grid = _dated(silver).groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return grid.withColumn(
        "revenue_share", F.try_divide(F.col("revenue"), F.nullif(month_total, F.lit(0.0)))
    ).orderBy("month", "status")


def product_region_revenue(silver: DataFrame) -> DataFrame:
    """Revenue of every product in every region, ranking each product's regions."""
    grid = silver.groupBy("product", "region").agg(
        F.count("order_id").alias("orders"), money_sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("product").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("region"))
    return grid.withColumn("region_rank", F.row_number().over(w).cast("int"))


def customer_recency_frequency(silver: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1..5 quintile scores.

    Scores are equal-size buckets over a global order, computed by range
    partitioning rather than a single-task window, so they scale with customers.
    """
    base = (
        silver.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        )
        .where(F.col("last_order").isNotNull())
        .select(
            "customer_name",
            F.datediff(F.lit(as_of), "last_order").cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    # One row per customer, read by three rankings: stored so silver is built once.
    base = materialize(base, "customers")
    scores = {
        "r_score": [F.desc("recency_days"), F.asc("customer_name")],
        "f_score": [F.asc("frequency"), F.asc("customer_name")],
        "m_score": [F.asc("monetary"), F.asc("customer_name")],
    }
    out = base
    for score, order in scores.items():
        ranked = with_global_position(base, order, "__pos", "__total").select(
            "customer_name", bucket_of(F.col("__pos"), F.col("__total"), 5).alias(score)
        )
        out = out.join(ranked, "customer_name")
    return out.select(
        "customer_name", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def price_outliers(silver: DataFrame) -> DataFrame:
    """Orders whose unit price is more than 3 MADs from the product's median price
    (or differs from it at all when the MAD is 0)."""
    priced = silver.where(F.col("product").isNotNull())
    med = exact_percentiles(priced, ["product"], "unit_price", [0.5]).select(
        "product", F.col("p0").alias("median_price")
    )
    dev = priced.join(broadcast_if_small(materialize(med, "medians")), "product").withColumn("deviation", F.col("unit_price") - F.col("median_price"))
    mad = exact_percentiles(dev, ["product"], F.abs("deviation"), [0.5]).select("product", F.col("p0").alias("mad"))
    flagged = dev.join(broadcast_if_small(materialize(mad, "spreads")), "product").where(
        (F.abs("deviation") > 3 * F.col("mad"))
        | ((F.col("mad") == 0) & (F.col("unit_price") != F.col("median_price")))
    )
    return flagged.select("order_id", "product", "unit_price", "median_price", "deviation")


def repeat_purchase_gaps(silver: DataFrame) -> DataFrame:
    """Days between a customer's consecutive distinct order days, summarised per customer.

    Distinct (customer, day) pairs are formed first, so even the busiest account
    contributes at most one row per calendar day to its window.
    """
    days = (
        silver.where(F.col("customer_name").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_name", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_name").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_name")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.min("gap").cast("int").alias("min_gap_days"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("order_days") >= 2)
    )


def product_monthly_growth(silver: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per product."""
    monthly = _dated(silver).groupBy("product", "month").agg(money_sum("total_amount").alias("revenue"))
    return with_previous(monthly, "revenue", "month", "prev_revenue", "growth_pct", partition=["product"])


def region_monthly_growth(silver: DataFrame) -> DataFrame:
    """Month-over-month revenue growth within each region (NULL month last)."""
    monthly = silver.groupBy("region", month_of("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"), money_sum("total_amount").alias("total_revenue")
    )
    return with_previous(
        monthly, "total_revenue", "month", "prev_revenue", "growth_pct", partition=["region"]
    )


def category_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Orders, units and revenue per category and month."""
    return silver.groupBy("category", month_of("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("total_amount").alias("total_revenue"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Orders and revenue per day with a trailing seven-day revenue total.

    The range window spans calendar days (d-6..d), so missing days add nothing.
    It runs over one row per day.
    """
    daily = (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count("order_id").alias("total_orders"), money_sum("total_amount").alias("total_revenue"))
    )
    w = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum("total_revenue").over(w)).orderBy("order_date")


def revenue_share_by_region(silver: DataFrame) -> DataFrame:
    """Each region's share of all silver revenue and orders."""
    per_region = silver.groupBy("region").agg(
        F.count("order_id").alias("total_orders"), money_sum("total_amount").alias("total_revenue")
    )
    everything = Window.partitionBy()
    return per_region.select(
        "region",
        "total_orders",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.nullif(F.sum("total_revenue").over(everything), F.lit(0.0))).alias(
            "revenue_share"
        ),
        F.try_divide(
            F.col("total_orders").cast("double"),
            F.nullif(F.sum("total_orders").over(everything), F.lit(0)).cast("double"),
        ).alias("order_share"),
    )


def customer_monthly_activity(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue and distinct products per customer and month."""
    return silver.groupBy("customer_name", month_of("order_date").alias("month")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("total_amount").alias("total_revenue"),
        F.countDistinct("product").alias("products"),
    )


def late_orders(silver: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver orders dated before the 90-day window or after the load date, per month."""
    day = F.col("order_date")
    side = F.when(day < F.date_sub(F.lit(as_of), 90), F.lit("early")).when(
        day > F.lit(as_of), F.lit("future")
    )
    return (
        silver.where(day.isNotNull())
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .groupBy(month_of("order_date").alias("month"), "side")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"))
    )


def approx_distinct_customers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (exact order counts).

    The sketch has a fixed size per group and merges map-side, so the cost does
    not grow with the number of customers.
    """
    return _dated(silver).groupBy("month").agg(
        F.approx_count_distinct("customer_name", rsd).alias("customers_estimate"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of total_amount per category.

    A quantile summary with relative rank error 1/``accuracy`` (here 0.0001,
    within the 0.01 bound); it returns actual values of the group.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return silver.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "category", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def heavy_hitter_customers(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of silver orders.

    Two passes, neither of which shuffles order rows: a frequent-items sketch
    (bounded memory per task) proposes at most about 1/``support`` candidate names,
    then one global aggregate counts all rows and each candidate's rows exactly.
    The candidate list is bounded by the support, whatever the number of customers.
    """
    support = share * 0.9
    named = silver.where(F.col("customer_name").isNotNull())
    candidates = [c for c in named.stat.freqItems(["customer_name"], support).first()[0] if c is not None]
    counts = silver.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("customer_name") == F.lit(c)).alias(f"c{i}") for i, c in enumerate(candidates)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("customer_name"), F.col(f"c{i}").alias("orders_estimate"))
            for i, c in enumerate(candidates)
        ]
    ) if candidates else F.array().cast("array<struct<customer_name:string,orders_estimate:bigint>>")
    return (
        counts.select("total", F.explode(entries).alias("e"))
        .where(F.col("e.orders_estimate") >= F.col("total") * share)
        .select("e.customer_name", F.col("e.orders_estimate").cast("bigint").alias("orders_estimate"))
    )


def stratified_order_sample(
    silver: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """A reproducible per-region Bernoulli sample of silver rows.

    Each row's draw is a hash of the seed and the row itself, so the sample does
    not depend on partitioning, task retries or row order.  ``fractions`` may
    override the rate of individual regions.
    """
    rate = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for kv in fractions.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        rate = F.coalesce(lookup[F.col("region")], rate)
    u = F.xxhash64(F.lit(seed), *silver.columns).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return silver.where(u < rate)


def monthly_revenue_forecast(trends: DataFrame, horizon: int = 3) -> DataFrame:
    """Straight-line (least squares) forecast of total revenue for the next months.

    Fits revenue = a + b*t over monthly_trends' dated months except the last (it may
    be partial), t counting months from the first; fails with fewer than two months.
    """
    # One row per month: a window over all of them is a handful of rows in one task.
    everything = Window.partitionBy()
    dated = trends.where(F.col("month").isNotNull()).select(
        "month",
        "total_revenue",
        F.min("month").over(everything).alias("first"),
        F.max("month").over(everything).alias("last"),
    )
    hist = dated.where(F.col("month") < F.col("last"))
    hist = hist.withColumn("t", F.months_between("month", "first").cast("double"))
    # An aggregate without keys has a row even when no month remains, so the check below sees it.
    fit = hist.agg(
        F.min("first").alias("first"),
        F.min("last").alias("last"),
        F.count(F.lit(1)).alias("n"),
        (F.covar_pop("t", "total_revenue") / F.var_pop("t")).alias("b"),
        F.avg("t").alias("mt"),
        F.avg("total_revenue").alias("mr"),
    )
    checked = fit.withColumn(
        "b",
        F.when(F.col("n") >= 2, F.col("b")).otherwise(
            F.raise_error(F.lit("monthly_revenue_forecast needs at least two complete months"))
        ),
    )
    steps = checked.where(F.col("b").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("month", F.add_months("last", F.col("step")))
    t = F.months_between("month", "first").cast("int")
    return steps.select(
        "month",
        t.alias("t_index"),
        (F.col("mr") - F.col("b") * F.col("mt") + F.col("b") * t).alias("forecast_revenue"),
        F.col("b").alias("slope"),
    )


def customer_segments(silver: DataFrame, k: int = 4, seed: int = 7, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cluster customers into ``k`` spending segments with k-means on standardised
    log-recency, log-frequency and log-monetary value (Spark ML, distributed).

    Segments are numbered 0..k-1 by ascending mean monetary value, so segment k-1
    holds the highest spenders.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = (
        silver.where(F.col("customer_name").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        )
    )
    feats = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("lr"),
        F.log1p("frequency").alias("lf"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("lm"),
    )
    vec = VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw").transform(feats)
    # k-means passes over its input once per iteration: keep the (one row per
    # customer) features stored while fitting instead of recomputing silver each time.
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    # Number clusters by mean spend: k rows, mapped back with a literal expression.
    means = model.transform(scaled).groupBy("cluster").agg(F.avg("monetary").alias("m")).collect()
    vec.unpersist()
    ranked = sorted(means, key=lambda r: (r.m, r.cluster))
    segment = F.lit(None).cast("int")
    for i, r in enumerate(ranked):
        segment = F.when(F.col("cluster") == r.cluster, F.lit(i)).otherwise(segment)
    return model.transform(scaler.transform(vec)).select(
        "customer_name", "recency_days", "frequency", "monetary", segment.alias("segment")
    )


def product_demand_forecast(silver: DataFrame) -> DataFrame:
    """Next month's units per product from a least-squares trend over its monthly units.

    Months come from each product's dated silver rows; the last month present in
    silver is left out of the fit as it may be partial.  A product with a single
    complete month forecasts that month's units; forecasts are floored at 0.
    """
    dated = _dated(silver).where(F.col("product").isNotNull())
    monthly = dated.groupBy("product", "month").agg(F.sum("quantity").alias("units"))
    # The latest month is one value: a global max (combined map-side) brought to the
    # driver, rather than a window that would put every (product, month) row in one task.
    last = monthly.agg(F.max("month")).first()[0]
    monthly = monthly.withColumn("last", F.lit(last).cast("date"))
    hist = monthly.where(F.col("month") < F.col("last"))
    first = F.min("month").over(Window.partitionBy("product"))
    hist = hist.withColumn("t", F.months_between("month", first).cast("double"))
    fit = hist.groupBy("product", "last").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.min("month").alias("first_month"),
        F.coalesce(F.covar_pop("t", "units") / F.nullif(F.var_pop("t"), F.lit(0.0)), F.lit(0.0)).alias("slope"),
        F.avg("t").alias("mt"),
        F.avg("units").alias("mu"),
    )
    target = F.add_months("last", 1)
    t_next = F.months_between(target, "first_month")
    forecast = F.col("mu") + F.col("slope") * (t_next - F.col("mt"))
    return fit.select(
        "product",
        target.alias("forecast_month"),
        "history_months",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        "slope",
    )


def daily_volume_anomalies(silver: DataFrame, window_days: int = 28, threshold: float = 3.0,
                           min_history: int = 7) -> DataFrame:
    """Days whose silver order count is unusual against the trailing ``window_days``.

    For each day with orders: the mean and sample standard deviation of the daily
    order counts over the previous ``window_days`` calendar days (days without
    orders add nothing), the z-score of the day's count, and ``flagged`` when at
    least ``min_history`` earlier days exist and |z| exceeds ``threshold``.  A sudden
    drop or spike in a daily load shows up here before any row-level rule fires.
    The range window runs over one row per day.
    """
    daily = (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    w = Window.orderBy(F.unix_date("order_date")).rangeBetween(-window_days, -1)
    stats = daily.select(
        "order_date",
        "total_orders",
        F.count("total_orders").over(w).alias("history_days"),
        F.avg("total_orders").over(w).alias("trailing_mean"),
        F.stddev_samp("total_orders").over(w).alias("trailing_std"),
    )
    z = F.try_divide(F.col("total_orders") - F.col("trailing_mean"), F.nullif(F.col("trailing_std"), F.lit(0.0)))
    return stats.withColumn("z_score", z).withColumn(
        "flagged",
        F.coalesce((F.col("history_days") >= min_history) & (F.abs(F.col("z_score")) > threshold), F.lit(False)),
    ).select("order_date", "total_orders", "history_days", "trailing_mean", "trailing_std", "z_score", "flagged")


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
TOP_CUSTOMERS_SQL = with_stg_sales("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_name) AS INTEGER) AS rank_no,
       customer_name, total_orders, total_revenue
FROM (SELECT customer_name, COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
      FROM stg_sales WHERE customer_name IS NOT NULL GROUP BY customer_name) t
ORDER BY rank_no LIMIT 10
""")

CUSTOMER_COHORTS_SQL = with_stg_sales("""
, pm AS (SELECT customer_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
                CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
         FROM stg_sales WHERE order_date IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_name) AS cohort FROM pm),
g AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
             COUNT(*) AS customers, SUM(revenue) AS revenue FROM c GROUP BY 1, 2)
SELECT cohort, months_after, customers,
       max(CASE WHEN months_after = 0 THEN customers END) OVER (PARTITION BY cohort) AS cohort_size, revenue
FROM g
""")

RUNNING_REVENUE_SQL = with_stg_sales("""
, r AS (SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
        FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
u AS (SELECT * FROM r UNION ALL SELECT 'ALL', month, CAST(SUM(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) FROM r GROUP BY month)
SELECT region, month, revenue,
       SUM(revenue) OVER (PARTITION BY region ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM u
""")

ORDER_VALUE_PERCENTILES_SQL = with_stg_sales("""
SELECT category, COUNT(*) AS orders,
       quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
       quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.95) AS p95,
       max(total_amount) AS max_amount
FROM stg_sales GROUP BY category
""")

STATUS_MIX_BY_MONTH_SQL = with_stg_sales("""
, g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status,
               COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
        FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, status, orders, revenue,
       revenue / NULLIF(SUM(revenue) OVER (PARTITION BY month), 0) AS revenue_share
FROM g
""")

PRODUCT_REGION_REVENUE_SQL = with_stg_sales("""
, g AS (SELECT product, region, COUNT(order_id) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
        FROM stg_sales GROUP BY 1, 2)
SELECT product, region, orders, revenue,
       CAST(row_number() OVER (PARTITION BY product ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST)
            AS INTEGER) AS region_rank
FROM g
""")

CUSTOMER_RECENCY_FREQUENCY_SQL = with_stg_sales("""
, b AS (SELECT customer_name, CAST(DATE '2026-03-31' - max(order_date) AS INTEGER) AS recency_days,
               COUNT(*) AS frequency, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS monetary
        FROM stg_sales WHERE customer_name IS NOT NULL GROUP BY customer_name
        HAVING max(order_date) IS NOT NULL)
SELECT customer_name, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_name) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_name) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_name) AS INTEGER) AS m_score
FROM b
""")

PRICE_OUTLIERS_SQL = with_stg_sales("""
, m AS (SELECT product, median(unit_price) AS med FROM stg_sales WHERE product IS NOT NULL GROUP BY 1),
d AS (SELECT s.order_id, s.product, s.unit_price, m.med, s.unit_price - m.med AS dev
      FROM stg_sales s JOIN m USING (product)),
a AS (SELECT product, median(abs(dev)) AS mad FROM d GROUP BY 1)
SELECT order_id, product, unit_price, med AS median_price, dev AS deviation
FROM d JOIN a USING (product)
WHERE abs(dev) > 3 * mad OR (mad = 0 AND unit_price <> med)
""")

REPEAT_PURCHASE_GAPS_SQL = with_stg_sales("""
, d AS (SELECT DISTINCT customer_name, order_date FROM stg_sales
        WHERE customer_name IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_name,
             order_date - lag(order_date) OVER (PARTITION BY customer_name ORDER BY order_date) AS gap
      FROM d)
SELECT customer_name, COUNT(*) AS order_days, avg(gap) AS mean_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_name HAVING COUNT(*) >= 2
""")

_GROWTH = "CAST(round(CAST(printf('%.15g', ({cur} - {prev}) / NULLIF({prev}, 0) * 100) AS DECIMAL(38, 18)), 1) AS DOUBLE)"

PRODUCT_MONTHLY_GROWTH_SQL = with_stg_sales(f"""
, g AS (SELECT product, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
        FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY product ORDER BY month) AS prev_revenue FROM g)
SELECT product, month, revenue, prev_revenue, {_GROWTH.format(cur='revenue', prev='prev_revenue')} AS growth_pct
FROM l
""")

REGION_MONTHLY_GROWTH_SQL = with_stg_sales(f"""
, g AS (SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
               COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
        FROM stg_sales GROUP BY 1, 2),
l AS (SELECT *, lag(total_revenue) OVER (PARTITION BY region ORDER BY month ASC NULLS LAST) AS prev_revenue
      FROM g)
SELECT region, month, total_orders, total_revenue, prev_revenue,
       {_GROWTH.format(cur='total_revenue', prev='prev_revenue')} AS growth_pct
FROM l
""")

CATEGORY_MONTHLY_REVENUE_SQL = with_stg_sales("""
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(order_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM stg_sales GROUP BY 1, 2
""")

DAILY_REVENUE_SQL = with_stg_sales("""
, d AS (SELECT order_date, COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
        FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, total_orders, total_revenue,
       SUM(total_revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS revenue_7d
FROM d
""")

REVENUE_SHARE_BY_REGION_SQL = with_stg_sales("""
, g AS (SELECT region, COUNT(order_id) AS total_orders, CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
        FROM stg_sales GROUP BY 1)
SELECT region, total_orders, total_revenue,
       total_revenue / NULLIF(SUM(total_revenue) OVER (), 0) AS revenue_share,
       CAST(total_orders AS DOUBLE) / NULLIF(SUM(total_orders) OVER (), 0) AS order_share
FROM g
""")

CUSTOMER_MONTHLY_ACTIVITY_SQL = with_stg_sales("""
SELECT customer_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       COUNT(order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue, COUNT(DISTINCT product) AS products
FROM stg_sales GROUP BY 1, 2
""")

LATE_ORDERS_SQL = with_stg_sales("""
, s AS (SELECT *, CASE WHEN order_date < DATE '2026-03-31' - INTERVAL 90 DAY THEN 'early'
                       WHEN order_date > DATE '2026-03-31' THEN 'future' END AS side
        FROM stg_sales WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, side, COUNT(*) AS orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM s WHERE side IS NOT NULL GROUP BY 1, 2
""")

DAILY_VOLUME_ANOMALIES_SQL = with_stg_sales("""
, d AS (SELECT order_date, COUNT(*) AS total_orders FROM stg_sales WHERE order_date IS NOT NULL GROUP BY 1),
w AS (
  SELECT order_date, total_orders,
         COUNT(total_orders) OVER t AS history_days,
         AVG(total_orders) OVER t AS trailing_mean,
         STDDEV_SAMP(total_orders) OVER t AS trailing_std
  FROM d
  WINDOW t AS (ORDER BY order_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT order_date, total_orders, history_days, trailing_mean, trailing_std,
       (total_orders - trailing_mean) / NULLIF(trailing_std, 0) AS z_score,
       coalesce(history_days >= 7 AND abs((total_orders - trailing_mean) / NULLIF(trailing_std, 0)) > 3, false)
         AS flagged
FROM w
""")
