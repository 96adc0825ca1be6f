"""Approximate answers, samples and generated data, checked against exact
brute-force answers and their stated bounds."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.ranking import bucket_of, with_global_position
from ordermart.plans import analytics, marts, silver, synthetic


def _silver(spark, d):
    return silver.stg_sales(spark.read.parquet(f"{d}/bronze_orders.parquet"))


def test_distinct_customer_estimate_within_five_percent(spark, sf001):
    s = _silver(spark, sf001)
    exact = {
        r.month: (r.n, r.orders)
        for r in s.where("order_date IS NOT NULL")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.countDistinct("customer_name").alias("n"), F.count(F.lit(1)).alias("orders"))
        .collect()
    }
    got = analytics.approx_distinct_customers_by_month(s).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        n, orders = exact[r.month]
        assert r.orders == orders and abs(r.customers_estimate - n) <= 0.05 * n


def test_quantile_estimates_are_values_within_rank_error(spark, sf001):
    s = _silver(spark, sf001)
    values = {}
    for r in s.groupBy("category").agg(F.sort_array(F.collect_list("total_amount")).alias("v")).collect():
        values[r.category] = r.v
    for r in analytics.approx_order_value_quantiles(s).collect():
        v = values[r.category]
        n = len(v)
        assert r.orders == n
        for p, est in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, "estimate is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_match_exact_shares(spark, sf001):
    s = _silver(spark, sf001)
    total = s.count()
    counts = {r.customer_name: r.n for r in s.where("customer_name IS NOT NULL")
              .groupBy("customer_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.customer_name: r.orders_estimate for r in analytics.heavy_hitter_customers(s).collect()}
    must = {c for c, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[c] >= 0.009 * total for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * total for c in got)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf001):
    s = _silver(spark, sf001)
    a = analytics.stratified_order_sample(s, fraction=0.05, seed=3)
    b = analytics.stratified_order_sample(s.repartition(5), fraction=0.05, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(s).count() == 0
    sizes = {r.region: r.n for r in s.groupBy("region").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in a.groupBy("region").agg(F.count(F.lit(1)).alias("k")).collect():
        n = sizes[r.region]
        assert abs(r.k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)


def test_forecast_is_least_squares_over_complete_months(spark, sf001):
    trends = marts.monthly_trends(_silver(spark, sf001), ordered=False)
    rows = sorted((r.month, r.total_revenue) for r in trends.collect() if r.month is not None)
    hist = rows[:-1]
    t = [(m.year - hist[0][0].year) * 12 + m.month - hist[0][0].month for m, _ in hist]
    y = [v for _, v in hist]
    mt, my = sum(t) / len(t), sum(y) / len(y)
    b = sum((a - mt) * (c - my) for a, c in zip(t, y)) / sum((a - mt) ** 2 for a in t)
    got = analytics.monthly_revenue_forecast(trends).orderBy("month").collect()
    assert len(got) == 3
    last = rows[-1][0]
    for step, r in enumerate(got, start=1):
        ti = (last.year - hist[0][0].year) * 12 + last.month - hist[0][0].month + step
        assert r.t_index == ti
        assert math.isclose(r.forecast_revenue, my + b * (ti - mt), rel_tol=1e-9)
        assert math.isclose(r.slope, b, rel_tol=1e-9)


def test_global_positions_and_buckets_match_a_single_window(spark):
    df = spark.range(1003).select(F.col("id"), (F.col("id") * 7919 % 101).alias("v"))
    got = with_global_position(df, [F.asc("v"), F.asc("id")], "pos")
    got = got.withColumn("b", bucket_of(F.col("pos"), F.lit(1003), 5))
    want = df.select(
        "id",
        F.row_number().over(Window.orderBy("v", "id")).alias("pos"),
        F.ntile(5).over(Window.orderBy("v", "id")).alias("b"),
    )
    assert got.select("id", "pos", "b").exceptAll(want).count() == 0


def test_synthetic_orders_rates_and_reproducibility(spark, sf001):
    cat = spark.read.parquet(f"{sf001}/product_catalogue.parquet")
    n = 20000
    a = synthetic.synthetic_orders(spark, cat, n, seed=5)
    assert a.count() == n + 3
    assert a.select("order_id").distinct().count() == n
    b = synthetic.synthetic_orders(spark, cat.repartition(3), n, seed=5)
    assert a.exceptAll(b).count() == 0

    def within(k, p):
        return abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))

    base = a.dropDuplicates()
    assert within(base.where("unit_price IS NULL").count(), 0.08)
    assert within(base.where("quantity < 0").count(), 0.05)
    assert within(base.where("status = 'cancelled_invalid'").count(), 0.05)
    days = base.select(F.substring("order_date", 1, 10).alias("d")).distinct().count()
    assert days == 91


def test_inject_defects_rates_and_other_columns_unchanged(spark, sf001):
    valid = silver.valid_orders(spark.read.parquet(f"{sf001}/bronze_orders.parquet"))
    out = synthetic.inject_defects(valid, seed=11)
    n = valid.count()
    assert out.count() == n
    for cond, p in (("unit_price IS NULL", 0.08), ("quantity < 0", 0.05), ("status = 'cancelled_invalid'", 0.05)):
        k = out.where(cond).count()
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)), cond
    keep = ["order_id", "customer_name", "product", "category", "region", "order_date"]
    assert out.select(*keep).exceptAll(valid.select(*keep)).count() == 0
    assert synthetic.inject_defects(valid.repartition(4), seed=11).exceptAll(out).count() == 0


def test_inject_duplicates_copies_the_largest_ids(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_orders.parquet")
    out = jobs.inject_duplicates(spark, sf001, 3)
    assert out.count() == bronze.count() + 3
    extra = out.exceptAll(bronze).collect()
    top = bronze.agg(F.max("order_id")).first()[0]
    assert len(extra) == 3 and max(r.order_id for r in extra) == top


def test_segments_cover_every_customer_once_ordered_by_spend(spark, sf001):
    s = _silver(spark, sf001)
    seg = analytics.customer_segments(s, k=4)
    customers = s.where("customer_name IS NOT NULL AND order_date IS NOT NULL").select("customer_name").distinct()
    assert seg.count() == customers.count() == seg.select("customer_name").distinct().count()
    means = [r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means) and len(means) == 4


def test_demand_forecast_is_a_least_squares_trend_per_product(spark, sf001):
    s = _silver(spark, sf001)
    got = {r.product: r for r in analytics.product_demand_forecast(s).collect()}
    dated = s.where("order_date IS NOT NULL AND product IS NOT NULL").withColumn("m", F.trunc("order_date", "month"))
    last = dated.agg(F.max("m")).first()[0]
    product = sorted(got)[0]
    rows = sorted(
        (r.m, r.u)
        for r in dated.where(F.col("product") == product).groupBy("m").agg(F.sum("quantity").alias("u")).collect()
        if r.m < last
    )
    t = [(m.year - rows[0][0].year) * 12 + m.month - rows[0][0].month for m, _ in rows]
    y = [u for _, u in rows]
    mt, my = sum(t) / len(t), sum(y) / len(y)
    var = sum((a - mt) ** 2 for a in t)
    b = sum((a - mt) * (c - my) for a, c in zip(t, y)) / var if var else 0.0
    nxt = (last.year - rows[0][0].year) * 12 + last.month - rows[0][0].month + 1
    assert got[product].history_months == len(rows)
    assert math.isclose(got[product].forecast_units, max(0.0, my + b * (nxt - mt)), rel_tol=1e-9, abs_tol=1e-9)


def test_exact_percentiles_match_numpy_with_a_hot_group(spark):
    import numpy as np

    from ordermart.operators.quantiles import exact_percentiles

    rows = [("hot", float((i * 7919) % 5003)) for i in range(6000)]  # many distinct values, some repeated
    rows += [(None, 1.0), (None, 4.0), (None, 4.0), ("one", 2.5), ("pair", 1.0), ("pair", 3.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", probs).collect()}
    assert len(got) == 4
    for g in ("hot", None, "one", "pair"):
        values = np.array([x for k, x in rows if k == g and x is not None])
        want = np.percentile(values, [p * 100 for p in probs], method="linear")
        assert got[g].n == len(values)
        assert [round(got[g][f"p{i}"], 9) for i in range(len(probs))] == [round(w, 9) for w in want]


def test_heavy_hitters_on_empty_and_flat_inputs(spark):
    empty = spark.createDataFrame([], "customer_name string, order_id long")
    assert analytics.heavy_hitter_customers(empty).collect() == []
    flat = spark.createDataFrame([(f"c{i}", i) for i in range(1000)], "customer_name string, order_id long")
    assert analytics.heavy_hitter_customers(flat).collect() == []


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_distinct_and_complete(spark, reuse):
    rows = spark.range(400_000).withColumn("value", F.xxhash64("id")).withColumn("extra", F.lit("x"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = with_global_position(rows, [F.col("value"), F.col("id")], "position", "total")
        got = found.agg(F.countDistinct("position"), F.min("position"), F.max("position"), F.max("total")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (400_000, 1, 400_000, 400_000)
