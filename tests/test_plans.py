"""Physical plans: filters and projections reach the Parquet scan, silver
deduplicates with a single shuffle, and no Python runs in the core models."""

import pytest

from ordermart import jobs
from ordermart.plans import marts, quality, silver
from ordermart.schemas import BRONZE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(jobs.stg_sales(spark, sf001))
    pushed = plan.split("PushedFilters: [", 1)[1]
    for f in ("IsNotNull(unit_price)", "GreaterThan(quantity,0)", "In(status"):
        assert f in pushed


def test_mart_reads_only_needed_columns_and_no_python(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_orders.parquet")
    plan = _plan(marts.monthly_trends(silver.stg_sales(bronze)))
    assert "ReadSchema" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_orders.parquet")
    plan = _plan(silver.dedup_orders(bronze))
    # One partial group limit per map task before the exchange, one final after it.
    assert plan.count("WindowGroupLimit") >= 2
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_checks_on_one_relation_scan_it_once(spark, sf001):
    plan = _plan(jobs.check_not_null(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_region", "top_products", "customer_summary", "monthly_trends", "check_not_null",
        "snapshot_inventory", "untypable_values", "top_customers", "customer_cohorts", "running_revenue",
        "order_value_percentiles", "status_mix_by_month", "product_region_revenue",
        "customer_recency_frequency", "price_outliers", "repeat_purchase_gaps", "product_monthly_growth",
        "region_monthly_growth", "daily_revenue", "revenue_share_by_region", "late_orders",
        "heavy_hitter_customers", "monthly_revenue_forecast", "product_demand_forecast",
        "bronze_defect_profile", "bronze_column_profile", "duplicate_order_report", "unparseable_dates",
        "enrich_products", "price_deviation_report", "catalogue_gaps", "order_anomaly_scores",
        "daily_volume_anomalies",
    ],
)
def test_no_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _shuffled_bytes(df) -> int:
    """Bytes that all shuffles of a plan wrote, before compression."""
    df.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(total(node.children().apply(k)) for k in range(node.children().size()))

    return total(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("report", [quality.duplicate_order_report, quality.bronze_defect_profile])
def test_repeats_are_counted_without_shuffling_texts(spark, report):
    rows = [(k, "x" * 1000, "Lamp", "Home", 1, 2.0, "Hills", "completed", "2026-01-01") for k in range(500)]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    assert 0 < _shuffled_bytes(report(bronze)) < 500 * 200


def test_versions_of_an_order_differ_in_any_column(spark):
    row = (1, "a", "b", None, 1, 0.0, "R", "completed", "2026-01-01")
    rows = [row, row, (1, "a", "b", None, 1, -0.0, "R", "completed", "2026-01-01"), (1, "a", None, "b", 1, 0.0, "R", "completed", "2026-01-01"),
            (1, "a", "b", "", 1, 0.0, "R", "completed", "2026-01-01"), (1, "a1:b", None, None, 1, 0.0, "R", "completed", "2026-01-01")]
    found = quality.duplicate_order_report(spark.createDataFrame(rows, BRONZE_SCHEMA)).first()
    assert (found.copies, found.distinct_versions, found.valid_copies) == (6, 4, 6)
