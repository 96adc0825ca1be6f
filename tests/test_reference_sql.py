"""Every query with a SQL statement of its result is compared with DuckDB running
that SQL over the same Parquet tables."""

import pytest

from ordermart import jobs
from ordermart.plans import affinity, analytics, catalogue, checks, drift, marts, pricing, quality, recovery, refresh, silver
from ordermart.sources import landing
from tests.compare import assert_same

CASES = [
    ("valid_orders", jobs.valid_orders, silver.VALID_ORDERS_SQL, False),
    ("rejected_orders", jobs.rejected_orders, silver.REJECTED_ORDERS_SQL, False),
    ("dedup_orders", jobs.dedup_orders, silver.DEDUP_ORDERS_SQL, False),
    ("stg_sales", jobs.stg_sales, silver.STG_SALES_SQL, False),
    ("revenue_by_region", jobs.revenue_by_region, marts.REVENUE_BY_REGION_SQL, True),
    ("top_products", jobs.top_products, marts.TOP_PRODUCTS_SQL, True),
    ("customer_summary", jobs.customer_summary, marts.CUSTOMER_SUMMARY_SQL, True),
    ("monthly_trends", jobs.monthly_trends, marts.MONTHLY_TRENDS_SQL, True),
    ("check_not_null", jobs.check_not_null, checks.CHECK_NOT_NULL_SQL, False),
    ("check_unique", jobs.check_unique, checks.CHECK_UNIQUE_SQL, False),
    ("check_accepted_values", jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL, False),
    ("check_suite", jobs.check_suite, refresh.CHECK_SUITE_SQL, False),
    ("publish_marts", jobs.publish_marts, refresh.PUBLISH_MARTS_SQL, False),
    ("latest_snapshot", jobs.latest_snapshot, landing.LATEST_SNAPSHOT_SQL, False),
    ("snapshot_records", jobs.snapshot_records, landing.SNAPSHOT_RECORDS_SQL, False),
    ("skipped_records", jobs.skipped_records, landing.SKIPPED_RECORDS_SQL, False),
    ("untypable_values", jobs.untypable_values, landing.UNTYPABLE_VALUES_SQL, False),
    ("snapshot_inventory", jobs.snapshot_inventory, landing.SNAPSHOT_INVENTORY_SQL, False),
    ("load_bronze_snapshot", jobs.load_bronze_snapshot, landing.LOAD_BRONZE_SNAPSHOT_SQL, False),
    ("top_customers", jobs.top_customers, analytics.TOP_CUSTOMERS_SQL, True),
    ("customer_cohorts", jobs.customer_cohorts, analytics.CUSTOMER_COHORTS_SQL, False),
    ("running_revenue", jobs.running_revenue, analytics.RUNNING_REVENUE_SQL, False),
    ("order_value_percentiles", jobs.order_value_percentiles, analytics.ORDER_VALUE_PERCENTILES_SQL, False),
    ("status_mix_by_month", jobs.status_mix_by_month, analytics.STATUS_MIX_BY_MONTH_SQL, False),
    ("product_region_revenue", jobs.product_region_revenue, analytics.PRODUCT_REGION_REVENUE_SQL, False),
    ("customer_recency_frequency", jobs.customer_recency_frequency, analytics.CUSTOMER_RECENCY_FREQUENCY_SQL, False),
    ("price_outliers", jobs.price_outliers, analytics.PRICE_OUTLIERS_SQL, False),
    ("repeat_purchase_gaps", jobs.repeat_purchase_gaps, analytics.REPEAT_PURCHASE_GAPS_SQL, False),
    ("product_monthly_growth", jobs.product_monthly_growth, analytics.PRODUCT_MONTHLY_GROWTH_SQL, False),
    ("region_monthly_growth", jobs.region_monthly_growth, analytics.REGION_MONTHLY_GROWTH_SQL, False),
    ("category_monthly_revenue", jobs.category_monthly_revenue, analytics.CATEGORY_MONTHLY_REVENUE_SQL, False),
    ("daily_revenue", jobs.daily_revenue, analytics.DAILY_REVENUE_SQL, False),
    ("revenue_share_by_region", jobs.revenue_share_by_region, analytics.REVENUE_SHARE_BY_REGION_SQL, False),
    ("customer_monthly_activity", jobs.customer_monthly_activity, analytics.CUSTOMER_MONTHLY_ACTIVITY_SQL, False),
    ("late_orders", jobs.late_orders, analytics.LATE_ORDERS_SQL, False),
    ("daily_volume_anomalies", jobs.daily_volume_anomalies, analytics.DAILY_VOLUME_ANOMALIES_SQL, False),
    ("bronze_defect_profile", jobs.bronze_defect_profile, quality.BRONZE_DEFECT_PROFILE_SQL, False),
    ("bronze_column_profile", jobs.bronze_column_profile, quality.BRONZE_COLUMN_PROFILE_SQL, False),
    ("duplicate_order_report", jobs.duplicate_order_report, quality.DUPLICATE_ORDER_REPORT_SQL, False),
    ("unparseable_dates", jobs.unparseable_dates, quality.UNPARSEABLE_DATES_SQL, False),
    ("category_consistency", jobs.category_consistency, quality.CATEGORY_CONSISTENCY_SQL, False),
    ("enrich_products", jobs.enrich_products, catalogue.ENRICH_PRODUCTS_SQL, False),
    ("price_deviation_report", jobs.price_deviation_report, catalogue.PRICE_DEVIATION_REPORT_SQL, False),
    ("catalogue_gaps", jobs.catalogue_gaps, catalogue.CATALOGUE_GAPS_SQL, False),
    ("snapshot_drift", jobs.snapshot_drift, drift.SNAPSHOT_DRIFT_SQL, False),
    ("recover_rejected_orders", jobs.recover_rejected_orders, recovery.RECOVERED_ORDERS_SQL, False),
    ("product_affinity", jobs.product_affinity, affinity.PRODUCT_AFFINITY_SQL, False),
    ("order_list_prices", jobs.order_list_prices, pricing.ORDER_LIST_PRICES_SQL, False),
    ("revenue_subtotals", jobs.revenue_subtotals, marts.REVENUE_SUBTOTALS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize(
    "name,job,sql,ordered",
    [c for c in CASES if c[0] in {"stg_sales", "revenue_by_region", "monthly_trends", "snapshot_inventory",
                                  "duplicate_order_report", "customer_recency_frequency", "check_suite", "snapshot_drift",
                                  "recover_rejected_orders", "product_affinity", "order_list_prices", "revenue_subtotals"}],
    ids=lambda c: c if isinstance(c, str) else None,
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
