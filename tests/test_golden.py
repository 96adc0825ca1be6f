"""Silver, marts and checks on a 13-row input whose results are worked out by hand."""

import datetime as dt

from ordermart.plans import checks, marts, refresh, silver
from tests.fixtures import FAILING_CSV, GOLDEN_CSV, bronze_from_csv

D = dt.date


def test_silver_filters_before_deduplicating(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV))
    got = sorted((r.order_id, r.total_amount) for r in s.collect())
    assert got == [(1, 18.5), (2, 41.5), (3, 22.74), (4, 63.75), (10, 25.0), (11, 22.25)]
    # The end of day stays on its day.
    assert {r.order_id: r.order_date for r in s.collect()}[2] == D(2025, 12, 31)


def test_revenue_by_region(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV))
    got = [tuple(r) for r in marts.revenue_by_region(s).collect()]
    assert got == [
        ("North", D(2025, 12, 1), 1, 41.5),
        ("North", D(2026, 1, 1), 1, 63.75),
        ("South", D(2025, 12, 1), 1, 18.5),
        ("South", D(2026, 1, 1), 1, 22.74),
        ("South", D(2026, 3, 1), 2, 47.25),
    ]


def test_top_products_rounds_and_breaks_ties(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV))
    got = [tuple(r) for r in marts.top_products(s).collect()]
    assert got == [
        ("Trowel", "Hand tools", 3, 4, 66.24, 22.08),
        ("Hose", "Watering", 1, 1, 63.75, 63.75),
        ("Rake", "Hand tools", 2, 2, 63.75, 31.88),
    ]


def test_customer_summary(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV))
    got = [tuple(r) for r in marts.customer_summary(s).collect()]
    assert got == [
        ("Cust A", 3, 66.24, 66.24 / 3, D(2025, 12, 1), D(2026, 3, 2)),
        ("Cust B", 2, 63.75, 31.875, D(2025, 12, 31), D(2026, 3, 3)),
        ("Cust C", 1, 63.75, 63.75, D(2026, 1, 15), D(2026, 1, 15)),
    ]


def test_monthly_trends_rounds_through_fifteen_digits(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV))
    got = [tuple(r) for r in marts.monthly_trends(s).collect()]
    assert got == [
        (D(2025, 12, 1), 2, 60.0, None, None),
        (D(2026, 1, 1), 2, 86.49, 60.0, 44.2),
        (D(2026, 3, 1), 2, 47.25, 86.49, -45.4),
    ]


def _relations(spark, text):
    s = silver.stg_sales(bronze_from_csv(spark, text))
    rel = {"stg_sales": s}
    rel.update({n: b(s, ordered=False) for n, b in refresh.MARTS.items()})
    return rel


def test_all_checks_pass_on_clean_rows(spark):
    report = checks.check_suite(_relations(spark, GOLDEN_CSV)).collect()
    assert len(report) == 12 and all(r.passed for r in report)


def test_planted_rows_fail_six_checks_once_each(spark):
    report = checks.check_suite(_relations(spark, GOLDEN_CSV + FAILING_CSV)).collect()
    failed = {(r.model, r.column_name, r.check_name): r.failures for r in report if not r.passed}
    assert failed == {
        ("stg_sales", "order_id", "not_null"): 1,
        ("revenue_by_region", "region", "not_null"): 1,
        ("top_products", "product", "unique"): 1,
        ("top_products", "product", "not_null"): 1,
        ("customer_summary", "customer_name", "not_null"): 1,
        ("monthly_trends", "month", "not_null"): 1,
    }


def test_null_month_sorts_last_with_its_own_growth(spark):
    s = silver.stg_sales(bronze_from_csv(spark, GOLDEN_CSV + FAILING_CSV))
    last = marts.monthly_trends(s).collect()[-1]
    assert (last.month, last.total_orders, last.total_revenue, last.prev_month_revenue, last.revenue_growth_pct) == (
        None, 0, 7.5, 59.75, -87.4)


def test_growth_from_zero_revenue_is_null(spark):
    rows = GOLDEN_CSV + "20,Cust D,Trowel,Hand tools,1,0.0,South,completed,2026-04-01 08:00:00\n" \
        + "21,Cust D,Trowel,Hand tools,1,10.0,South,completed,2026-05-01 08:00:00\n"
    t = marts.monthly_trends(silver.stg_sales(bronze_from_csv(spark, rows))).collect()
    assert t[-1].prev_month_revenue == 0.0 and t[-1].revenue_growth_pct is None


def test_bad_date_on_a_kept_row_fails_the_build(spark):
    import pytest

    rows = GOLDEN_CSV + "30,Cust E,Trowel,Hand tools,1,10.0,South,completed,2026-02-30 08:00:00\n"
    with pytest.raises(Exception, match="not a valid date"):
        marts.revenue_by_region(silver.stg_sales(bronze_from_csv(spark, rows))).collect()


def test_bad_date_on_a_rejected_row_does_not_fail(spark):
    rows = GOLDEN_CSV + "31,Cust E,Trowel,Hand tools,1,10.0,South,cancelled_invalid,31/12/2025\n"
    assert marts.revenue_by_region(silver.stg_sales(bronze_from_csv(spark, rows))).count() == 5


def test_result_does_not_depend_on_row_order_or_partitioning(spark):
    b = bronze_from_csv(spark, GOLDEN_CSV + FAILING_CSV)
    a = sorted(map(tuple, silver.dedup_orders(b).collect()), key=str)
    shuffled = b.repartition(7).orderBy("quantity")
    assert sorted(map(tuple, silver.dedup_orders(shuffled).collect()), key=str) == a


def test_exact_repeats_do_not_change_silver_or_marts(spark, sf0001):
    b = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    once, twice = silver.stg_sales(b), silver.stg_sales(b.unionByName(b))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    for build in refresh.MARTS.values():
        a, c = build(once, ordered=False), build(twice, ordered=False)
        assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_silver_and_marts_reconcile(spark, sf001, odd_dir):
    from ordermart import jobs

    for d in (sf001, odd_dir):
        rows = jobs.reconcile_silver_marts(spark, d).collect()
        assert sorted(r.mart for r in rows) == sorted(refresh.MARTS)
        assert all(r.agrees for r in rows)
        assert len({r.silver_orders for r in rows}) == 1
