"""Queries recomputed in plain pandas from the raw rows, by rules stated here once more and
without any of the library's expressions or SQL."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ordermart import jobs

KEPT = {"completed", "pending", "processing"}
COLUMNS = ["order_id", "customer_name", "product", "category", "quantity", "unit_price", "region", "status", "order_date"]


def plain(value):
    """None for every kind of missing value, and Python's own numbers."""
    if value is None or value is pd.NaT or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return None
    return value.item() if isinstance(value, np.generic) else value


def rows_of(frame) -> list[dict]:
    return [{name: plain(value) for name, value in row.items()} for row in frame.to_dict("records")]


def silver_rows(bronze: list[dict]) -> list[dict]:
    first = {}
    for row in bronze:
        if row["unit_price"] is None or row["quantity"] is None or row["quantity"] <= 0 or row["status"] not in KEPT:
            continue
        rank = [(row[name] is None, row[name] if row[name] is not None else 0) for name in COLUMNS[1:]]
        if row["order_id"] not in first or rank < first[row["order_id"]][0]:
            first[row["order_id"]] = rank, row
    return [
        row | {"amount": row["quantity"] * row["unit_price"], "day": row["order_date"] and row["order_date"][:10]}
        for _, row in first.values()
    ]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, data_root):
    folder = f"{data_root}/{request.param}"
    bronze = rows_of(pd.read_parquet(f"{folder}/bronze_orders.parquet", dtype_backend="pyarrow").astype(object))
    return folder, bronze, silver_rows(bronze)


def totals(silver: list[dict], key) -> dict:
    """Rows, orders with an id and revenue of every group; sums are exact."""
    found = {}
    for row in silver:
        rows, orders, revenue = found.get(key(row), (0, 0, Decimal(0)))
        found[key(row)] = rows + 1, orders + (row["order_id"] is not None), revenue + Decimal(row["amount"])
    return {k: (rows, orders, float(revenue)) for k, (rows, orders, revenue) in found.items()}


def month(row: dict) -> str | None:
    return row["day"] and row["day"][:7]


def text_month(date) -> str | None:
    return date and date.isoformat()[:7]


def assert_equal(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-6), key


def test_valid_and_rejected_rows(spark, table):
    folder, bronze, _ = table
    good = [r for r in bronze if r["unit_price"] is not None and (r["quantity"] or 0) > 0 and r["status"] in KEPT]
    assert Counter(map(tuple, jobs.valid_orders(spark, folder).collect())) == Counter(tuple(r[c] for c in COLUMNS) for r in good)
    assert jobs.rejected_orders(spark, folder).count() == len(bronze) - len(good)


def test_silver(spark, table):
    folder, _, silver = table
    got = Counter((*r[:8], r.order_date and r.order_date.isoformat(), r.total_amount) for r in jobs.stg_sales(spark, folder).collect())
    assert got == Counter((*(r[c] for c in COLUMNS[:8]), r["day"], r["amount"]) for r in silver)


def test_revenue_by_region(spark, table):
    folder, _, silver = table
    got = {(r.region, text_month(r.date)): (r.total_orders, r.total_revenue) for r in jobs.revenue_by_region(spark, folder).collect()}
    assert_equal(got, {k: v[1:] for k, v in totals(silver, lambda r: (r["region"], month(r))).items()})


def test_top_products(spark, table):
    folder, _, silver = table
    rows = jobs.top_products(spark, folder).collect()
    got = {(r["product"], r.category): (r.total_orders_by_product, r.total_revenue) for r in rows}
    assert_equal(got, {k: v[1:] for k, v in totals(silver, lambda r: (r["product"], r["category"])).items()})
    assert [r.total_revenue for r in rows] == sorted((r.total_revenue for r in rows), reverse=True)


def test_customer_summary(spark, table):
    folder, _, silver = table
    want = totals(silver, lambda r: r["customer_name"])
    rows = jobs.customer_summary(spark, folder).collect()
    assert_equal({r.customer_name: (r.total_orders, r.total_revenue) for r in rows}, {k: v[1:] for k, v in want.items()})
    assert_equal({r.customer_name: [r[3]] for r in rows}, {k: [revenue / n] for k, (n, _, revenue) in want.items()})


def test_monthly_trends(spark, table):
    folder, _, silver = table
    want = totals(silver, month)
    rows = jobs.monthly_trends(spark, folder).collect()
    assert_equal({text_month(r.month): (r.total_orders, r.total_revenue) for r in rows}, {k: v[1:] for k, v in want.items()})
    assert [r.prev_month_revenue for r in rows] == [None, *(r.total_revenue for r in rows[:-1])]


def test_latest_snapshot_and_inventory(spark, table):
    folder, *_ = table
    landed = pd.read_parquet(f"{folder}/landing_records.parquet")
    assert jobs.latest_snapshot(spark, folder).first()[0] == landed["snapshot"].max()
    got = {r.snapshot for r in jobs.snapshot_inventory(spark, folder).collect()}
    assert got == set(landed["snapshot"])


def test_days_and_categories(spark, table):
    folder, _, silver = table
    days = totals([r for r in silver if r["day"]], lambda r: r["day"])
    got = {r[0].isoformat(): r.asDict() for r in jobs.daily_revenue(spark, folder).collect() if r[0]}
    assert {d for d, r in got.items() if r["total_orders"]} == {d for d, (_, orders, _) in days.items() if orders}
    assert sum(r["total_revenue"] or 0 for r in got.values()) == pytest.approx(sum(v[2] for v in days.values()))
    categories = totals(silver, lambda r: (r["category"], month(r)))
    rows = jobs.category_monthly_revenue(spark, folder).collect()
    assert sum(r.total_revenue or 0 for r in rows) == pytest.approx(sum(v[2] for v in categories.values()))
