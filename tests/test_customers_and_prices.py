"""Affinity, repurchase, list prices and repaired orders on rows made up for the tests."""

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from ordermart import jobs
from ordermart.plans import affinity, marts, pricing, recovery, retention

SILVER = "order_id long, customer_name string, product string, category string, region string, order_date date, total_amount double"
BRONZE = (
    "order_id long, customer_name string, product string, category string, quantity int, unit_price double, "
    "region string, status string, order_date string"
)


@pytest.mark.parametrize("block", [500, 3])
def test_affinity_counts_every_pair_once(spark, block):
    random, rows = Random(2), []
    for customer in [*range(40), None]:
        for product in random.choices([*"abcdefghijkl", "ß", None], k=60 if customer == 7 else random.randint(1, 6)):
            rows.append((1, None if customer is None else f"c{customer}", product, None, None, None, 1.0))
    sets = defaultdict(set)
    for _, customer, product, *_ in rows:
        if customer and product:
            sets[customer].add(product)
    sizes, both = defaultdict(int), defaultdict(int)
    for own in sets.values():
        for product in own:
            sizes[product] += 1
        for pair in combinations(sorted(own), 2):
            both[pair] += 1
    found = affinity.product_affinity(spark.createDataFrame(rows, SILVER).repartition(4), block).collect()
    assert len(found) == len(both)
    for a, b, in_a, in_b, in_both, lift in found:
        assert (in_a, in_b, in_both) == (sizes[a], sizes[b], both[a, b])
        assert lift == pytest.approx(in_both * len(sets) / (in_a * in_b))


def test_repurchase_beats_the_average_and_ignores_later_rows(spark, sf001):
    rows = jobs.stg_sales(spark, sf001).persist()
    for as_of in (dt.date(2026, 3, 1), dt.date(2026, 2, 10)):
        found = {r.customer_name: r for r in retention.repurchase_probability(rows, as_of).collect()}
        share = sum(r.ordered_again for r in found.values()) / len(found)
        error = sum((r.probability - r.ordered_again) ** 2 for r in found.values()) / len(found)
        assert error <= 0.75 * share * (1 - share)
        known = retention.repurchase_probability(rows.where(rows.order_date <= as_of), as_of).collect()
        assert {r.customer_name: r.probability for r in known} == {name: r.probability for name, r in found.items()}
        assert not any(r.ordered_again for r in known)
    assert retention.repurchase_probability(rows.limit(0), as_of).collect() == []


def test_list_prices_equal_a_lookup(spark):
    random, start = Random(4), dt.datetime(2026, 1, 1)
    moments = [start + dt.timedelta(hours=12 * k) for k in range(60)]
    changes = {(product, at): random.choice([None, 5.0, 7.5]) for product in "abc" for at in random.sample(moments, {"a": 25, "b": 2, "c": 1}[product])}
    orders = [(k, random.choice("aaaabcd"), random.choice(moments)) for k in range(300)]
    rows = [(k, product, float(k), at.isoformat(random.choice(" T"))) for k, product, at in orders]
    rows += [(900, None, 1.0, "2026-01-05"), (901, "a", 1.0, None), (902, "a", 1.0, "2026-02-30"), (903, "a", 1.0, "2026-02-20")]
    orders += [(900, None, dt.datetime(2026, 1, 5)), (901, "a", None), (902, "a", None), (903, "a", dt.datetime(2026, 2, 20))]
    listed = spark.createDataFrame(
        [(product, at, price) for (product, at), price in changes.items()] * 2, "product string, valid_from timestamp_ntz, list_price double"
    )
    found = pricing.order_list_prices(spark.createDataFrame(rows, "order_id long, product string, unit_price double, order_date string"), listed)
    found = {r.order_id: r for r in found.collect()}
    assert len(found) == len(orders)
    for order_id, product, at in orders:
        own = sorted(day for name, day in changes if name == product)
        k = bisect_right(own, at) if at else 0
        want = (own[k - 1], changes[product, own[k - 1]]) if k else (None, None)
        row = found[order_id]
        assert (row.ordered_at, row.valid_from, row.list_price) == (at, *want)
        assert row.difference == (None if want[1] is None else row.unit_price - want[1])


def test_only_mendable_orders_come_back(spark):
    day = "2026-01-01 00:00:00"
    bronze = [
        (1, "Ann", "pen", "x", 2, None, "N", "completed", day),
        (2, "Ann", "pen", "x", -2, 3.0, "N", "  Pending\t", day),
        (3, "Ann", "ink", "x", 2, None, "N", "completed", day),
        (4, "Ann", "pen", "x", -(2**31), 3.0, "N", "completed", day),
        (5, "Ann", "pen", "x", 1, 3.0, "N", "completed", day),
        (5, "Ann", "pen", "x", -1, 3.0, "N", "completed", day),
        (6, "Bob", "pen", "x", -1, 3.0, "N", "completed", day),
        (6, "Ann", "pen", "x", -4, 3.0, "N", "completed", day),
        (7, "Ann", "pen", "x", 1, 3.0, "N", "cancelled_invalid", day),
        (None, "Ann", "pen", "x", -1, 3.0, "N", "completed", day),
    ]
    catalogue = [("pen", "x", 4.0), ("pen", "x", 4.0), ("ink", "x", 1.0), ("ink", "x", 2.0)]
    found = recovery.recovered_orders(
        spark.createDataFrame(bronze, BRONZE), spark.createDataFrame(catalogue, "product string, category string, list_price double")
    )
    assert {(r.order_id, r.customer_name, r.quantity, r.unit_price, r.status, *r.repairs, r.total_amount) for r in found.collect()} == {
        (1, "Ann", 2, 4.0, "completed", "price", 8.0),
        (2, "Ann", 2, 3.0, "pending", "quantity", "status", 6.0),
        (6, "Ann", 4, 3.0, "completed", "quantity", 12.0),
    }


def test_subtotals_tell_unknown_regions_from_totals(spark):
    days = [dt.date(2026, 1, 5), dt.date(2026, 2, 6), None]
    rows = [(k, "c", "p", "xy"[k % 2], ("N", None)[k % 3 == 0], days[k % 3], 0.1 * k) for k in range(24)]
    found = marts.revenue_subtotals(spark.createDataFrame(rows, SILVER)).collect()
    levels = defaultdict(list)
    for row in found:
        levels[row.level].append(row)
    assert len(levels) == 8 and len({(r.level, r.region, r.category, r.month) for r in found}) == len(found)
    assert {r.region for r in levels["region"]} == {"N", None}
    for level in levels.values():
        assert sum(r.total_orders for r in level) == 24
        assert sum(r.total_revenue for r in level) == pytest.approx(0.1 * sum(range(24)))
    assert marts.revenue_subtotals(spark.createDataFrame([], SILVER)).collect() == []
