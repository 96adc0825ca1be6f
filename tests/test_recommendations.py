"""Product recommendations against a plain count of the most bought products."""

import datetime as dt
from collections import Counter, defaultdict
from random import Random

import pytest

from ordermart import jobs
from ordermart.plans.recommendations import product_recommendations

DAY = dt.date(2026, 3, 1)
ORDERS = "customer_name string, product string, order_date date"


def usual(rows, n=10):
    """What suggesting the most bought new products to everybody gives: {customer: products}."""
    own, buyers = defaultdict(set), Counter()
    for customer, product in {(c, p) for c, p, day in rows if c is not None and p is not None and day and day <= DAY}:
        own[customer].add(product)
        buyers[product] += 1
    most = sorted(buyers, key=lambda p: (-buyers[p], p))
    return {customer: [p for p in most if p not in bought][:n] for customer, bought in own.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_are_new_and_as_good_as_the_most_bought(spark, data_root, folder):
    silver = jobs.stg_sales(spark, f"{data_root}/{folder}").select("customer_name", "product", "order_date").persist()
    rows = [tuple(r) for r in silver.collect()]
    found = product_recommendations(silver, DAY).collect()
    plain = usual(rows)
    later = {(c, p) for c, p, day in rows if day and day > DAY}
    own = defaultdict(list)
    for r in sorted(found, key=lambda r: r.rank):
        own[r.customer_name].append(r.product)
        assert r.bought_later == ((r.customer_name, r.product) in later)
    assert {c: len(set(p)) for c, p in own.items()} == {c: len(p) for c, p in plain.items() if p}
    assert not {(r.customer_name, r.product) for r in found} & {(c, p) for c, p, day in rows if day and day <= DAY}
    hits = sum((c, p) in later for c, products in plain.items() for p in products)
    assert sum(r.bought_later for r in found) >= 0.8 * hits
    known = product_recommendations(silver.where(silver.order_date <= DAY), DAY).collect()
    assert {tuple(r)[:3] for r in known} == {tuple(r)[:3] for r in found}


def test_products_that_go_together_come_first(spark):
    random, rows = Random(3), []
    for k in range(400):
        group = "ab"[k % 2]
        rows += [(f"c{k}", f"{group}{i}", DAY) for i in random.sample(range(6), 4)] + [(f"c{k}", "all", DAY)]
    rows += [("new", "a0", DAY), ("late", "a0", DAY + dt.timedelta(1)), ("everything", "all", DAY), (None, "a0", DAY), ("new", None, DAY)]
    rows += [("everything", f"{g}{i}", DAY) for g in "ab" for i in range(6)]
    found = product_recommendations(spark.createDataFrame(rows, ORDERS), DAY, 6).collect()
    own = defaultdict(set)
    for r in found:
        own[r.customer_name].add(r.product)
    assert own["new"] == {"all", "a1", "a2", "a3", "a4", "a5"}
    assert "late" not in own and "everything" not in own and None not in own
    assert all({p for p in own[f"c{k}"] if p[0] == "ab"[k % 2]} == {f"{'ab'[k % 2]}{i}" for i in range(6)} - {r[1] for r in rows if r[0] == f"c{k}"} for k in range(20))
    assert product_recommendations(spark.createDataFrame([], ORDERS), DAY).collect() == []
