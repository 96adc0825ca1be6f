"""Drift between snapshots and the history of marts, on records made up for the tests."""

import pytest

from ordermart import jobs
from ordermart.plans import drift, history
from tests.compare import assert_same

LANDING = "snapshot string, part_file string, record_no long, text string"
HEADER = "order_id,customer_name,product,category,quantity,unit_price,region,status,order_date"


def records(snapshot, *lines, header=HEADER, part="part-00000.csv"):
    return [(snapshot, part, k, text) for k, text in enumerate([header, *lines])]


def order(order_id, product="pen", price="2.5", region="N", day="2026-01-02 10:00:00", quantity="2"):
    return f"{order_id},Ann,{product},x,{quantity},{price},{region},completed,{day}"


def test_distances_of_none_all_and_half(spark):
    rows = [
        *records("a.csv", order(1, "pen"), order(2, "ink")),
        *records("b.csv"),
        *records("c.csv", order(1, "ink"), order(2, ""), order(3, "ink", region=""), order(4, "cup", region="")),
        *records("d.csv", "1,2,3"),
    ]
    found = {r.column_name: r for r in drift.snapshot_drift(spark.createDataFrame(rows, LANDING)).collect()}
    assert {(r.snapshot, r.previous_snapshot) for r in found.values()} == {("c.csv", "a.csv")} and len(found) == 6
    product, region, category = found["product"], found["region"], found["category"]
    assert (product.distance, product.new_values, product.vanished_values) == (0.5, ["cup"], ["pen"])
    assert (product.empty_share, product.previous_empty_share) == (0.25, 0.0)
    assert (region.distance, region.empty_share, region.new_values) == (0.5, 0.5, [])
    assert (category.distance, category.new_values, category.vanished_values) == (0.0, [], [])
    other = [*records("a.csv", order(1, "pen")), *records("b.csv", order(1, "ink"))]
    far = drift.snapshot_drift(spark.createDataFrame(other, LANDING)).where("column_name = 'product'").first()
    assert far.distance == 1.0


def test_headers_are_compared_by_name(spark):
    names = HEADER.split(",")
    rows = [
        *records("a.csv", header=f' "{names[0]}" '.replace('"', "") + "," + ",".join(names[1:]).upper()),
        *records("b.csv", header=",".join([*names[1:], names[0]])),
        *records("c.csv", header=",".join(names[:8] + ["status", "", "Day "])),
        *records("d.csv", header=""),
        ("e.csv", "part-00000.csv", 1, order(1)),
    ]
    found = {r.snapshot: (r.header_ok, r.missing, r.unexpected) for r in drift.snapshot_header_drift(spark.createDataFrame(rows, LANDING)).collect()}
    assert found["a.csv"] == (True, [], [])
    assert found["b.csv"] == (False, [], [])
    assert found["c.csv"] == (False, ["order_date"], ["", "day"])
    assert found["d.csv"] == found["e.csv"] == (False, names, [])


def test_history_adds_only_new_snapshots(spark, scratch):
    root = f"{scratch}/mart-history"
    first = [
        *records("2026-01-01.csv", order(1), order(1), order(2, "ink", quantity="-1"), order("x")),
        *records("2026-01-02.csv"),
        *records("2026-01-03.csv", order(1), order(2, day="2026-02-30")),
    ]

    def summary(rows):
        found = history.update_history(spark, spark.createDataFrame(rows, LANDING), root)
        return {(r.snapshot, r.relation): (r.row_count, r.total_orders, r.total_revenue) for r in found.collect()}

    found = summary(first)
    assert {s for s, _ in found} == {"2026-01-01.csv", "2026-01-02.csv"} and len(found) == 10
    assert {n for (s, _), n in found.items() if s == "2026-01-01.csv"} == {(1, 1, 5.0)}
    assert {n for (s, _), n in found.items() if s == "2026-01-02.csv"} == {(0, 0, 0.0)}
    assert [tuple(r) for r in history.unbuilt_snapshots(spark, root).collect()] == [(1, "2026-02-30", "2026-01-03.csv")]
    # A changed old snapshot stays as it was built; the mended one and a new one are added.
    later = [*records("2026-01-01.csv"), *records("2026-01-03.csv", order(1)), *records("7", order(5), order(6))]
    again = summary(later)
    assert found.items() <= again.items() and len(again) == 20
    assert again["7", "monthly_trends"] == (1, 2, 10.0)
    assert history.unbuilt_snapshots(spark, root).isEmpty()
    trends = history.read_history(spark, root, "monthly_trends")
    assert {r.snapshot for r in trends.collect()} == {"2026-01-01.csv", "2026-01-03.csv", "7"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marts_of_a_snapshot_are_those_of_its_rows(spark, data_root, scratch, folder):
    found = jobs.snapshot_mart_history(spark, f"{data_root}/{folder}", f"{scratch}/history-{folder}").toPandas()
    assert (found.groupby("snapshot").size() == 5).all()
    spread = found.groupby("snapshot")["total_revenue"].agg(lambda amounts: amounts.max() - amounts.min())
    assert spread.max() < 1e-6
    assert_same(jobs.snapshot_drift(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", drift.SNAPSHOT_DRIFT_SQL)
