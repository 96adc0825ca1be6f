"""Causes of a change in revenue, on orders made up for the test and against their SQL."""

import datetime as dt

import pytest

from ordermart import jobs
from ordermart.plans import revenue_change
from tests.compare import assert_same

SILVER = "product string, quantity int, order_date date, total_amount double"


def test_each_cause_by_hand(spark):
    january, march, april = dt.date(2026, 1, 9), dt.date(2026, 3, 1), dt.date(2026, 4, 30)
    rows = [
        ("rake", 2, january, 20.0), ("hose", 1, january, 7.5), (None, 1, january, 1.0),
        ("rake", 1, march, 12.0), ("rake", 2, march, 24.0), (None, 3, march, 3.0), ("pot", 4, march, 2.0),
        ("pot", 4, april, 2.0), ("rake", 9, None, 99.0),
    ]
    found = {tuple(row) for row in revenue_change.revenue_change_drivers(spark.createDataFrame(rows, SILVER)).collect()}
    first = dt.date(2026, 1, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert found == {
        # One rake more at 10.00 and two more of no name at 1.00; three rakes at 2.00 more each.
        (first[1], first[0], 12.5, 2.0, -7.5, 12.0, 6.0),
        (first[2], first[1], -39.0, 0.0, -39.0, 0.0, 0.0),
    }
    assert revenue_change.revenue_change_drivers(spark.createDataFrame([], SILVER)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_causes_equal_their_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(jobs.revenue_change_drivers(spark, path), path, revenue_change.REVENUE_CHANGE_DRIVERS_SQL)
