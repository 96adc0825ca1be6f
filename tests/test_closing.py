"""Daily closing against a plain loop over the changes, which are made up for the test."""

import datetime as dt
import tempfile
from random import Random

import pytest

from ordermart import jobs
from ordermart.streaming import closing
from ordermart.streaming.sinks import read_batches
from ordermart.streaming.sources import stream_table
from tests.compare import assert_same

CHANGES = (
    "change_no long, arrived_at timestamp_ntz, order_id long, deleted boolean, customer_name string, product string, "
    "category string, quantity int, unit_price double, region string, status string, order_date string"
)
START = dt.datetime(2026, 4, 1)


def looped(changes):
    def totals(day, before=None):
        newest = {}
        for c in sorted(changes, key=lambda c: c[0]):
            if before is None or c[1] < before:
                newest[c[2]] = c
        counted = [c for c in newest.values() if not c[3] and c[8] is not None and c[11] and c[11][:10] == str(day.date())]
        return len(counted), sum(c[7] * c[8] for c in counted)

    days = [START + dt.timedelta(days=k) for k in range(12)]
    rows = {(day.date(), *totals(day, day + dt.timedelta(days=3)), *totals(day)) for day in days}
    return {row for row in rows if row[1] or row[3]}


def made_up_changes():
    random, changes = Random(5), []
    for number in range(600):
        # One order gets a third of the changes; some arrive days late, some at a closing moment.
        arrived = START + dt.timedelta(hours=number // 3 + random.choice([0, 0, 0, 24, 120]))
        order = 1 if number % 3 == 0 else random.randrange(2, 150)
        deleted = random.random() < 0.1
        day = START + dt.timedelta(days=random.randrange(-1, 10))
        values = (None,) * 8 if deleted else ("A", "Rake", "Tools", random.randrange(1, 4), random.choice([None, 0.5, 2.25]), "North", "pending", str(day))
        changes.append((number, arrived, order, deleted, *values))
    changes += changes[::50]
    return sorted(changes, key=lambda c: c[1])


def run(spark, source, state):
    stream = stream_table(spark, source, "order_changes", max_files_per_trigger=1)
    closing.start_daily_closing(stream, f"{state}/days", f"{state}/checkpoint").awaitTermination()


def test_closed_days_stay_and_corrections_explain_the_rest(spark):
    changes = made_up_changes()
    source, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    published = set()
    for part in range(4):
        rows = changes[part * 160 : (part + 1) * 160]
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(f"{source}/order_changes.parquet")
        if part != 1:  # the second part is read in one run with the third, in batches of their own
            run(spark, source, state)
            closed = {tuple(r) for r in read_batches(spark, f"{state}/days/closed", closing.TOTALS_SCHEMA).select("order_date", "rows", "revenue").collect()}
            assert published <= closed and len({row[0] for row in closed}) == len(closed)
            published = closed
    assert published
    found = {tuple(row) for row in closing.read_daily_totals(spark, f"{state}/days").collect()}
    assert found == looped(changes)
    corrections = {}
    for row in read_batches(spark, f"{state}/days/corrections", closing.TOTALS_SCHEMA).collect():
        orders, revenue = corrections.get(row.order_date, (0, 0))
        corrections[row.order_date] = orders + row.rows, revenue + (row.revenue or 0)
    closed_days = {row[0] for row in published}
    assert corrections
    for day, closed_orders, closed_revenue, orders, revenue in found:
        if day in closed_days:
            more = corrections.get(day, (0, 0))
            assert (closed_orders + more[0], closed_revenue + float(more[1])) == (orders, revenue)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_totals_equal_their_sql(spark, data_root, scratch, folder):
    found = jobs.stream_daily_closing(spark, f"{data_root}/{folder}", f"{scratch}/closing-{folder}")
    assert_same(found, f"{data_root}/{folder}", closing.DAILY_CLOSING_SQL)
