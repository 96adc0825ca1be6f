"""Changes to orders: in one run, in several, repeated and out of order."""

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import changes, marts
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_silver_equals_its_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(jobs.merge_order_changes(spark, path, "merged_once"), path, changes.MERGED_ORDERS_SQL)


def test_runs_may_be_split_and_repeated(spark, sf0001):
    bronze, sent = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("bronze_orders", "order_changes"))
    third = F.pmod(F.xxhash64("change_no"), F.lit(3))
    changes.rebuild_with_changes(spark, bronze, sent.where(third == 2), "merged_in_parts")
    for part in (0, 1, 0):
        found = changes.apply_changes(spark, sent.where(third == part), "merged_in_parts")
    assert_same(found, sf0001, changes.MERGED_ORDERS_SQL)
    published = spark.table("merged_in_parts.revenue_by_region").collect()
    assert sorted(map(str, published)) == sorted(map(str, marts.revenue_by_region(found, ordered=False).collect()))
