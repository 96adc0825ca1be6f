"""Streamed results equal the batch ones, whatever the arrival order, micro-batch
boundaries or restarts."""

import math
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import marts, silver
from ordermart.streaming import orders as stream_orders
from ordermart.streaming.landing import HISTORY_COLUMNS, start_landing_ingest
from ordermart.streaming.rejections import rejected_reason_rows, start_rejected_counts
from ordermart.streaming.sinks import read_latest_batch
from ordermart.streaming.sources import stream_table
from ordermart.sources import landing


def _split_source(spark, bronze, parts: int) -> str:
    """Write bronze as ``parts`` files in reverse order of a hash, so copies of an
    order arrive in different micro-batches and late winners occur."""
    root = tempfile.mkdtemp(dir="/tmp")
    shuffled = bronze.withColumn("__k", F.pmod(F.xxhash64(*bronze.columns), F.lit(parts)))
    for i in range(parts):
        part = shuffled.where(F.col("__k") == i).drop("__k").coalesce(1)
        part.write.mode("append").parquet(f"{root}/bronze_orders.parquet")
    return root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run(spark, src, state):
    q = stream_orders.start_survivor_stream(
        stream_table(spark, src, "bronze_orders", max_files_per_trigger=1),
        f"{state}/changes",
        f"{state}/ck",
        mart_paths={name: f"{state}/{name}" for name in stream_orders.STREAMED_MARTS},
    )
    q.awaitTermination()
    return stream_orders.read_changes(spark, f"{state}/changes")


def test_streamed_dedup_and_marts_equal_batch(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    src = _split_source(spark, bronze, 4)
    state = tempfile.mkdtemp(dir="/tmp")
    changes = _run(spark, src, state)
    assert changes.select("batch_id").distinct().count() > 1
    _same(stream_orders.current_survivors(changes), silver.dedup_orders(bronze))

    s = silver.stg_sales(bronze)
    want = marts.revenue_by_region(s, ordered=False)
    got = stream_orders.read_mart(spark, f"{state}/revenue_by_region", "revenue_by_region")
    w = {(r.region, r.date): (r.total_orders, round(r.total_revenue, 6)) for r in want.collect()}
    g = {(r.region, r.date): (r.total_orders, round(r.total_revenue, 6)) for r in got.collect()}
    assert g == w
    want_c = {r.customer_name: (r.total_orders, round(r.total_revenue, 6)) for r in marts.customer_summary(s).collect()}
    got_c = {r.customer_name: (r.total_orders, round(r.total_revenue, 6))
             for r in stream_orders.read_mart(spark, f"{state}/customer_totals", "customer_totals").collect()}
    assert got_c == want_c

    # A restart over the same input adds nothing.
    again = _run(spark, src, state)
    _same(stream_orders.current_survivors(again), silver.dedup_orders(bronze))
    assert again.count() == changes.count()


def test_streamed_rejections_equal_batch(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    src = _split_source(spark, bronze, 3)
    state = tempfile.mkdtemp(dir="/tmp")
    for _ in range(2):  # the second run is a restart with nothing new
        start_rejected_counts(
            stream_table(spark, src, "bronze_orders", max_files_per_trigger=1), f"{state}/t", f"{state}/ck"
        ).awaitTermination()
    got = read_latest_batch(spark, f"{state}/t", "reason string, month date, rows long")
    want = rejected_reason_rows(bronze).groupBy("reason", "month").agg(F.count(F.lit(1)).alias("rows"))
    _same(got, want)


def test_landing_ingest_equals_batch_load_of_every_snapshot(spark, sf0001):
    lr = spark.read.parquet(f"{sf0001}/landing_records.parquet")
    state = tempfile.mkdtemp(dir="/tmp")
    for _ in range(2):
        start_landing_ingest(
            stream_table(spark, sf0001, "landing_records"), f"{state}/h", f"{state}/q", f"{state}/ck"
        ).awaitTermination()
    history = spark.read.parquet(f"{state}/h").select(*HISTORY_COLUMNS)
    untypable = landing.untypable_values(lr).select("snapshot", "part_file", "record_no").distinct()
    nine = (
        landing.parsed_records(lr).where(F.col("field_count") == 9)
        .join(untypable, ["snapshot", "part_file", "record_no"], "left_anti")
    )
    want = landing.type_fields(nine).select(*HISTORY_COLUMNS)
    _same(history, want)
    quarantined = spark.read.parquet(f"{state}/q")
    assert quarantined.count() == untypable.count()


def test_streamed_mart_tables_follow_every_batch(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    src = _split_source(spark, bronze, 3)
    state = tempfile.mkdtemp(dir="/tmp")
    marts_at = {n: f"{state}/{n}" for n in stream_orders.STREAMED_MARTS}
    for _ in range(2):  # the second run is a restart with nothing new
        stream_orders.start_survivor_stream(
            stream_table(spark, src, "bronze_orders", max_files_per_trigger=1),
            f"{state}/changes", f"{state}/ck", mart_paths=marts_at,
        ).awaitTermination()
    assert spark.read.parquet(marts_at["revenue_by_region"]).select("batch_id").distinct().count() == 3
    s = silver.stg_sales(bronze)
    want = {(r.region, r.date): (r.total_orders, round(r.total_revenue, 6))
            for r in marts.revenue_by_region(s, ordered=False).collect()}
    got = {(r.region, r.date): (r.total_orders, round(r.total_revenue, 6))
           for r in stream_orders.read_mart(spark, marts_at["revenue_by_region"], "revenue_by_region").collect()}
    assert got == want
    want_c = {r.customer_name: (r.total_orders, round(r.total_revenue, 6)) for r in marts.customer_summary(s).collect()}
    got_c = {r.customer_name: (r.total_orders, round(r.total_revenue, 6))
             for r in stream_orders.read_mart(spark, marts_at["customer_totals"], "customer_totals").collect()}
    assert got_c == want_c


def _orders(spark, rows):
    columns = "order_id long, customer_name string, product string, category string, quantity int, unit_price double, region string, status string, order_date string"
    return spark.createDataFrame([(i, "Ann", "Lamp", "Home", 1, price, "Hills", status, "2026-01-01") for i, price, status in rows], columns)


def test_streams_follow_a_replaced_input_and_continue_an_appended_one(spark):
    src, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    path = f"{src}/bronze_orders.parquet"

    def ids():
        return sorted(r.order_id for r in jobs.stream_dedup_orders(spark, src, f"{state}/a").collect())

    def rejected():
        return sum(r.rows for r in jobs.stream_rejected_counts(spark, src, f"{state}/b").collect())

    # The first batch holds no valid order at all, later ones no rejected one.
    _orders(spark, [(1, 5.0, "lost")]).coalesce(1).write.parquet(path)
    assert ids() == [] and rejected() == 1
    _orders(spark, [(2, 5.0, "completed"), (3, 5.0, "completed")]).coalesce(1).write.mode("append").parquet(path)
    assert ids() == [2, 3] and rejected() == 1
    totals = jobs.stream_customer_totals(spark, src, f"{state}/a").collect()
    assert [(r.total_orders, r.total_revenue) for r in totals] == [(2, 10.0)]
    _orders(spark, [(7, 5.0, "completed")]).coalesce(1).write.mode("overwrite").parquet(path)
    assert ids() == [7] and rejected() == 0


def test_streamed_orders_are_kept_once(spark):
    src, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Made-up orders whose names don't compress.
    name = F.concat(*[F.sha2(F.concat(F.col("order_id"), F.lit(k)), 512) for k in range(8)])
    orders = _orders(spark, [(k, 5.0, "completed") for k in range(2000)]).withColumn("customer_name", name)
    orders.coalesce(1).write.parquet(f"{src}/bronze_orders.parquet")
    root = jobs._run_survivor_stream(spark, src, state)
    sizes = {str(p.relative_to(root)): p.stat().st_size for p in Path(root).rglob("*") if p.is_file()}
    log = sum(size for name, size in sizes.items() if name.startswith("changes/"))
    marts_and_progress = sum(sizes.values()) - log - sum(size for name, size in sizes.items() if name.startswith("customer_totals/"))
    assert log > 10 * marts_and_progress


def test_streamed_marts_hold_amounts_that_no_decimal_holds(spark):
    src, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    path = f"{src}/bronze_orders.parquet"

    def revenue():
        return jobs.stream_customer_totals(spark, src, state).first().total_revenue

    _orders(spark, [(1, 1e-9, "completed"), (2, 1e33, "completed"), (3, 2.5, "completed")]).coalesce(1).write.parquet(path)
    assert revenue() == 1e33
    # Cheaper copies of an order replace the dear ones, and their amounts leave the totals.
    _orders(spark, [(2, 1.0, "completed"), (4, float("inf"), "completed")]).coalesce(1).write.mode("append").parquet(path)
    assert revenue() == float("inf")
    _orders(spark, [(4, 1.0, "completed")]).coalesce(1).write.mode("append").parquet(path)
    assert revenue() == 4.500000001
    _orders(spark, [(5, float("nan"), "completed")]).coalesce(1).write.mode("append").parquet(path)
    assert math.isnan(revenue())


def test_quarantine_holds_what_the_history_does_not(spark, sf0001):
    state = tempfile.mkdtemp(dir="/tmp")
    bad = jobs.stream_landing_ingest_quarantine(spark, sf0001, state)
    good = jobs.stream_landing_ingest(spark, sf0001, state)
    records = landing.parsed_records(spark.read.parquet(f"{sf0001}/landing_records.parquet")).where("field_count = 9")
    assert bad.where("size(bad_columns) = 0").isEmpty() and not bad.isEmpty()
    assert bad.count() + good.count() == records.count()
