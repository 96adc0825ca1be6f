"""Runnable jobs.  Each takes a SparkSession and the folder holding the input tables
(``bronze_orders``, ``landing_records``, ``product_catalogue`` as Parquet) and returns
its result as a DataFrame.  Jobs that publish write into the catalog database
``order_marts`` unless told otherwise.
"""

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.materialize import discard, materialize
from ordermart.operators.publish import publish_table
from ordermart.plans import checks as checks_plan
from ordermart.plans import (
    affinity,
    analytics,
    backfill,
    catalogue,
    changes,
    drift,
    erasure,
    history,
    marts,
    pricing,
    quality,
    recommendations,
    recovery,
    refresh,
    retention,
    revenue_change,
    silver,
    synthetic,
)
from ordermart.session import DEFAULT_DATABASE, shared_dir
from ordermart.sources import csv_snapshot, jdbc
from ordermart.sources import landing as landing_src
from ordermart.sources.tables import read_bronze, read_catalogue, read_landing, read_table
from ordermart.streaming import orders as stream_orders
from ordermart.streaming.closing import read_daily_totals, start_daily_closing
from ordermart.streaming.landing import HISTORY_SCHEMA, QUARANTINE_SCHEMA, start_landing_ingest
from ordermart.streaming.rejections import start_rejected_counts
from ordermart.streaming.sessions import read_sessions, start_sessions
from ordermart.streaming.sinks import read_batches, read_latest_batch
from ordermart.streaming.sources import stream_table
from ordermart.streaming.state import open_generation


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.stg_sales(read_bronze(spark, data_dir))


# ---- silver ---------------------------------------------------------------


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows passing the silver filter (price present, quantity > 0, accepted status)."""
    return silver.valid_orders(read_bronze(spark, data_dir))


def rejected_orders(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Quarantine: the bronze rows the silver filter drops, with their reasons,
    written to the ``rejected_orders`` table."""
    view = publish_table(
        spark, "rejected_orders", silver.rejected_orders(read_bronze(spark, data_dir)), database
    )
    return spark.table(view)


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per order_id with the deterministic survivor."""
    return silver.dedup_orders(read_bronze(spark, data_dir))


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, also registered as the temporary view ``stg_sales``."""
    df = _silver(spark, data_dir)
    df.createOrReplaceTempView("stg_sales")
    return df


# ---- gold marts -----------------------------------------------------------


def _publish_mart(spark, data_dir, name, build, database) -> DataFrame:
    view = publish_table(spark, name, build(_silver(spark, data_dir), ordered=False), database)
    return marts.in_mart_order(name, spark.table(view))


def revenue_by_region(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Orders and revenue per region and month; replaces the ``revenue_by_region`` table."""
    return _publish_mart(spark, data_dir, "revenue_by_region", marts.revenue_by_region, database)


def top_products(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per product and category figures; replaces the ``top_products`` table."""
    return _publish_mart(spark, data_dir, "top_products", marts.top_products, database)


def customer_summary(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Per customer figures; replaces the ``customer_summary`` table."""
    return _publish_mart(spark, data_dir, "customer_summary", marts.customer_summary, database)


def monthly_trends(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Monthly revenue with month-over-month growth; replaces the ``monthly_trends`` table."""
    return _publish_mart(spark, data_dir, "monthly_trends", marts.monthly_trends, database)


# ---- checks ---------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null check over each bronze column: one row per NULL (column_name, order_id)."""
    return checks_plan.bronze_not_null(read_bronze(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness check of bronze order_id: each repeated value and its row count."""
    return checks_plan.bronze_unique_order_id(read_bronze(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-values check of bronze status: each unlisted value and its row count."""
    return checks_plan.bronze_accepted_status(read_bronze(spark, data_dir))


# ---- landing snapshots and the bronze load ----------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot the daily load reads (greatest name), its part files and data records."""
    return landing_src.latest_snapshot(read_landing(spark, data_dir))


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot's records split into nine raw text fields."""
    return landing_src.snapshot_records(read_landing(spark, data_dir))


def skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot's records the load drops because they lack nine fields."""
    return landing_src.skipped_records(read_landing(spark, data_dir))


def untypable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields, in every snapshot, whose text would abort a bronze load."""
    return landing_src.untypable_values(read_landing(spark, data_dir))


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots a backfill rejects whole, what is lost with them and the first value to correct."""
    return landing_src.rejected_snapshots(read_landing(spark, data_dir))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: what a load would take and what it would skip or choke on."""
    return landing_src.snapshot_inventory(read_landing(spark, data_dir))


def load_bronze_snapshot(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Daily bronze load: type the newest snapshot and replace the ``bronze_orders`` table.

    The new rows are written beside the old table and published only when complete,
    so a load that fails on a bad number leaves the previous bronze readable.
    """
    bronze = landing_src.load_snapshot(read_landing(spark, data_dir))
    return spark.table(publish_table(spark, "bronze_orders", bronze, database))


# ---- analytics over silver ----------------------------------------------------


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest silver revenue, ranked."""
    return analytics.top_customers(_silver(spark, data_dir), k)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by first-order month."""
    return analytics.customer_cohorts(_silver(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly revenue, per region and overall."""
    return analytics.running_revenue(_silver(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order-value quartiles and 95th percentile per category."""
    return analytics.order_value_percentiles(_silver(spark, data_dir))


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per status and month, with revenue shares."""
    return analytics.status_mix_by_month(_silver(spark, data_dir))


def product_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and region, ranking each product's regions."""
    return analytics.product_region_revenue(_silver(spark, data_dir))


def customer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores."""
    return analytics.customer_recency_frequency(_silver(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders priced far from their product's median price."""
    return analytics.price_outliers(_silver(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive order days per customer."""
    return analytics.repeat_purchase_gaps(_silver(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per product."""
    return analytics.product_monthly_growth(_silver(spark, data_dir))


def region_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per region."""
    return analytics.region_monthly_growth(_silver(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per category and month."""
    return analytics.category_monthly_revenue(_silver(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day total."""
    return analytics.daily_revenue(_silver(spark, data_dir))


def revenue_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of revenue and orders."""
    return analytics.revenue_share_by_region(_silver(spark, data_dir))


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: orders, units, revenue and distinct products."""
    return analytics.customer_monthly_activity(_silver(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders outside the 90 days before the load date, per month and side."""
    return analytics.late_orders(_silver(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return analytics.approx_distinct_customers_by_month(_silver(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order value per category."""
    return analytics.approx_order_value_quantiles(_silver(spark, data_dir))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least 1% of silver orders."""
    return analytics.heavy_hitter_customers(_silver(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% per-region sample of silver orders."""
    return analytics.stratified_order_sample(_silver(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose order count is unusual against the trailing 28 days."""
    return analytics.daily_volume_anomalies(_silver(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line forecast of total revenue for the next three months."""
    return analytics.monthly_revenue_forecast(marts.monthly_trends(_silver(spark, data_dir), ordered=False))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means spending segments of customers."""
    return analytics.customer_segments(_silver(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units per product from its monthly trend."""
    return analytics.product_demand_forecast(_silver(spark, data_dir))


# ---- data quality ---------------------------------------------------------------


def bronze_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per defect kind in bronze."""
    return quality.bronze_defect_profile(read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every bronze column."""
    return quality.bronze_column_profile(read_bronze(spark, data_dir))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated order ids in bronze, exact or conflicting."""
    return quality.duplicate_order_report(read_bronze(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names that differ only by case, spaces or Unicode form."""
    return quality.customer_name_variants(read_bronze(spark, data_dir))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates that are not dates, and whether they would fail silver."""
    return quality.unparseable_dates(read_bronze(spark, data_dir))


def category_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold under more than one category."""
    return quality.category_consistency(_silver(spark, data_dir))


def reconcile_silver_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether silver and the four marts agree on orders and revenue.

    Silver is written once to the shared checkpoint folder and every mart is built
    from that copy, so deduplication runs once.  The four result rows are
    computed before the copy is removed.
    """
    s = materialize(_silver(spark, data_dir), "reconcile")
    try:
        built = {name: build(s, ordered=False) for name, build in refresh.MARTS.items()}
        result = quality.reconcile_silver_marts(s, built)
        rows = result.collect()
        return spark.createDataFrame(rows, result.schema)
    finally:
        discard(s)


def customer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_summary per resolved customer: spellings that differ only by case,
    surrounding spaces or Unicode form share one stable customer_id."""
    return quality.resolve_customers(_silver(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row scored by how unusual its price, quantity and date are."""
    return quality.order_anomaly_scores(read_bronze(spark, data_dir))


# ---- catalogue ------------------------------------------------------------------


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders with their catalogue category and list price."""
    return catalogue.enrich_products(_silver(spark, data_dir), read_catalogue(spark, data_dir))


def price_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How silver prices deviate from catalogue list prices, per product."""
    return catalogue.price_deviation_report(_silver(spark, data_dir), read_catalogue(spark, data_dir))


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue problems and silver products missing from it."""
    return catalogue.catalogue_gaps(read_catalogue(spark, data_dir), _silver(spark, data_dir))


# ---- publishing and the daily run -----------------------------------------------


# Version of the layout of stateful jobs' folders (stream checkpoints, change logs,
# histories).  It is part of every state path, so state written by an older layout
# is never resumed by code that reads a different one.
STATE_LAYOUT = "v7"


def _source_key(path: str) -> str:
    """A short stable key for an input location, so each source keeps its own state."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def check_suite(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, on_failure: str = "record"
) -> DataFrame:
    """The twelve checks over silver and the four marts built from bronze; writes the
    ``check_report`` table and records a failed check in ``refresh_runs``
    (``on_failure="raise"`` raises instead, after writing the report).

    Silver and the marts are written once to the shared folder, so each check scans
    stored columns instead of building them again; the copies are removed after the
    report is written."""
    s = materialize(_silver(spark, data_dir), "stg_sales")
    relations = {"stg_sales": s}
    relations |= {name: materialize(build(s, ordered=False), name) for name, build in refresh.MARTS.items()}
    try:
        return refresh.run_check_suite(spark, relations, database, on_failure)
    finally:
        for stored in relations.values():
            discard(stored)


def publish_marts(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rebuild silver and the four marts from bronze and publish them together."""
    return refresh.publish_marts(spark, read_bronze(spark, data_dir), database)


def daily_refresh(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, on_failure: str = "record"
) -> DataFrame:
    """Newest landing snapshot to bronze, silver, marts and the check report."""
    return refresh.daily_refresh(spark, read_landing(spark, data_dir), database, on_failure)


def refresh_landing_folder(
    spark: SparkSession, landing_dir: str, database: str = DEFAULT_DATABASE, on_failure: str = "record"
) -> DataFrame:
    """The daily run over a folder of dated CSV snapshots (the newest name is loaded)."""
    return refresh.daily_refresh_from_folder(spark, landing_dir, database, on_failure)


# ---- files, databases and generated data ------------------------------------------

EXPORT_DAY = dt.date(2026, 3, 31)


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None, day: dt.date = EXPORT_DAY
) -> DataFrame:
    """Write bronze as the dated CSV snapshot ``orders_raw_<day>.csv`` and read it back
    by the load rules (order_id as BIGINT).  The landing folder defaults to one per
    source under the shared checkpoint folder."""
    landing_dir = landing_dir or shared_dir(spark, "landing", _source_key(data_dir))
    path = csv_snapshot.write_snapshot(read_bronze(spark, data_dir), landing_dir, day)
    return csv_snapshot.read_snapshot(spark, path, order_id_type="bigint")


def _bronze_size(spark: SparkSession, data_dir: str) -> int:
    """Rows of the current bronze table (answered from Parquet footers)."""
    return read_bronze(spark, data_dir).count()


def synthetic_orders(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42
) -> DataFrame:
    """A seeded stand-in order table drawn from the product catalogue; by default as
    many orders as the current bronze table holds, so load runs match production volume."""
    n = _bronze_size(spark, data_dir) if n is None else n
    return synthetic.synthetic_orders(spark, read_catalogue(spark, data_dir), n, seed)


def write_test_snapshot(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    n: int | None = None,
    seed: int = 42,
    as_of: dt.datetime = dt.datetime(2026, 3, 31, 12, 0, 0),
) -> DataFrame:
    """Generate stand-in orders (by default as many as bronze holds) and land them as
    the snapshot of ``as_of``'s date; returns the snapshot read back by the load rules."""
    n = _bronze_size(spark, data_dir) if n is None else n
    landing_dir = landing_dir or shared_dir(spark, "generated", _source_key(data_dir))
    orders = synthetic.synthetic_orders(spark, read_catalogue(spark, data_dir), n, seed, as_of)
    path = csv_snapshot.write_snapshot(orders, landing_dir, as_of.date())
    return csv_snapshot.read_snapshot(spark, path)


def inject_defects(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Plant the three defects into the valid bronze rows at the default rates."""
    return synthetic.inject_defects(silver.valid_orders(read_bronze(spark, data_dir)), seed)


def inject_duplicates(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Bronze plus exact copies of the k rows with the largest order ids."""
    return synthetic.inject_duplicates(read_bronze(spark, data_dir), k)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str = "jdbc:derby:memory:ordermart;create=true",
    driver: str = DERBY_DRIVER,
    table: str = "BRONZE_ORDERS",
) -> DataFrame:
    """Copy bronze into a database table (replaced in one transaction) and read it back
    in parallel order_id ranges.  The default database is an in-process Derby one."""
    return jdbc.roundtrip(spark, read_bronze(spark, data_dir), url, table, driver)


def backfill_snapshot_history(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Load every landing snapshot into a bronze history partitioned by snapshot,
    rejecting whole snapshots that hold untypable numbers; snapshots already in the
    history are skipped.  The history defaults to one per source in the shared folder."""
    root = history_dir or shared_dir(spark, "history", STATE_LAYOUT, _source_key(data_dir))
    return backfill.backfill(
        spark, read_landing(spark, data_dir), f"{root}/bronze_history", f"{root}/rejected_snapshots"
    )


def snapshot_mart_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Silver and the four marts of every landed snapshot, kept side by side; returns their
    sizes and totals.  Snapshots built earlier are left as they were.  The history defaults to
    one per source in the shared folder; ``plans.history`` reads its tables."""
    root = history_dir or shared_dir(spark, "mart_history", STATE_LAYOUT, _source_key(data_dir))
    return history.update_history(spark, read_landing(spark, data_dir), root)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each snapshot's mix of values differs from that of the one before."""
    return drift.snapshot_drift(read_landing(spark, data_dir))


def snapshot_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part files whose header is not the expected one, and what differs."""
    return drift.snapshot_header_drift(read_landing(spark, data_dir))


def recover_rejected_orders(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rejected orders that can be mended, written to the ``recovered_orders`` table."""
    found = recovery.recovered_orders(read_bronze(spark, data_dir), read_catalogue(spark, data_dir))
    return spark.table(publish_table(spark, "recovered_orders", found, database))


def erase_customer(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("Marvessa Trading Group",),
    database: str = DEFAULT_DATABASE,
    history_dir: str | None = None,
    mart_history_dir: str | None = None,
) -> DataFrame:
    """Every landing record with the customers ``names`` erased, as published in ``landing_records``;
    bronze, silver and the marts are rebuilt from it and no earlier version is left.

    Histories of snapshots that were built in folders of their own are given by
    ``history_dir`` and ``mart_history_dir``; their snapshots that held a name are built again.
    The files in ``data_dir`` are only read: replace them by the published records."""
    records = erasure.erase_customer(spark, read_landing(spark, data_dir), names, database)
    again = erasure.snapshots_with_erasures(records) if history_dir or mart_history_dir else []
    if history_dir:
        backfill.backfill(spark, records, f"{history_dir}/bronze_history", f"{history_dir}/rejected_snapshots", again)
    if mart_history_dir:
        history.update_history(spark, records, mart_history_dir, again)
    return records


# Kept apart from the daily refresh, which would replace it by the last load alone.
LIVE_DATABASE = "order_marts_live"


def merge_order_changes(spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE) -> DataFrame:
    """Silver with all changes to orders since the load, published with its marts.  Further
    changes are added by ``plans.changes.apply_changes``."""
    return changes.rebuild_with_changes(spark, read_bronze(spark, data_dir), read_table(spark, data_dir, "order_changes"), database)


# ---- customers and prices -----------------------------------------------------------


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought by the same customers, with their lift."""
    return affinity.product_affinity(_silver(spark, data_dir))


def customer_repurchase_probability(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """How likely each customer is to order within 30 days of ``as_of``."""
    stored = materialize(_silver(spark, data_dir).select("customer_name", "order_date"), "orders")
    return retention.repurchase_probability(stored, as_of)


def product_recommendations(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Ten products for each customer that they haven't bought by ``as_of`` and are likely to buy."""
    stored = materialize(_silver(spark, data_dir).select("customer_name", "product", "order_date"), "orders")
    return recommendations.product_recommendations(stored, as_of)


def order_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list price in force at the moment of each order."""
    orders = silver.dedup_orders(read_bronze(spark, data_dir))
    return pricing.order_list_prices(orders, read_table(spark, data_dir, "price_changes"))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region, category and month with all subtotals."""
    return marts.revenue_subtotals(_silver(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue by products gained and lost, units sold and prices."""
    return revenue_change.revenue_change_drivers(_silver(spark, data_dir))


# ---- streaming --------------------------------------------------------------------


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_dirs(spark: SparkSession, data_dir: str, name: str, state_dir: str | None, table: str = "bronze_orders") -> str:
    """The stream's state folder; a replaced input file starts a new one."""
    # State grows with the orders: it belongs on the executors' disks, not on their heaps.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = state_dir or shared_dir(spark, "streams", name, STATE_LAYOUT, _source_key(data_dir))
    return open_generation(spark, root, f"{data_dir.rstrip('/')}/{table}.parquet")


def _run_survivor_stream(spark, data_dir, state_dir):
    root = _stream_dirs(spark, data_dir, "silver", state_dir)
    query = stream_orders.start_survivor_stream(
        stream_table(spark, data_dir, "bronze_orders"),
        f"{root}/changes",
        f"{root}/checkpoint",
        mart_paths={name: f"{root}/{name}" for name in stream_orders.STREAMED_MARTS},
    )
    query.awaitTermination()
    return root


def stream_dedup_orders(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed deduplication of bronze: the current survivor of every order_id."""
    root = _run_survivor_stream(spark, data_dir, state_dir)
    return stream_orders.current_survivors(stream_orders.read_changes(spark, f"{root}/changes"))


def stream_revenue_by_region_month(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """revenue_by_region kept current from streamed bronze: its table is rewritten after
    every micro-batch from the previous state and the batch's signed changes."""
    root = _run_survivor_stream(spark, data_dir, state_dir)
    return stream_orders.read_mart(spark, f"{root}/revenue_by_region", "revenue_by_region")


def stream_customer_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-customer order and revenue totals kept current from streamed bronze, updated
    after every micro-batch."""
    root = _run_survivor_stream(spark, data_dir, state_dir)
    return stream_orders.read_mart(spark, f"{root}/customer_totals", "customer_totals")


def stream_rejected_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count of rejected bronze rows per reason and order month."""
    root = _stream_dirs(spark, data_dir, "rejections", state_dir)
    start_rejected_counts(
        stream_table(spark, data_dir, "bronze_orders"), f"{root}/counts", f"{root}/checkpoint"
    ).awaitTermination()
    return read_latest_batch(spark, f"{root}/counts", "reason string, month date, rows long")


def _run_landing_stream(spark: SparkSession, data_dir: str, state_dir: str | None) -> str:
    root = _stream_dirs(spark, data_dir, "landing", state_dir, "landing_records")
    start_landing_ingest(
        stream_table(spark, data_dir, "landing_records"),
        f"{root}/history",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    ).awaitTermination()
    return root


def stream_landing_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Landing records ingested as a stream into an append-only typed bronze history."""
    root = _run_landing_stream(spark, data_dir, state_dir)
    return read_batches(spark, f"{root}/history", HISTORY_SCHEMA).drop("batch_id")


def stream_landing_ingest_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The records that the landing stream set aside because a number in them cannot be typed."""
    root = _run_landing_stream(spark, data_dir, state_dir)
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_user_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each user's visits, kept current from streamed events."""
    root = _stream_dirs(spark, data_dir, "sessions", state_dir, "events")
    start_sessions(stream_table(spark, data_dir, "events"), f"{root}/sessions", f"{root}/checkpoint").awaitTermination()
    return read_sessions(spark, f"{root}/sessions")


def stream_daily_closing(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each day's order totals as published when the day closed, beside what they are now."""
    root = _stream_dirs(spark, data_dir, "closing", state_dir, "order_changes")
    start_daily_closing(stream_table(spark, data_dir, "order_changes"), f"{root}/days", f"{root}/checkpoint").awaitTermination()
    return read_daily_totals(spark, f"{root}/days")
