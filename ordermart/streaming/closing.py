"""Daily totals that are closed once and corrected openly.

Orders go on changing after their day.  A day's totals are published when it closes, two full
days after its end, and never change again; whatever alters the day later becomes a correction.

An order counts as its version with the highest number.  So a version is in force from its
arrival until a newer one arrives, and a day's closed totals are those of the versions in force
at its closing moment.  Each batch recomputes the orders it touches, before and after its
changes, and stores the difference by day.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of_text
from ordermart.functions.predicates import is_valid_order
from ordermart.operators.sizing import broadcast_if_small
from ordermart.streaming.orders import MART_SUMS, net_revenue, signed_sums
from ordermart.streaming.sinks import read_batches, write_batch

FIRST_DAY = dt.date(2026, 4, 1)
# From the start of a day to its closing moment.
DAYS_TO_CLOSE = 3
VERSIONS_SCHEMA = "order_id long, change_no long, arrived_at timestamp_ntz, order_date date, quantity int, unit_price double"
TOTALS_SCHEMA = f"order_date date, {MART_SUMS}"
SUMS = [part.split()[0] for part in MART_SUMS.split(", ")]


def order_versions(changes: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Changes as versions of orders; order_date is NULL where the version counts on no day."""
    counts = ~F.col("deleted") & is_valid_order()
    day = day_of_text("order_date")
    return changes.select(
        "order_id", "change_no", "arrived_at", F.when(counts & (day >= first_day), day).alias("order_date"), "quantity", "unit_price"
    )


def counted_versions(versions: DataFrame) -> DataFrame:
    """The versions that count on their day: ``figure`` is 'closed' for those in force when the day
    closes and 'total' for the newest of all.  Copies of a version count once."""
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("change_no"), F.asc_nulls_last("arrived_at"))
    replaced = F.min("arrived_at").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    closes = F.date_add("order_date", DAYS_TO_CLOSE).cast("timestamp_ntz")
    ranked = versions.withColumn("replaced", replaced).withColumn("rank", F.row_number().over(newest_first))
    in_force = (F.col("arrived_at") < closes) & F.coalesce(F.col("replaced") >= closes, F.lit(True))
    figures = F.array_compact(F.array(F.when(in_force, "closed"), F.when(F.col("rank") == 1, "total")))
    return ranked.where("order_date IS NOT NULL").withColumn("figure", F.explode(figures)).drop("replaced", "rank")


def _summed(signed: DataFrame, *keys: str) -> DataFrame:
    """Sums of rows that hold sums already, each with its sign; groups that come to nothing are left out."""
    types = {f.name: f.dataType for f in signed.schema.fields}
    sums = signed.groupBy(*keys).agg(*[F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).cast(types[c]).alias(c) for c in SUMS])
    return sums.where(" OR ".join(f"{c} <> 0" for c in SUMS))


def _close_days(spark: SparkSession, path: str, batch_id: int) -> None:
    """Append the totals of the days that close with this batch, then what it changed on closed days."""
    last = read_batches(spark, f"{path}/versions", VERSIONS_SCHEMA).where(F.col("batch_id") <= batch_id)
    last_day = last.agg(F.date_sub(F.to_date(F.max("arrived_at")), DAYS_TO_CLOSE)).first()[0]
    if last_day is None:
        return
    plus, minus = F.lit(1).alias("sign"), F.lit(-1).alias("sign")
    moved = read_batches(spark, f"{path}/movements", f"figure string, {TOTALS_SCHEMA}")
    moved = moved.where((F.col("batch_id") <= batch_id) & (F.col("order_date") <= last_day))
    closed = read_batches(spark, f"{path}/closed", TOTALS_SCHEMA)
    open_days = moved.join(closed.where(F.col("batch_id") < batch_id).select("order_date"), "order_date", "left_anti")
    # A day without orders in time closes with zeros once it gets a late one.
    in_time = [F.sum(F.when(F.col("figure") == "closed", F.col(c)).otherwise(0)).cast(moved.schema[c].dataType).alias(c) for c in SUMS]
    write_batch(open_days.groupBy("order_date").agg(*in_time), f"{path}/closed", batch_id)

    closed = read_batches(spark, f"{path}/closed", TOTALS_SCHEMA).where(F.col("batch_id") <= batch_id)
    corrected = read_batches(spark, f"{path}/corrections", TOTALS_SCHEMA).where(F.col("batch_id") < batch_id)
    parts = moved.where("figure = 'total'").select("order_date", *SUMS, plus)
    for published in (closed, corrected):
        parts = parts.unionByName(published.select("order_date", *SUMS, minus))
    write_batch(_summed(parts, "order_date"), f"{path}/corrections", batch_id)


def start_daily_closing(changes: DataFrame, path: str, checkpoint: str, first_day: dt.date = FIRST_DAY, trigger_once: bool = True):
    """Stream changes to orders into the tables ``closed`` and ``corrections`` under ``path``.

    Changes are expected in the order of their arrival; one that is read after its day was closed
    becomes a correction, whenever it arrived.  Order dates that are no calendar day count nowhere.
    A batch that is run again replaces its own rows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{path}/versions", batch_id)
        versions = read_batches(spark, f"{path}/versions", VERSIONS_SCHEMA).where(F.col("batch_id") <= batch_id)
        touched = versions.where(F.col("batch_id") == batch_id).select(F.col("order_id").alias("touched")).distinct()
        known = versions.join(broadcast_if_small(touched), F.col("order_id").eqNullSafe(F.col("touched")), "left_semi")
        after = counted_versions(known).withColumn("sign", F.lit(1))
        before = counted_versions(known.where(F.col("batch_id") < batch_id)).withColumn("sign", F.lit(-1))
        write_batch(signed_sums(after.unionByName(before), ["figure", "order_date"]), f"{path}/movements", batch_id)
        _close_days(spark, path, batch_id)

    writer = order_versions(changes, first_day).writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Closed and current totals by day; days still open are shown as if they closed now."""
    moved = read_batches(spark, f"{path}/movements", f"figure string, {TOTALS_SCHEMA}").drop("batch_id")
    closed = read_batches(spark, f"{path}/closed", TOTALS_SCHEMA).drop("batch_id")
    still_open = moved.where("figure = 'closed'").join(closed.select("order_date"), "order_date", "left_anti")
    entries = moved.where("figure = 'total'").unionByName(still_open).unionByName(closed.withColumn("figure", F.lit("closed")))
    sums = _summed(entries.withColumn("sign", F.lit(1)), "order_date", "figure")
    figures = sums.select("order_date", "figure", F.col("rows").alias("orders"), net_revenue().alias("revenue"))

    def of(figure: str, column: str):
        return F.coalesce(F.max(F.when(F.col("figure") == figure, F.col(column))), F.lit(0)).alias(f"{figure}_{column}")

    columns = [of(figure, column) for figure in ("closed", "total") for column in ("orders", "revenue")]
    return figures.groupBy("order_date").agg(*columns)


# Reference SQL (DuckDB dialect) over a view named order_changes; used by the tests.
DAILY_CLOSING_SQL = """
WITH versions AS (
  SELECT order_id, change_no, arrived_at, quantity * unit_price AS amount,
         CASE WHEN NOT deleted AND unit_price IS NOT NULL AND quantity > 0 AND status IN ('completed', 'pending', 'processing')
              THEN CAST(substr(order_date, 1, 10) AS DATE) END AS day
  FROM order_changes),
days AS (SELECT DISTINCT day AS order_date FROM versions WHERE day >= DATE '2026-04-01'),
at_closing AS (
  SELECT order_date, arg_max(struct_pack(day, amount), change_no) AS v
  FROM days JOIN versions ON arrived_at < order_date + INTERVAL 3 DAY GROUP BY order_date, order_id),
at_end AS (SELECT arg_max(struct_pack(day, amount), change_no) AS v FROM versions GROUP BY order_id),
closed AS (SELECT order_date, COUNT(*) AS orders, SUM(v.amount) AS revenue FROM at_closing WHERE v.day = order_date GROUP BY 1),
total AS (SELECT v.day AS order_date, COUNT(*) AS orders, SUM(v.amount) AS revenue FROM at_end GROUP BY 1)
SELECT order_date, coalesce(c.orders, 0) AS closed_orders, coalesce(c.revenue, 0) AS closed_revenue,
       coalesce(t.orders, 0) AS total_orders, coalesce(t.revenue, 0) AS total_revenue
FROM days LEFT JOIN closed c USING (order_date) LEFT JOIN total t USING (order_date)
WHERE c.orders > 0 OR t.orders > 0
"""
