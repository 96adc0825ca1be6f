"""Silver and the marts of every landed snapshot, side by side.

Every snapshot is a full export whose order ids mean nothing elsewhere, so each gets silver and
marts of its own.  They are tables partitioned by snapshot.  The summary is written last: only
a snapshot that stands there is complete, and a run that was stopped is made good by the next.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import is_valid_date_text, order_day_strict
from ordermart.functions.numbers import money_sum
from ordermart.functions.predicates import is_valid_order
from ordermart.operators.dedup import keep_first_per_key
from ordermart.operators.materialize import discard, materialize
from ordermart.plans.backfill import loaded_snapshots
from ordermart.plans.refresh import MARTS, ORDER_COLUMN
from ordermart.schemas import BRONZE_COLUMNS, SURVIVOR_ORDER
from ordermart.streaming.landing import typed_or_quarantined

SUMMARY_SCHEMA = "relation string, row_count long, total_orders long, total_revenue double, snapshot string"


def _store(df: DataFrame, path: str) -> None:
    """Write each snapshot's rows as its partition, in place of what an unfinished run left."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path)


def read_history(spark: SparkSession, root: str, relation: str) -> DataFrame:
    """``stg_sales`` or a mart of all snapshots, told apart by the column ``snapshot``."""
    path = f"{root}/{relation}"
    fields = [f for f in spark.read.parquet(path).schema if f.name != "snapshot"]
    return spark.read.schema(T.StructType([*fields, T.StructField("snapshot", T.StringType())])).parquet(path)


def unbuilt_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots left out for an invalid date in a row that silver would keep: how many, and one of them."""
    schema = "invalid_dates long, example string, snapshot string"
    found = spark.read.schema(schema).parquet(f"{root}/unbuilt")
    return found.where(~F.col("snapshot").isin(loaded_snapshots(spark, f"{root}/summary")))


def _summary(name: str, relation: DataFrame) -> DataFrame:
    orders = F.count("order_id") if name == "stg_sales" else F.sum(ORDER_COLUMN[name])
    revenue = money_sum("total_amount" if name == "stg_sales" else "total_revenue")
    return relation.groupBy("snapshot").agg(
        F.lit(name).alias("relation"), F.count("*").alias("row_count"), orders.alias("total_orders"), revenue.alias("total_revenue")
    )


def update_history(spark: SparkSession, landing: DataFrame, root: str, again: Collection[str] = ()) -> DataFrame:
    """Build the snapshots that ``root`` lacks, and those named in ``again``; returns
    rows, orders and revenue of every relation and snapshot.

    All new snapshots are built together.  Records holding a number that can't be typed are
    skipped.  A snapshot without rows has five rows of zeros; one with an invalid date in a kept
    row is left out (see :func:`unbuilt_snapshots`) and tried again in the next run.
    """
    done = [name for name in loaded_snapshots(spark, f"{root}/summary") if name not in again]
    pending = landing.where(~F.col("snapshot").isin(done))
    names = materialize(pending.select("snapshot").distinct(), "snapshots")
    if not names.isEmpty():
        rows = typed_or_quarantined(pending).where("typable").select("snapshot", *BRONZE_COLUMNS).where(is_valid_order())
        kept = materialize(keep_first_per_key(rows, ["snapshot", "order_id"], SURVIVOR_ORDER), "kept")
        invalid = F.col("order_date").isNotNull() & ~F.coalesce(is_valid_date_text("order_date"), F.lit(False))
        bad = kept.where(invalid).groupBy("snapshot").agg(F.count("*").alias("invalid_dates"), F.min("order_date").alias("example"))
        bad = materialize(bad, "bad")
        _store(bad, f"{root}/unbuilt")
        # One row per snapshot at most.
        sound = kept.join(F.broadcast(bad), "snapshot", "left_anti")
        silver = sound.select(
            *BRONZE_COLUMNS[:-1],
            order_day_strict("order_date").alias("order_date"),
            (F.col("quantity") * F.col("unit_price")).cast("double").alias("total_amount"),
            "snapshot",
        )
        _store(silver, f"{root}/stg_sales")
        new = F.broadcast(names.join(bad, "snapshot", "left_anti"))
        silver = read_history(spark, root, "stg_sales").join(new, "snapshot", "left_semi")
        parts = [_summary("stg_sales", silver)]
        for name, build in MARTS.items():
            _store(build(silver, ordered=False, keys=["snapshot"]), f"{root}/{name}")
            parts.append(_summary(name, read_history(spark, root, name).join(new, "snapshot", "left_semi")))
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        every = new.select("snapshot", F.explode(F.array(*map(F.lit, ORDER_COLUMN))).alias("relation"))
        _store(every.join(found, ["snapshot", "relation"], "left").na.fill(0), f"{root}/summary")
        for stored in (kept, bad):
            discard(stored)
    discard(names)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summary").select("snapshot", "relation", "row_count", "total_orders", "total_revenue")
