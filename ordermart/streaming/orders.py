"""Streaming silver: deduplication that keeps the fixed survivor as copies arrive,
and the marts kept current from it.

Each micro-batch is first cut to its best copy of every order.  Against the survivors so far,
which the change log holds, that gives the batch's changes: a new survivor (sign +1) and, where
it replaces one, the retraction of that (sign -1).  The change log is all that is kept of the
orders: the deduplicated table and the streamed marts are derived from signed rows, so a late
winner replaces an earlier copy's contribution exactly (money is summed as a decimal, so a
retraction cancels to zero).

Each batch's changes are written as that batch's partition, replacing any
earlier attempt, and the change-log lookup reads only earlier batches, so a
replayed batch produces the same changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import day_of_text, month_of
from ordermart.functions.numbers import MONEY, exact_money
from ordermart.functions.predicates import is_valid_order
from ordermart.operators.dedup import keep_first_per_key
from ordermart.operators.materialize import discard, materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SURVIVOR_ORDER
from ordermart.streaming.sinks import read_batches, read_latest_batch, write_batch


def _changes_for_batch(best: DataFrame, log: DataFrame) -> DataFrame:
    """Signed changes that ``best``, one row for each order of a batch, makes to the survivors in ``log``."""
    keys = broadcast_if_small(best.select(F.col("order_id").alias("__k")))
    latest = Window.partitionBy("order_id").orderBy(F.desc("batch_id"))
    previous = (
        log.where(F.col("sign") == 1)
        .join(keys, F.col("order_id").eqNullSafe(F.col("__k")), "left_semi")
        .withColumn("__latest", F.row_number().over(latest))
        .where(F.col("__latest") == 1)
    )
    # At most two rows for each order: its survivor so far, which wins a tie, and its copy in this batch.
    both = previous.select(*BRONZE_COLUMNS, F.lit(False).alias("__new")).unionByName(best.withColumn("__new", F.lit(True)))
    in_order = Window.partitionBy("order_id").orderBy(*[F.asc_nulls_last(c) for c in SURVIVOR_ORDER], "__new")
    changed = both.withColumn("__changed", F.first("__new").over(in_order)).where("__changed")
    return changed.select(*BRONZE_COLUMNS, F.when(F.col("__new"), 1).otherwise(-1).alias("sign"))


# Marts the stream keeps current, by name: their group keys.
STREAMED_MARTS = {
    "revenue_by_region": lambda: [F.col("region"), month_of(day_of_text(F.col("order_date"))).alias("date")],
    "customer_totals": lambda: [F.col("customer_name")],
}


MART_KEY_TYPES = {"revenue_by_region": "region string, date date", "customer_totals": "customer_name string"}


# What a streamed mart stores of every group.  Revenue is an exact decimal, to which the amounts
# that no decimal holds are added on reading: finite ones as a double sum, the others by count,
# because a NaN or an infinity could not be taken back out of a sum.
MART_SUMS = (
    f"rows long, total_orders long, revenue {MONEY}, "
    "wide_rows long, wide_revenue double, nan_rows long, plus_infinity_rows long, minus_infinity_rows long"
)
# Amounts from here on count as too wide, so that no decimal total overflows.
WIDE = 1e15
INFINITY = float("inf")


def signed_sums(changes: DataFrame, keys) -> DataFrame:
    """Per group: the signed sums of a set of changes."""
    amount = (F.col("quantity") * F.col("unit_price")).cast("double")
    exact = F.when(F.abs(amount) < WIDE, exact_money(amount))
    wide = exact.isNull() & (F.abs(amount) < INFINITY)

    def signed(value: Column) -> Column:
        return F.sum(F.when(F.col("sign") > 0, value).otherwise(-value))

    def rows(condition: Column) -> Column:
        return signed(condition.cast("bigint"))

    return changes.groupBy(*keys).agg(
        rows(F.lit(True)).alias("rows"),
        rows(F.col("order_id").isNotNull()).alias("total_orders"),
        signed(exact).cast(MONEY).alias("revenue"),
        rows(wide).alias("wide_rows"),
        signed(F.when(wide, amount)).alias("wide_revenue"),
        rows(F.isnan(amount)).alias("nan_rows"),
        rows(amount == INFINITY).alias("plus_infinity_rows"),
        rows(amount == -INFINITY).alias("minus_infinity_rows"),
    )


def net_revenue() -> Column:
    plus, minus = F.col("plus_infinity_rows") > 0, F.col("minus_infinity_rows") > 0
    finite = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) + F.when(F.col("wide_rows") > 0, F.col("wide_revenue")).otherwise(0.0)
    return (
        F.when((F.col("nan_rows") > 0) | (plus & minus), float("nan")).when(plus, INFINITY).when(minus, -INFINITY).otherwise(finite)
    )


def _mart_schema(name: str) -> str:
    return f"{MART_KEY_TYPES[name]}, {MART_SUMS}"


def _update_mart(spark: SparkSession, changes: DataFrame, name: str, mart_path: str, batch_id: int) -> None:
    """The mart after ``batch_id``: the mart after the previous batch plus this batch's
    signed delta, written as partition ``batch_id`` (small: one row per group)."""
    keys = STREAMED_MARTS[name]()
    delta = signed_sums(changes, keys)
    names = delta.columns[: len(keys)]
    written = read_batches(spark, mart_path, _mart_schema(name)).where(F.col("batch_id") < batch_id)
    prev_id = written.agg(F.max("batch_id")).first()[0]
    if prev_id is not None:
        prev = written.where(F.col("batch_id") == prev_id).drop("batch_id")
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in delta.schema.fields[len(names) :]]
        delta = prev.unionByName(delta).groupBy(*names).agg(*sums)
    write_batch(delta.where(F.col("rows") != 0), mart_path, batch_id)


def read_mart(spark: SparkSession, mart_path: str, name: str) -> DataFrame:
    """The current state of a streamed mart: the partition of the latest batch."""
    mart = read_latest_batch(spark, mart_path, _mart_schema(name))
    keys = mart.columns[: mart.columns.index("rows")]
    return mart.where(F.col("rows") > 0).select(*keys, "total_orders", net_revenue().alias("total_revenue"))


def start_survivor_stream(
    bronze_stream: DataFrame,
    changes_path: str,
    checkpoint: str,
    trigger_once: bool = True,
    mart_paths: dict[str, str] | None = None,
):
    """Start the streaming dedup; returns the running query.

    Each micro-batch's signed changes become partition ``batch_id`` of the change
    log, and every mart in ``mart_paths`` (names of :data:`STREAMED_MARTS`) gets
    its new state written as partition ``batch_id`` of its own table.
    """

    def sink(valid: DataFrame, batch_id: int) -> None:
        spark = valid.sparkSession
        best = keep_first_per_key(valid.select(*BRONZE_COLUMNS), ["order_id"], SURVIVOR_ORDER)
        log = read_changes(spark, changes_path).where(F.col("batch_id") < batch_id)
        if log.isEmpty():
            write_batch(best.withColumn("sign", F.lit(1)), changes_path, batch_id)
        else:
            # Read more than once below.
            best = materialize(best, "arrived")
            write_batch(_changes_for_batch(best, log), changes_path, batch_id)
            discard(best)
        changes = read_changes(spark, changes_path).where(F.col("batch_id") == batch_id).drop("batch_id")
        for name, path in (mart_paths or {}).items():
            _update_mart(spark, changes, name, path, batch_id)

    writer = (
        bronze_stream.where(is_valid_order())
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    return read_batches(spark, changes_path, T.StructType([*BRONZE_SCHEMA.fields, T.StructField("sign", T.IntegerType())]))


def current_survivors(changes: DataFrame) -> DataFrame:
    """The deduplicated rows: those added and not replaced in a later batch."""
    replaced = changes.where(F.col("sign") == -1).groupBy(F.col("order_id").alias("__k")).agg(F.max("batch_id").alias("__in"))
    gone = F.col("order_id").eqNullSafe(F.col("__k")) & (F.col("batch_id") < F.col("__in"))
    return changes.where(F.col("sign") == 1).join(broadcast_if_small(replaced), gone, "left_anti").select(*BRONZE_COLUMNS)
