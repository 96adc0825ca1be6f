"""Running counts of rows the silver filter rejects, per reason and order month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of_text, month_of
from ordermart.functions.predicates import is_valid_order, rejection_reasons
from ordermart.streaming.sinks import write_batch


def rejected_reason_rows(bronze_stream: DataFrame) -> DataFrame:
    """One row per (rejected bronze row, reason) with the row's order month."""
    rejected = bronze_stream.where(~F.coalesce(is_valid_order(), F.lit(False)))
    return rejected.select(
        F.explode(rejection_reasons()).alias("reason"),
        month_of(day_of_text(F.col("order_date"))).alias("month"),
    )


def start_rejected_counts(bronze_stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True):
    """Stream the counts; each micro-batch writes the whole (reason, month) table as
    its own partition, so readers of the latest batch never see a half-written one
    and a replayed batch rewrites only its own partition.

    The key space is three reasons times the months present, so complete output
    stays small; the counts themselves live in the checkpointed state store.
    """
    counts = rejected_reason_rows(bronze_stream).groupBy("reason", "month").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
