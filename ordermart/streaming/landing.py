"""Continuous ingest of landing records into an append-only bronze history.

Every data record of every snapshot is parsed as it arrives; typable records go
to the history, records holding a number that would abort a load go to a
quarantine with their text.  Both are written per micro-batch, idempotently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.landing import parsed_records, untypable_entries
from ordermart.streaming.sinks import write_batch

HISTORY_COLUMNS = [
    "snapshot", "part_file", "record_no", "order_id", "customer_name", "product", "category",
    "quantity", "unit_price", "region", "status", "order_date",
]
HISTORY_SCHEMA = (
    "snapshot string, part_file string, record_no long, order_id int, customer_name string, product string, "
    "category string, quantity int, unit_price double, region string, status string, order_date string"
)
QUARANTINE_SCHEMA = "snapshot string, part_file string, record_no long, text string, bad_columns array<string>"


def typed_or_quarantined(records: DataFrame) -> DataFrame:
    """Nine-field data records with typed columns and a ``typable`` flag."""
    nine = parsed_records(records).where(F.col("field_count") == 9)

    bad = F.transform(untypable_entries(), lambda entry: entry["column_name"])
    typable = F.size("bad_columns") == 0
    return nine.withColumn("bad_columns", bad).select(
        "snapshot",
        "part_file",
        "record_no",
        "text",
        "bad_columns",
        typable.alias("typable"),
        F.when(typable, F.trim("f1").cast("int")).alias("order_id"),
        F.col("f2").alias("customer_name"),
        F.col("f3").alias("product"),
        F.col("f4").alias("category"),
        F.when(typable, F.trim("f5").cast("int")).alias("quantity"),
        F.when(typable, F.trim("f6").cast("double")).alias("unit_price"),
        F.col("f7").alias("region"),
        F.col("f8").alias("status"),
        F.col("f9").alias("order_date"),
    )


def start_landing_ingest(
    landing_stream: DataFrame, history_path: str, quarantine_path: str, checkpoint: str, trigger_once: bool = True
):
    """Start the ingest; history and quarantine each get one partition per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = typed_or_quarantined(batch).persist()
        write_batch(rows.where("typable").select(*HISTORY_COLUMNS), history_path, batch_id)
        write_batch(
            rows.where("NOT typable").select("snapshot", "part_file", "record_no", "text", "bad_columns"),
            quarantine_path,
            batch_id,
        )
        rows.unpersist()

    writer = landing_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
