"""Load every landing snapshot into a bronze history table partitioned by snapshot.

Each snapshot is judged on its own: one holding any number that would abort a
load is rejected whole and recorded with its reason; the others are typed by
the load rules.  All pending snapshots are handled in one distributed job
rather than a loop, and the history is written with dynamic partition
overwrite, so a snapshot's partition is replaced atomically and a restart
simply redoes the snapshots that are not there yet.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import BRONZE_COLUMNS, BRONZE_LOAD_SCHEMA
from ordermart.sources import landing

HISTORY_SCHEMA = T.StructType([*BRONZE_LOAD_SCHEMA.fields, T.StructField("snapshot", T.StringType())])
REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("untypable_fields", T.LongType()),
        T.StructField("example", T.StringType()),
        T.StructField("snapshot", T.StringType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def loaded_snapshots(spark: SparkSession, history_path: str) -> list[str]:
    """Snapshots present in the history, from its partition folders alone (no data read).

    Their number is the number of landing snapshots (one per day), not of rows.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(history_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            names.append(unquote(name[len("snapshot="):]))
    return names


def backfill(
    spark: SparkSession, landing_records: DataFrame, history_path: str, rejections_path: str, again: Collection[str] = ()
) -> DataFrame:
    """Load the snapshots not yet in the history, and those named in ``again``; returns the whole history."""
    loaded = [name for name in loaded_snapshots(spark, history_path) if name not in again]
    pending = landing_records.where(~F.col("snapshot").isin(loaded)) if loaded else landing_records
    bad = (
        landing.untypable_values(pending)
        .groupBy("snapshot")
        .agg(
            F.count(F.lit(1)).alias("untypable_fields"),
            F.min(F.concat_ws("=", "column_name", "value")).alias("example"),
        )
        .select(
            F.lit("untypable number").alias("reason"), "untypable_fields", "example", "snapshot"
        )
    )
    records = landing.parsed_records(pending).where(F.col("field_count") == 9)
    good = records.join(bad.select("snapshot"), "snapshot", "left_anti")
    typed = landing.type_fields(good).select(*BRONZE_COLUMNS, "snapshot")
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(history_path)
    )
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(rejections_path)
    )
    history = _read_or_empty(spark, history_path, HISTORY_SCHEMA)
    return history.select("snapshot", *BRONZE_COLUMNS)


def rejected_snapshots(spark: SparkSession, rejections_path: str) -> DataFrame:
    return _read_or_empty(spark, rejections_path, REJECTION_SCHEMA)
