"""Idempotent micro-batch output: each batch owns one partition of its table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the Parquet table at ``path``.

    Dynamic partition overwrite replaces only that partition, so a batch replayed
    after a restart overwrites its earlier attempt instead of adding to it.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` with its batch_id; empty while no batch has written a row."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


def read_latest_batch(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """The partition of the highest batch_id written under ``path``, without batch_id."""
    table = read_batches(spark, path, schema)
    latest = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id").eqNullSafe(F.lit(latest))).drop("batch_id")
