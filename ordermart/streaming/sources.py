"""Streaming readers over the project's Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession


def _glob_literal(name: str) -> str:
    # A one-character class turns the path into a glob that matches exactly this
    # entry, file or folder; the file stream source needs a glob (or a folder) there.
    return re.sub(r"(.)$", r"[\1]", name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a stream; new files appended there are picked up."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{_glob_literal(name + '.parquet')}")
