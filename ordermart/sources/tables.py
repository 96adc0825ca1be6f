"""Readers for the project's Parquet tables, addressed by a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import BRONZE_TABLE, CATALOGUE_TABLE, LANDING_TABLE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BRONZE_TABLE)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOGUE_TABLE)
