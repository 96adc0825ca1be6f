"""Take a customer's name out of the landed snapshots and of all that is built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.csvtext import csv_fields, raw_fields
from ordermart.functions.text import normal_name, normal_text
from ordermart.operators.materialize import discard, materialize
from ordermart.operators.publish import Release, overwrite_old_versions, publish_tables, published_relations
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.refresh import stage_models
from ordermart.session import ship_package
from ordermart.sources import landing

ERASED = "erased"


def spellings_of(customers: DataFrame, names: Sequence[str]) -> DataFrame:
    """The distinct values of ``customers`` (one column, customer) that hold one of ``names``,
    whatever their case, outer white space and Unicode composition."""
    wanted = [normal_text(name) for name in names]
    if not all(wanted):
        raise ValueError("a blank name would erase every customer")
    ship_package(customers.sparkSession)
    found = customers.where(F.col("customer") != ERASED).distinct().withColumn("normal", normal_name(F.col("customer")))
    return found.where(F.exists(F.array(*map(F.lit, wanted)), lambda name: F.col("normal").contains(name))).select("customer")


def _customer() -> Column:
    return F.when(F.col("record_no") > 0, F.get(csv_fields(F.col("text")), F.lit(1)))


def erase_from_records(records: DataFrame, spellings: DataFrame) -> DataFrame:
    """Landing records with the second field replaced by ``erased``, quotes included, where it is
    one of ``spellings``; headers and all other characters stay.  ``erased`` tells where."""
    known = broadcast_if_small(spellings.withColumn("found", F.lit(True)))
    marked = records.withColumn("customer", _customer()).join(known, "customer", "left")
    fields = F.transform(raw_fields(F.col("text")), lambda field, k: F.when(k == 1, ERASED).otherwise(field))
    return marked.select(
        "snapshot",
        "part_file",
        "record_no",
        F.when(F.col("found"), F.array_join(fields, ",")).otherwise(F.col("text")).alias("text"),
        F.col("found").isNotNull().alias("erased"),
    )


def erase_customer(spark: SparkSession, records: DataFrame, names: Sequence[str], database: str) -> DataFrame:
    """Publish ``landing_records`` without ``names`` and rebuild bronze, silver and the marts from it.

    Other relations of ``database`` with a column customer_name are kept with the name replaced.
    Every stored version of all these relations is overwritten, so none holds the name any more.
    Returns the published records.
    """
    spellings = materialize(spellings_of(records.select(_customer().alias("customer")), names), "spellings")
    try:
        with Release(spark, database) as release:
            stored = release.stage("landing_records", erase_from_records(records, spellings))
            stage_models(release, release.stage("bronze_orders", landing.load_snapshot(stored)))
    finally:
        discard(spellings)
    rebuilt = list(release.views)
    others = {}
    for name in published_relations(spark, database):
        table = spark.table(f"`{database}`.`{name}`")
        if name not in rebuilt and "customer_name" in table.columns:
            held = spellings_of(table.select(F.col("customer_name").alias("customer")), names)
            known = broadcast_if_small(held.withColumn("found", F.lit(True)))
            marked = table.join(known, table["customer_name"] == known["customer"], "left")
            kept = F.when(F.col("found"), ERASED).otherwise(F.col("customer_name"))
            others[name] = marked.select(*[kept.alias(c) if c == "customer_name" else table[c] for c in table.columns])
    if others:
        publish_tables(spark, others, database)
    overwrite_old_versions(spark, [*rebuilt, *others], database)
    return spark.table(release.views["landing_records"])


def snapshots_with_erasures(records: DataFrame) -> list[str]:
    """Names of the snapshots in which something was erased; there is one snapshot a day."""
    return [row.snapshot for row in records.where("erased").select("snapshot").distinct().collect()]
