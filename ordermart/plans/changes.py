"""Silver and the marts kept up to date with changed, cancelled and deleted orders.

Changes may arrive twice, late and in any order.  So the number of the newest version applied is
kept for every changed order, deleted ones included: an older version never comes back, and
applying the same changes again does nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import order_day_strict
from ordermart.functions.predicates import is_valid_order
from ordermart.operators.materialize import discard, materialize
from ordermart.operators.publish import Release
from ordermart.plans.refresh import MARTS
from ordermart.plans.silver import STG_SALES_SQL, stg_sales
from ordermart.schemas import BRONZE_COLUMNS

VERSIONS_SCHEMA = "order_id long, change_no long"


def newest_versions(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """The newest version of every changed order that is newer than the one in ``versions``."""
    row = F.struct("change_no", "deleted", *BRONZE_COLUMNS)
    newest = changes.groupBy("order_id").agg(F.max_by(row, "change_no").alias("row")).select("row.*")
    applied = versions.select("order_id", F.col("change_no").alias("applied"))
    return newest.join(applied, "order_id", "left").where("applied IS NULL OR change_no > applied").drop("applied")


def merge_changes(silver: DataFrame, newest: DataFrame) -> DataFrame:
    """``silver`` with the orders of ``newest`` replaced by these versions; an order whose version
    is deleted or fails the silver filter is absent.  Rows without order_id stay."""
    kept = newest.where(~F.col("deleted") & is_valid_order()).select(
        *BRONZE_COLUMNS[:-1],
        order_day_strict("order_date").alias("order_date"),
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("total_amount"),
    )
    return silver.join(newest.select("order_id"), "order_id", "left_anti").select(*kept.columns).unionByName(kept)


def _release(spark: SparkSession, silver: DataFrame, versions: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    newest = materialize(newest_versions(changes, versions), "newest")
    with Release(spark, database) as release:
        merged = release.stage("stg_sales", merge_changes(silver, newest))
        marks = newest.select("order_id", "change_no")
        tables = {name: build(merged, ordered=False) for name, build in MARTS.items()}
        tables["order_versions"] = versions.join(marks, "order_id", "left_anti").unionByName(marks)
        release.stage_all(tables)
    discard(newest)
    return spark.table(release.views["stg_sales"])


def rebuild_with_changes(spark: SparkSession, bronze: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    """Start ``database`` anew from a bronze load and all changes since; returns its silver."""
    return _release(spark, stg_sales(bronze), spark.createDataFrame([], VERSIONS_SCHEMA), changes, database)


def apply_changes(spark: SparkSession, changes: DataFrame, database: str) -> DataFrame:
    """Apply more changes to what ``database`` holds; returns its silver.

    Silver, the marts and the applied versions are published together, so a run that is stopped
    has changed nothing and can be repeated.
    """
    silver, versions = (spark.table(f"`{database}`.`{name}`") for name in ("stg_sales", "order_versions"))
    return _release(spark, silver, versions, changes, database)


# Reference SQL (DuckDB dialect) over views named bronze_orders and order_changes; used by the tests.
MERGED_ORDERS_SQL = f"""
WITH newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_no DESC) AS rn FROM order_changes) WHERE rn = 1)
SELECT * FROM ({STG_SALES_SQL}) s WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM newest)
UNION ALL
SELECT order_id, customer_name, product, category, quantity, unit_price, region, status, CAST(substr(order_date, 1, 10) AS DATE),
       CAST(quantity * unit_price AS DOUBLE)
FROM newest
WHERE NOT deleted AND unit_price IS NOT NULL AND quantity > 0 AND status IN ('completed', 'pending', 'processing')
"""
