"""The daily refresh: newest snapshot -> bronze -> silver -> four marts -> checks.

Publishing uses one :class:`~ordermart.operators.publish.Release`: bronze, silver
and the marts are written as new table versions, each built from the stored
copy of the one before (so deduplication runs once and lineage stays short),
and the stable names are swapped only when all of them are complete.  A failed
load or build publishes nothing and leaves the previous tables readable; a rerun
rebuilds the same tables.  Checks run on the published relations afterwards and
undo nothing, as in a warehouse run.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_sum
from ordermart.operators.checks import ChecksFailed
from ordermart.operators.publish import Release, publish_table
from ordermart.plans import checks, marts, silver
from ordermart.session import ensure_database, shared_dir
from ordermart.sources import landing

log = logging.getLogger(__name__)

MARTS = {
    "revenue_by_region": marts.revenue_by_region,
    "top_products": marts.top_products,
    "customer_summary": marts.customer_summary,
    "monthly_trends": marts.monthly_trends,
}
# The order-count column of each published relation.
ORDER_COLUMN = {
    "stg_sales": "order_id",
    "revenue_by_region": "total_orders",
    "top_products": "total_orders_by_product",
    "customer_summary": "total_orders",
    "monthly_trends": "total_orders",
}


def stage_models(release: Release, bronze: DataFrame) -> dict[str, DataFrame]:
    """Stage silver and the four marts in ``release``; returns the staged relations."""
    staged = {"stg_sales": release.stage("stg_sales", silver.stg_sales(bronze))}
    built = {name: build(staged["stg_sales"], ordered=False) for name, build in MARTS.items()}
    staged.update(release.stage_all(built))
    return staged


def publish_summary(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: rows, order total and revenue total."""
    parts = []
    for name, df in relations.items():
        if name == "stg_sales":
            orders, revenue = F.count("order_id"), money_sum("total_amount")
        else:
            orders, revenue = F.sum(ORDER_COLUMN[name]), money_sum("total_revenue")
        parts.append(
            df.agg(
                F.lit(name).alias("relation"),
                F.count(F.lit(1)).alias("row_count"),
                orders.cast("bigint").alias("total_orders"),
                revenue.cast("double").alias("total_revenue"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_marts(spark: SparkSession, bronze: DataFrame, database: str) -> DataFrame:
    """Rebuild and publish silver and the four marts together; returns what was written."""
    with Release(spark, database) as release:
        staged = stage_models(release, bronze)
    views = {name: spark.table(view) for name, view in release.views.items()}
    return publish_summary({name: views[name] for name in staged})


def run_check_suite(
    spark: SparkSession,
    relations: dict[str, DataFrame],
    database: str,
    on_failure: str = "record",
    started: dt.datetime | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Run the twelve checks, write the report table ``check_report`` and return it.

    ``on_failure="raise"`` raises :class:`ChecksFailed` after the report is written;
    ``"record"`` logs the failure and marks it in the run log table ``refresh_runs``.
    """
    started = started or _now()
    report = checks.check_suite(relations)
    view = publish_table(spark, "check_report", report, database)
    written = spark.table(view)
    failed = [
        (r.model, r.column_name, r.check_name, r.failures)
        for r in written.where("NOT passed").collect()  # at most twelve rows
    ]
    names = sorted(f"{model}.{column}.{check}" for model, column, check, _ in failed)
    _log_run(spark, database, started, snapshot, "checks_failed" if failed else "succeeded", names)
    if failed:
        error = ChecksFailed(failed)
        if on_failure == "raise":
            raise error
        log.error("%s", error)
    return written


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


RUN_SCHEMA = (
    "run_id string, snapshot string, started_at timestamp, finished_at timestamp, status string, "
    "failed_checks array<string>, error string"
)


def _log_run(
    spark: SparkSession,
    database: str,
    started: dt.datetime,
    snapshot: str | None,
    status: str,
    failed_checks: list[str],
    error: str | None = None,
) -> None:
    """Append one row to the run log and expose it as the view ``refresh_runs``.

    The log is a folder of Parquet files in the shared folder, appended to by
    path, so it survives sessions whose catalog does not remember it.
    """
    ensure_database(spark, database)
    path = shared_dir(spark, "refresh_history", database)
    row = [(uuid.uuid4().hex, snapshot, started, _now(), status, failed_checks, error)]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`refresh_runs` AS SELECT * FROM parquet.`{path}`")


def run_history(spark: SparkSession, database: str) -> DataFrame:
    """Every recorded run: when it ran, on which snapshot, how it went and which checks failed.

    ``status`` is ``succeeded``, ``checks_failed`` (all was published) or ``failed`` (the load
    or a build stopped, for the reason in ``error``; nothing was published).
    """
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(shared_dir(spark, "refresh_history", database))
    except AnalysisException:  # no run yet
        return spark.createDataFrame([], RUN_SCHEMA)


def daily_refresh(
    spark: SparkSession, landing_records: DataFrame, database: str, on_failure: str = "record"
) -> DataFrame:
    """The whole daily run over a landing folder; returns the check report.

    The newest snapshot is typed (order_id as a 32-bit integer) and published as
    ``bronze_orders`` together with silver and the marts; a bad number or date
    aborts the release before anything is swapped.
    """
    return _refresh(
        spark,
        lambda: landing.newest_snapshot_name(landing_records),
        lambda name: landing.load_snapshot(landing_records, name),
        database,
        on_failure,
    )


def daily_refresh_from_folder(
    spark: SparkSession, landing_dir: str, database: str, on_failure: str = "record"
) -> DataFrame:
    """The daily run over a landing folder of dated CSV snapshots (files or folders of
    part files); the newest by name is loaded."""
    from ordermart.sources.csv_snapshot import newest_snapshot_path, read_snapshot

    return _refresh(
        spark,
        lambda: newest_snapshot_path(spark, landing_dir),
        lambda path: read_snapshot(spark, path),
        database,
        on_failure,
    )


def _refresh(
    spark: SparkSession, choose: Callable[[], str], load: Callable[[str], DataFrame], database: str, on_failure: str
) -> DataFrame:
    """Publish bronze, silver and the marts together, then run the checks; every run is
    recorded, also one that stops."""
    started, snapshot = _now(), None
    try:
        source = choose()
        snapshot = source.rpartition("/")[2]
        # Bronze is stored as loaded, not bucketed on order_id: a hot id (or the NULL id)
        # would put its share of all rows into one bucket and one task, whereas the
        # deduplication's shuffle first cuts every key to one row per map task.
        with Release(spark, database) as release:
            staged_bronze = release.stage("bronze_orders", load(source))
            stage_models(release, staged_bronze)
    except Exception as error:
        _log_run(spark, database, started, snapshot, "failed", [], str(error).partition("\n")[0])
        raise
    relations = {name: spark.table(release.views[name]) for name in ["stg_sales", *MARTS]}
    return run_check_suite(spark, relations, database, on_failure, started, snapshot)


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
_MART_SQL = {
    "revenue_by_region": marts.REVENUE_BY_REGION_SQL,
    "top_products": marts.TOP_PRODUCTS_SQL,
    "customer_summary": marts.CUSTOMER_SUMMARY_SQL,
    "monthly_trends": marts.MONTHLY_TRENDS_SQL,
}


def _ctes() -> str:
    parts = [f"stg_sales AS ({silver.STG_SALES_SQL})"]
    parts += [f"{name} AS ({sql})" for name, sql in _MART_SQL.items()]
    return "WITH " + ",\n".join(parts)


def _check_sql(model: str, column: str, kind: str) -> str:
    if kind == "not_null":
        n = f"(SELECT COUNT(*) FROM {model} WHERE {column} IS NULL)"
    elif kind == "unique":
        n = (f"(SELECT COUNT(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
             f"GROUP BY 1 HAVING COUNT(*) > 1))")
    else:
        n = (f"(SELECT COUNT(DISTINCT {column}) FROM {model} WHERE {column} IS NOT NULL "
             f"AND {column} NOT IN ('completed', 'pending', 'processing'))")
    return f"SELECT '{model}' AS model, '{column}' AS column_name, '{kind}' AS check_name, {n} AS failures"


CHECK_SUITE_SQL = _ctes() + f"""
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
{" UNION ALL ".join(_check_sql(c.model, c.column, c.kind) for c in checks.SUITE)}
) c
"""

_MONEY = "CAST(SUM(CAST({c} AS DECIMAL(38, 6))) AS DOUBLE)"

PUBLISH_MARTS_SQL = _ctes() + f"""
SELECT 'stg_sales' AS relation, COUNT(*) AS row_count, COUNT(order_id) AS total_orders,
       {_MONEY.format(c='total_amount')} AS total_revenue FROM stg_sales
UNION ALL SELECT 'revenue_by_region', COUNT(*), CAST(SUM(total_orders) AS BIGINT),
       {_MONEY.format(c='total_revenue')} FROM revenue_by_region
UNION ALL SELECT 'top_products', COUNT(*), CAST(SUM(total_orders_by_product) AS BIGINT),
       {_MONEY.format(c='total_revenue')} FROM top_products
UNION ALL SELECT 'customer_summary', COUNT(*), CAST(SUM(total_orders) AS BIGINT),
       {_MONEY.format(c='total_revenue')} FROM customer_summary
UNION ALL SELECT 'monthly_trends', COUNT(*), CAST(SUM(total_orders) AS BIGINT),
       {_MONEY.format(c='total_revenue')} FROM monthly_trends
"""
