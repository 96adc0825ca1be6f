"""Publish tables so readers see the old or the new version, never a partial one.

Every published relation has three storage slots, ``<name>__a`` to ``<name>__c``:
external Parquet tables whose folders sit in the database's location, and a
catalog view ``<name>`` over one of them.  A :class:`Release` writes each new version into the
slot that was replaced longest ago; only when every staged relation is complete does
:meth:`Release.commit` repoint the views.  A failed build leaves the views, and
so every reader, on the previous version.  A reader keeps its files through the next
two releases, and storage stays at three versions per
relation however many runs there are.  One writer per relation is assumed.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermart.session import ensure_database

_SLOT_PROPERTY = "ordermart.slot"
SLOTS = ("a", "b", "c")


def _database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def current_slot(spark: SparkSession, database: str, name: str) -> str | None:
    """The slot the published view of ``name`` reads, or None if it is not published."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return None
    try:
        rows = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}` ('{_SLOT_PROPERTY}')").collect()
    except AnalysisException:
        return None
    value = rows[0]["value"] if rows else None
    return value if value in SLOTS else None


class Release:
    """A set of relations published together.

    Use as a context manager: leaving the block normally commits the release;
    leaving it with an exception publishes nothing.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        ensure_database(spark, database)
        self.location = _database_location(spark, database)
        self.staged: dict[str, tuple[str, str]] = {}
        self.views: dict[str, str] = {}

    def _slot(self, name: str) -> tuple[str, str]:
        current = current_slot(self.spark, self.database, name)
        slot = SLOTS[(SLOTS.index(current) + 1) % len(SLOTS)] if current else SLOTS[0]
        return slot, f"`{self.database}`.`{name}__{slot}`"

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` into the next slot of ``name`` and return it read back.

        The slot is an external table at a fixed path, so the catalog knows its
        schema and a session whose catalog forgot it can still overwrite it.
        Reading the written copy back cuts the lineage: relations built on it scan
        stored columns instead of recomputing the plan.
        """
        slot, table = self._slot(name)
        writer = (
            df.write.mode("overwrite")
            .format("parquet")
            .option("path", f"{self.location}/{name}__{slot}")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        self.staged[name] = (slot, table)
        return self.spark.table(table)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage independent relations as concurrent Spark jobs.

        Each write is a separate job; submitting them together lets the scheduler
        fill the cluster when each one alone would leave executors idle.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self) -> dict[str, str]:
        for name, (slot, table) in self.staged.items():
            view = f"`{self.database}`.`{name}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_SLOT_PROPERTY}' = '{slot}') "
                f"AS SELECT * FROM {table}"
            )
            self.views[name] = view
        return self.views

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc_type is None:
            self.commit()
        return False


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str
) -> dict[str, str]:
    """Publish independent relations together; returns each one's view name."""
    with Release(spark, database) as release:
        release.stage_all(tables)
    return release.views


def publish_table(spark: SparkSession, name: str, df: DataFrame, database: str) -> str:
    """Publish one relation; returns its view name."""
    return publish_tables(spark, {name: df}, database)[name]


def published_relations(spark: SparkSession, database: str) -> list[str]:
    """Names of the relations published in ``database``."""
    names = [t.name for t in spark.catalog.listTables(f"`{database}`") if "__" not in t.name]
    return [name for name in names if current_slot(spark, database, name)]


def overwrite_old_versions(spark: SparkSession, names: Sequence[str], database: str) -> None:
    """Put the published version of each relation into all of its slots, so that no earlier one is left."""
    for _ in SLOTS[1:]:
        publish_tables(spark, {name: spark.table(f"`{database}`.`{name}`") for name in names}, database)
