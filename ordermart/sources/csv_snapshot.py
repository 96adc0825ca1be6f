"""Dated CSV snapshots on a landing folder: the export that writes them and the
reader that loads one by the bronze load rules.

A snapshot is a folder ``<prefix>YYYY-MM-DD.csv`` of part files, each starting
with a header.  Records may hold quoted line breaks, so a part file is parsed whole
by one task; a writing task therefore starts a new one after a number of records.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import BRONZE_COLUMNS
from ordermart.sources.landing import FIELD_NAMES, NoSnapshotError, type_fields

SNAPSHOT_PREFIX = "orders_raw_"
# Records of one part file: some 30 MB of text.
PART_RECORDS = 250_000


def snapshot_name(day: dt.date, prefix: str = SNAPSHOT_PREFIX) -> str:
    return f"{prefix}{day.isoformat()}.csv"


def write_snapshot(
    df: DataFrame, landing_dir: str, day: dt.date, prefix: str = SNAPSHOT_PREFIX, part_records: int = PART_RECORDS
) -> str:
    """Write the nine bronze columns as the snapshot folder for ``day``; returns its path.

    Header in every part file; NULL becomes an empty field, an empty string ``""``;
    quotes are doubled and values are not trimmed.  A rerun for the same day
    replaces the snapshot.  No part file has more than ``part_records`` records.
    """
    path = f"{landing_dir.rstrip('/')}/{snapshot_name(day, prefix)}"
    (
        df.select(*BRONZE_COLUMNS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", part_records)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_snapshot_fields(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot's records with exactly nine fields, as text ``f1``..``f9``.

    Header records are skipped, empty fields (quoted or not) are NULL, nothing is
    trimmed.  The schema is all text, so ``DROPMALFORMED`` drops only records of the
    wrong width (a bad number is left for typing to reject), and ``multiLine`` keeps
    that check on whichever columns a later query reads.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in FIELD_NAMES])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )
    return raw.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in FIELD_NAMES])


def read_snapshot(spark: SparkSession, path: str, order_id_type: str = "int") -> DataFrame:
    """Load one snapshot folder by the bronze rules (numbers typed, failing on bad text)."""
    return type_fields(read_snapshot_fields(spark, path), order_id_type=order_id_type)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def newest_snapshot_path(spark: SparkSession, landing_dir: str) -> str:
    """The top-level ``*.csv`` entry of ``landing_dir`` with the greatest name.

    Only names are compared (not times or contents), case-sensitively.  The folder
    is listed on the driver through the cluster file system, one level deep; rows
    are never read to choose.  No snapshot, or a newest snapshot with no bytes at
    all, raises :class:`NoSnapshotError`.
    """
    fs, base = _fs(spark, landing_dir.rstrip("/"))
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, "*.csv")) or []
    entries = [(st.getPath().getName(), st) for st in statuses]
    if not entries:
        raise NoSnapshotError(f"no *.csv snapshot in {landing_dir}")
    name, status = max(entries, key=lambda e: e[0].encode("utf-8"))
    size = fs.getContentSummary(status.getPath()).getLength()
    if size == 0:
        raise NoSnapshotError(f"the newest snapshot {name} is empty")
    return status.getPath().toString()


def load_newest_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily bronze load from a landing folder: newest snapshot, typed by position."""
    return read_snapshot(spark, newest_snapshot_path(spark, landing_dir))
