"""The landing folder as a table of CSV records, and the daily bronze load from it.

``landing_records`` holds one row per record: ``snapshot`` (a top-level ``*.csv``
entry), ``part_file``, ``record_no`` (0 is each part file's header) and ``text``.
Parsing happens per record inside Spark expressions, so a snapshot of any size
is split across tasks; nothing is gathered on the driver except the name of the
newest snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.csvtext import csv_fields
from ordermart.functions.numbers import (
    double_or_fail,
    int_or_fail,
    is_double_text,
    is_int_text,
)
from ordermart.schemas import BRONZE_COLUMNS, BRONZE_COMMENTS

FIELD_NAMES = [f"f{i}" for i in range(1, 10)]
# Numeric fields by position and the type their text must hold.
NUMERIC_POSITIONS = [("order_id", "f1", "int"), ("quantity", "f5", "int"), ("unit_price", "f6", "double")]


class NoSnapshotError(FileNotFoundError):
    """The landing folder holds no snapshot."""


def newest_snapshot_name(landing: DataFrame) -> str:
    """The snapshot name that is greatest in byte order (case matters).

    Only this one value is brought to the driver; a single-column scan computes it.
    """
    name = landing.agg(F.max("snapshot")).first()[0]
    if name is None:
        raise NoSnapshotError("the landing folder holds no snapshot")
    return name


def latest_snapshot(landing: DataFrame) -> DataFrame:
    """One row for the newest snapshot: its name, part files and data records."""
    name = newest_snapshot_name(landing)
    return (
        landing.where(F.col("snapshot") == name)
        .groupBy("snapshot")
        .agg(
            F.countDistinct("part_file").alias("part_files"),
            F.count_if(F.col("record_no") > 0).alias("data_records"),
        )
    )


def _with_fields(records: DataFrame) -> DataFrame:
    """Add the field count and the nine fields of each record (header rows dropped)."""
    parsed = records.where(F.col("record_no") > 0).withColumn("__f", csv_fields(F.col("text")))
    return parsed.select(
        "*", F.size("__f").alias("field_count"), *[F.get(F.col("__f"), i).alias(n) for i, n in enumerate(FIELD_NAMES)]
    ).drop("__f")


def parsed_records(landing: DataFrame) -> DataFrame:
    """Every data record of every snapshot with ``field_count`` and ``f1``..``f9``."""
    return _with_fields(landing)


def snapshot_records(landing: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Records of one snapshot (the newest by default) that have exactly nine fields."""
    name = snapshot if snapshot is not None else newest_snapshot_name(landing)
    return (
        _with_fields(landing.where(F.col("snapshot") == name))
        .where(F.col("field_count") == 9)
        .select("part_file", "record_no", *FIELD_NAMES)
    )


def skipped_records(landing: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Records of one snapshot (the newest by default) the load drops for their width."""
    name = snapshot if snapshot is not None else newest_snapshot_name(landing)
    return (
        _with_fields(landing.where(F.col("snapshot") == name))
        .where(F.col("field_count") != 9)
        .select("part_file", "record_no", "field_count", "text")
    )


def untypable_entries() -> Column:
    """(column_name, value) of every numeric field whose text cannot be typed, in field order."""
    entries = []
    for name, field, kind in NUMERIC_POSITIONS:
        ok = is_int_text(F.col(field)) if kind == "int" else is_double_text(F.col(field))
        entries.append(
            F.when(
                F.col(field).isNotNull() & ~F.coalesce(ok, F.lit(False)),
                F.struct(F.lit(name).alias("column_name"), F.col(field).alias("value")),
            )
        )
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def untypable_values(landing: DataFrame) -> DataFrame:
    """Every (record, numeric field) in any snapshot whose text would abort a load."""
    return (
        _with_fields(landing)
        .where(F.col("field_count") == 9)
        .select("snapshot", "part_file", "record_no", F.explode(untypable_entries()).alias("u"))
        .select("snapshot", "part_file", "record_no", "u.column_name", "u.value")
    )


def rejected_snapshots(landing: DataFrame) -> DataFrame:
    """Snapshots that a backfill rejects whole because a number in them cannot be typed:
    the nine-field records lost with them, how many are bad, and the first value to correct."""
    records = _with_fields(landing).where(F.col("field_count") == 9)
    records = records.withColumn("__bad", untypable_entries())
    is_bad = F.size("__bad") > 0
    first = F.min(F.when(is_bad, F.struct("part_file", "record_no", F.get("__bad", F.lit(0)).alias("u"))))
    per = records.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("lost_records"), F.count_if(is_bad).alias("bad_records"), first.alias("f")
    )
    return per.where(F.col("bad_records") > 0).select(
        "snapshot", "lost_records", "bad_records", "f.part_file", "f.record_no", "f.u.column_name", "f.u.value"
    )


def type_fields(fields: DataFrame, order_id_type: str = "int") -> DataFrame:
    """Type the nine text fields by position into bronze columns, failing the job on a
    number that is not a valid value of its type.  Other columns pass through."""
    order_id = int_or_fail(F.col("f1"), "order_id", order_id_type)
    typed = {
        "order_id": order_id,
        "customer_name": F.col("f2"),
        "product": F.col("f3"),
        "category": F.col("f4"),
        "quantity": int_or_fail(F.col("f5"), "quantity"),
        "unit_price": double_or_fail(F.col("f6"), "unit_price"),
        "region": F.col("f7"),
        "status": F.col("f8"),
        "order_date": F.col("f9"),
    }
    keep = [c for c in fields.columns if c not in FIELD_NAMES]
    return fields.select(
        *keep, *[typed[c].alias(c, metadata={"comment": BRONZE_COMMENTS[c]}) for c in BRONZE_COLUMNS]
    )


def load_snapshot(landing: DataFrame, snapshot: str | None = None) -> DataFrame:
    """The bronze rows of one snapshot (the newest by default), typed by position.

    Headers and records without nine fields are skipped; a number that does not
    parse fails the whole load when the result is written.
    """
    return type_fields(snapshot_records(landing, snapshot)).drop("part_file", "record_no")


def snapshot_inventory(landing: DataFrame) -> DataFrame:
    """Per snapshot: part files, data records, wrong-width, loadable and untypable
    records, and whether it is the one the daily load reads.

    One pass over the records: counts per part file first (a small partial
    aggregate), then per snapshot.
    """
    is_data = F.col("record_no") > 0
    split = landing.select(
        "snapshot", "part_file", is_data.alias("__data"), F.when(is_data, csv_fields(F.col("text"))).alias("__f")
    )
    parsed = split.select(
        "snapshot",
        "part_file",
        "__data",
        F.when(F.col("__data"), F.size("__f")).alias("field_count"),
        *[F.get("__f", F.lit(i)).alias(n) for i, n in enumerate(FIELD_NAMES)],
    )
    data = F.col("__data")
    wrong = data & (F.col("field_count") != 9)
    untypable = data & (F.col("field_count") == 9) & (F.size(untypable_entries()) > 0)
    per_part = parsed.groupBy("snapshot", "part_file").agg(
        F.count_if(data).alias("records"),
        F.count_if(wrong).alias("wrong_width"),
        F.count_if(untypable).alias("untypable"),
    )
    inv = per_part.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("part_files"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("wrong_width").cast("bigint").alias("wrong_width"),
        F.sum("untypable").cast("bigint").alias("untypable"),
    )
    # One row per snapshot, so the unpartitioned window sees only a handful of rows.
    newest = F.max("snapshot").over(Window.partitionBy())
    return inv.select(
        "snapshot",
        "part_files",
        "records",
        "wrong_width",
        (F.col("records") - F.col("wrong_width")).alias("loadable"),
        "untypable",
        (F.col("snapshot") == newest).alias("is_newest"),
    )


# Reference SQL (DuckDB dialect) over a view named landing_records; used by the tests.
# DuckDB's regexp_extract_all has no possessive quantifiers, so the field pattern there
# is the plain form of the same grammar.
_DUCK_FIELDS = r"""regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*")?[^,]*)', 1)"""

PARSED_RECORDS_SQL = f"""
SELECT snapshot, part_file, record_no, text,
       CASE WHEN text = '' THEN 0 ELSE len({_DUCK_FIELDS}) END AS field_count,
       list_transform(CASE WHEN text = '' THEN []::VARCHAR[] ELSE {_DUCK_FIELDS} END,
         lambda f: nullif(CASE WHEN regexp_matches(f, '^"((?:[^"]|"")*)"(.*)$', 's')
                     THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"(.*)$', 1, 's'), '""', '"')
                          || regexp_extract(f, '^"((?:[^"]|"")*)"(.*)$', 2, 's')
                     ELSE f END, '')) AS fs
FROM landing_records
WHERE record_no > 0
"""

LATEST_SNAPSHOT_SQL = """
SELECT snapshot, COUNT(DISTINCT part_file) AS part_files,
       COUNT(*) FILTER (WHERE record_no > 0) AS data_records
FROM landing_records
WHERE snapshot = (SELECT max(snapshot) FROM landing_records)
GROUP BY snapshot
"""

SNAPSHOT_RECORDS_SQL = f"""
SELECT part_file, record_no, fs[1] AS f1, fs[2] AS f2, fs[3] AS f3, fs[4] AS f4, fs[5] AS f5,
       fs[6] AS f6, fs[7] AS f7, fs[8] AS f8, fs[9] AS f9
FROM ({PARSED_RECORDS_SQL}) p
WHERE snapshot = (SELECT max(snapshot) FROM landing_records) AND field_count = 9
"""

SKIPPED_RECORDS_SQL = f"""
SELECT part_file, record_no, CAST(field_count AS INTEGER) AS field_count, text
FROM ({PARSED_RECORDS_SQL}) p
WHERE snapshot = (SELECT max(snapshot) FROM landing_records) AND field_count <> 9
"""

LOAD_BRONZE_SNAPSHOT_SQL = f"""
SELECT CAST(trim(f1) AS INTEGER) AS order_id, f2 AS customer_name, f3 AS product,
       f4 AS category, CAST(trim(f5) AS INTEGER) AS quantity,
       CAST(trim(f6) AS DOUBLE) AS unit_price, f7 AS region, f8 AS status, f9 AS order_date
FROM ({SNAPSHOT_RECORDS_SQL}) r
"""

_INT_OK = r"(regexp_matches({f}, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim({f}) AS INTEGER) IS NOT NULL)"
_DOUBLE_OK = (
    r"regexp_matches({f}, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$')"
)

UNTYPABLE_VALUES_SQL = f"""
WITH p AS (SELECT snapshot, part_file, record_no, fs[1] AS f1, fs[5] AS f5, fs[6] AS f6
           FROM ({PARSED_RECORDS_SQL}) x WHERE field_count = 9)
SELECT snapshot, part_file, record_no, 'order_id' AS column_name, f1 AS value FROM p
WHERE f1 IS NOT NULL AND NOT {_INT_OK.format(f='f1')}
UNION ALL
SELECT snapshot, part_file, record_no, 'quantity', f5 FROM p
WHERE f5 IS NOT NULL AND NOT {_INT_OK.format(f='f5')}
UNION ALL
SELECT snapshot, part_file, record_no, 'unit_price', f6 FROM p
WHERE f6 IS NOT NULL AND NOT {_DOUBLE_OK.format(f='f6')}
"""

SNAPSHOT_INVENTORY_SQL = f"""
WITH parts AS (SELECT snapshot, COUNT(DISTINCT part_file) AS part_files
               FROM landing_records GROUP BY snapshot),
recs AS (SELECT snapshot, COUNT(*) AS records,
                COUNT(*) FILTER (WHERE field_count <> 9) AS wrong_width
         FROM ({PARSED_RECORDS_SQL}) p GROUP BY snapshot),
bad AS (SELECT snapshot, COUNT(DISTINCT (part_file, record_no)) AS untypable
        FROM ({UNTYPABLE_VALUES_SQL}) u GROUP BY snapshot)
SELECT parts.snapshot, part_files, coalesce(records, 0) AS records,
       coalesce(wrong_width, 0) AS wrong_width,
       coalesce(records, 0) - coalesce(wrong_width, 0) AS loadable,
       coalesce(untypable, 0) AS untypable,
       parts.snapshot = (SELECT max(snapshot) FROM landing_records) AS is_newest
FROM parts LEFT JOIN recs USING (snapshot) LEFT JOIN bad USING (snapshot)
"""
