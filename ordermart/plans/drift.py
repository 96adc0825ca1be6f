"""What has changed in the exported snapshots: their headers and their mixes of values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.csvtext import csv_fields
from ordermart.operators.sizing import broadcast_if_small
from ordermart.schemas import BRONZE_COLUMNS
from ordermart.sources.landing import PARSED_RECORDS_SQL, parsed_records

COMPARED = ("product", "category", "quantity", "unit_price", "region", "status")


def snapshot_drift(landing: DataFrame) -> DataFrame:
    """Each snapshot against the one before it, for each compared column.

    ``distance`` is half the sum of the absolute differences between the shares of all values:
    0 for the same mix, 1 for nothing in common.  Values are exact texts, and an empty field is
    one, too.  Snapshots follow each other by name; those without nine-field records are left out.

    Records are counted per value first.  A count then stands once for its own snapshot and once,
    as the past, for the next one, so nothing is joined by value.
    """
    records = parsed_records(landing).where(F.col("field_count") == 9)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"f{BRONZE_COLUMNS.index(c) + 1}").alias("value")) for c in COMPARED]
    counts = records.select("snapshot", F.inline(F.array(*entries))).groupBy("snapshot", "column_name", "value").agg(F.count("*").alias("n"))
    # One row per snapshot.
    by_name = Window.orderBy("snapshot")
    sizes = records.groupBy("snapshot").agg(F.count("*").alias("size"))
    sizes = sizes.select(
        "snapshot",
        "size",
        *[
            F.struct(*[shift(c).over(by_name).alias(c) for c in ("snapshot", "size")]).alias(name)
            for shift, name in ((F.lag, "before"), (F.lead, "after"))
        ],
    )

    def stands_for(snapshot: str, previous: str, size: str, previous_size: str, own: bool) -> Column:
        named = {"snapshot": F.col(snapshot), "previous": F.col(previous), "size": F.col(size), "previous_size": F.col(previous_size)}
        return F.struct(*[c.alias(name) for name, c in named.items()], F.lit(own).alias("own"))

    roles = F.array(
        stands_for("snapshot", "before.snapshot", "size", "before.size", True),
        stands_for("after.snapshot", "snapshot", "after.size", "size", False),
    )
    compared = counts.join(broadcast_if_small(sizes), "snapshot").select("column_name", "value", "n", F.inline(roles))
    compared = compared.where("snapshot IS NOT NULL AND previous IS NOT NULL")
    now, before = (F.sum(F.when(F.col("own") == k, F.col("n")).otherwise(0)) for k in (True, False))
    values = compared.groupBy("snapshot", "previous", "size", "previous_size", "column_name", "value").agg(now.alias("now"), before.alias("before"))

    # Whole numbers until the last step, so that the order of the sum doesn't matter.
    whole = [F.col(c).cast("decimal(19,0)") for c in ("now", "previous_size", "before", "size")]
    difference = F.sum(F.abs(whole[0] * whole[1] - whole[2] * whole[3])).cast("double")

    def only(there: str, elsewhere: str) -> Column:
        found = F.when((F.col(there) > 0) & (F.col(elsewhere) == 0), F.col("value"))
        return F.array_sort(F.collect_list(found))

    empty = F.col("value").isNull()
    return values.groupBy("snapshot", "previous", "size", "previous_size", "column_name").agg(
        difference.alias("difference"),
        F.sum(F.when(empty, F.col("now")).otherwise(0)).alias("empty"),
        F.sum(F.when(empty, F.col("before")).otherwise(0)).alias("previous_empty"),
        only("now", "before").alias("new_values"),
        only("before", "now").alias("vanished_values"),
    ).select(
        "snapshot",
        "column_name",
        F.col("previous").alias("previous_snapshot"),
        (F.col("difference") / (2.0 * F.col("size") * F.col("previous_size"))).alias("distance"),
        (F.col("empty") / F.col("size")).alias("empty_share"),
        (F.col("previous_empty") / F.col("previous_size")).alias("previous_empty_share"),
        "new_values",
        "vanished_values",
    )


def snapshot_header_drift(landing: DataFrame) -> DataFrame:
    """The header of every part file against the expected columns.

    Names are compared without case and outer white space.  ``header_ok`` asks for exactly the
    nine names in order; ``missing`` and ``unexpected`` say what else is there.  A file without
    a header record lacks all nine.
    """
    header = F.min(F.when(F.col("record_no") == 0, F.col("text")))
    files = landing.groupBy("snapshot", "part_file").agg(header.alias("header"))
    name = F.transform(csv_fields(F.col("header")), lambda f: F.lower(F.regexp_replace(F.coalesce(f, F.lit("")), r"^\s+|\s+$", "")))
    files = files.select("snapshot", "part_file", F.coalesce(name, F.array().cast("array<string>")).alias("names"))
    expected = F.array(*map(F.lit, BRONZE_COLUMNS))
    return files.select(
        "snapshot",
        "part_file",
        (F.col("names") == expected).alias("header_ok"),
        F.array_except(expected, "names").alias("missing"),
        F.filter("names", lambda found: ~found.isin(*BRONZE_COLUMNS)).alias("unexpected"),
    )


# Reference SQL (DuckDB dialect) over a view named landing_records; used by the tests.
SNAPSHOT_DRIFT_SQL = f"""
WITH records AS (SELECT snapshot, fs FROM ({PARSED_RECORDS_SQL}) WHERE field_count = 9),
sizes AS (SELECT snapshot, COUNT(*) AS size, lag(snapshot) OVER (ORDER BY snapshot) AS previous FROM records GROUP BY 1),
long AS ({" UNION ALL ".join(f"SELECT snapshot, '{c}' AS column_name, coalesce(fs[{BRONZE_COLUMNS.index(c) + 1}], '') AS value FROM records" for c in COMPARED)}),
shares AS (SELECT snapshot, column_name, value, COUNT(*) / any_value(size)::DOUBLE AS share FROM long JOIN sizes USING (snapshot) GROUP BY ALL),
now AS (SELECT snapshot AS s, previous, column_name, value, share FROM shares JOIN sizes USING (snapshot) WHERE previous IS NOT NULL),
past AS (SELECT z.snapshot AS s, z.previous, column_name, value, share FROM shares h JOIN sizes z ON z.previous = h.snapshot)
SELECT s AS snapshot, column_name, previous AS previous_snapshot,
       SUM(abs(coalesce(now.share, 0) - coalesce(past.share, 0))) / 2 AS distance,
       coalesce(SUM(now.share) FILTER (WHERE value = ''), 0) AS empty_share,
       coalesce(SUM(past.share) FILTER (WHERE value = ''), 0) AS previous_empty_share,
       coalesce(list_sort(list(value) FILTER (WHERE value <> '' AND past.share IS NULL)), []) AS new_values,
       coalesce(list_sort(list(value) FILTER (WHERE value <> '' AND now.share IS NULL)), []) AS vanished_values
FROM now FULL JOIN past USING (s, previous, column_name, value)
GROUP BY 1, 2, 3
"""
