"""Data checks.  A check passes when it returns no rows.

Each check is a plain DataFrame query over the checked relation, so it runs
where the data is; only the per-check failure counts ever reach the driver.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """One row per (column, row) where the column is NULL: ``column_name`` and the row's id.

    All columns are tested in a single pass over the relation (one scan, no shuffle).
    """
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(
        F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("column_name"),
        F.col(id_column),
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring on two or more rows: ``value``, ``occurrences``.

    Counting is a partial aggregation, so a hot value is summed map-side before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``: ``value``, ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class Check:
    """One declared check: relation name, column, kind and (for accepted_values) the list."""

    model: str
    column: str
    kind: str
    values: tuple = ()


def _relation_failures(df: DataFrame, model: str, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """Failure counts of every check on one relation.

    All not_null and accepted_values checks share one aggregate (one scan); each
    unique check is one grouped count.  Returns rows (pos, model, column, kind, failures).
    """
    rows = []
    simple = [(i, c) for i, c in checks if c.kind in ("not_null", "accepted_values")]
    if simple:
        aggs = []
        for i, c in simple:
            col = F.col(c.column)
            if c.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
            else:
                aggs.append(F.count_distinct(F.when(~col.isin(*c.values), col)).alias(f"c{i}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    F.col(f"c{i}").cast("bigint").alias("failures"),
                )
                for i, c in simple
            ]
        )
        rows.append(wide.select(F.explode(entries).alias("e")).select("e.*"))
    for i, c in checks:
        if c.kind == "unique":
            n = unique_violations(df, c.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            rows.append(
                n.select(
                    F.lit(i).alias("pos"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    "failures",
                )
            )
        elif c.kind not in ("not_null", "accepted_values"):
            raise ValueError(f"unknown check kind: {c.kind}")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("model", F.lit(model))


def run_checks(relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One report row per check, in declaration order: model, column_name, check_name,
    failures and passed.  Each relation is scanned once for its NULL and list checks."""
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        by_model.setdefault(c.model, []).append((i, c))
    parts = [_relation_failures(relations[m], m, cs) for m, cs in by_model.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("pos").select(
        "model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )


class ChecksFailed(RuntimeError):
    """Raised after the report is written when at least one check failed."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        names = ", ".join(f"{m}.{c}:{k}={n}" for m, c, k, n in failed)
        super().__init__(f"data checks failed: {names}")
