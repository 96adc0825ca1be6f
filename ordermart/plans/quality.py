"""Data-quality reports over bronze and silver: defects, profiles, duplicates,
name variants, bad dates and the agreement of silver with the marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of_text, is_valid_date_text
from ordermart.functions.numbers import money_sum
from ordermart.functions.predicates import is_valid_order
from ordermart.functions.text import normal_name, row_digest
from ordermart.operators.materialize import materialize
from ordermart.operators.quantiles import exact_percentiles
from ordermart.operators.sizing import broadcast_if_small
from ordermart.plans.silver import with_stg_sales
from ordermart.schemas import ACCEPTED_STATUSES, BRONZE_COLUMNS, SURVIVOR_ORDER
from ordermart.session import ship_package

_TEXT_COLUMNS = {"customer_name", "product", "category", "region", "status", "order_date"}


def _valid_flag():
    return F.coalesce(is_valid_order(), F.lit(False))


def bronze_defect_profile(bronze: DataFrame) -> DataFrame:
    """Rows showing each defect kind (kinds overlap) and their share of all bronze rows.

    Defects of single rows are counted in one pass.  Repeats come from an aggregation keyed
    by order_id: its row count and its number of distinct rows (so exact repeats are rows minus
    versions).  Only the id and a digest of each row are shuffled for it.
    """
    row_defects = {
        "null_price": F.col("unit_price").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "null_quantity": F.col("quantity").isNull(),
        "invalid_status": F.col("status").isNull() | ~F.col("status").isin(*ACCEPTED_STATUSES),
        "null_order_id": F.col("order_id").isNull(),
        "null_order_date": F.col("order_date").isNull(),
        "passing_filter": _valid_flag(),
    }
    rows = bronze.agg(F.count(F.lit(1)).alias("all_rows"), *[F.count_if(cond).alias(k) for k, cond in row_defects.items()])
    per_id = bronze.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(row_digest(bronze, SURVIVOR_ORDER)).alias("versions")
    )
    repeats = per_id.agg(
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias(
            "repeated_order_id"
        ),
        F.sum(F.col("n") - F.col("versions")).alias("exact_repeat"),
    )
    # One row each, put together by adding them up.
    both = rows.unionByName(repeats, allowMissingColumns=True)
    totals = both.agg(*[F.sum(k).alias(k) for k in both.columns])
    kinds = [
        "null_price",
        "non_positive_quantity",
        "null_quantity",
        "invalid_status",
        "null_order_id",
        "null_order_date",
        "repeated_order_id",
        "exact_repeat",
        "passing_filter",
    ]
    entries = F.array(
        *[F.struct(F.lit(k).alias("defect"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows")) for k in kinds]
    )
    return totals.select("all_rows", F.explode(entries).alias("e")).select(
        "e.defect",
        "e.rows",
        F.try_divide(F.col("e.rows").cast("double"), F.col("all_rows").cast("double")).alias("share"),
    )


def bronze_column_profile(bronze: DataFrame) -> DataFrame:
    """Per bronze column: rows, NULLs, distinct values, extremes (as text) and the
    longest text.  Numbers are compared as numbers, text by code point.

    NULLs, extremes and lengths come from one aggregate.  Distinct counts come from
    the columns stacked into narrow (column, value) pairs: one two-level aggregation
    instead of nine separate distinct aggregates, each of which would re-expand every row.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in BRONZE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
        if c in _TEXT_COLUMNS:
            aggs.append(F.max(F.length(c)).alias(f"{c}__len"))
    wide = bronze.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__min").cast("string").alias("min_value"),
                F.col(f"{c}__max").cast("string").alias("max_value"),
                (F.col(f"{c}__len") if c in _TEXT_COLUMNS else F.lit(None)).cast("int").alias("max_length"),
            )
            for c in BRONZE_COLUMNS
        ]
    )
    basics = wide.select("rows", F.explode(entries).alias("e")).select("rows", "e.*")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in BRONZE_COLUMNS]
    )
    distinct = (
        bronze.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("value").isNotNull())
        .select("column_name", "value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return basics.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name",
        "rows",
        "nulls",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "min_value",
        "max_value",
        "max_length",
    )


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Every non-NULL order_id on two or more bronze rows: copies, distinct versions,
    whether they conflict, and how many copies pass the silver filter.

    One aggregation keyed by order_id with a single distinct aggregate over a digest
    of the row: Spark plans it with one shuffle on order_id, without the row's texts.
    """
    return (
        bronze.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(row_digest(bronze, SURVIVOR_ORDER)).alias("distinct_versions"),
            F.count_if(_valid_flag()).alias("valid_copies"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "order_id",
            "copies",
            "distinct_versions",
            (F.col("distinct_versions") > 1).alias("conflicting"),
            "valid_copies",
        )
    )


def customer_name_variants(bronze: DataFrame) -> DataFrame:
    """Normal forms (NFC, trimmed, lower case) with two or more raw spellings.

    Raw names are counted first; the normal form is computed once per distinct
    name, then spellings are grouped (a handful per normal form).
    """
    ship_package(bronze.sparkSession)
    names = (
        bronze.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_name", normal_name(F.col("customer_name")))
    )
    return (
        names.groupBy("normal_name")
        .agg(
            F.array_sort(F.collect_list("customer_name")).alias("spellings"),
            F.sum("n").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
        .select("normal_name", "spellings", F.col("rows").cast("bigint").alias("rows"))
    )


def unparseable_dates(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL order_date texts that are not dates, their rows, and whether
    any of those rows passes the silver filter (and would fail the silver build)."""
    return (
        bronze.where(F.col("order_date").isNotNull() & ~is_valid_date_text(F.col("order_date")))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(_valid_flag()).alias("blocks_silver"))
    )


def category_consistency(silver: DataFrame) -> DataFrame:
    """Products sold under two or more categories, with their silver row counts."""
    return (
        silver.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.count(F.lit(1)).alias("orders"),
        )
        .where(F.size("categories") >= 2)
    )


def mart_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: the sum of its order counts and of its revenue (one small row each)."""
    order_col = {
        "revenue_by_region": "total_orders",
        "top_products": "total_orders_by_product",
        "customer_summary": "total_orders",
        "monthly_trends": "total_orders",
    }
    parts = [
        df.agg(
            F.lit(name).alias("mart"),
            F.sum(order_col[name]).cast("bigint").alias("orders"),
            F.sum("total_revenue").alias("revenue"),
        )
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_silver_marts(silver: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Whether each mart's order count and revenue agree with silver's."""
    base = silver.agg(
        F.lit("__silver").alias("mart"),
        F.count("order_id").alias("orders"),
        money_sum("total_amount").alias("revenue"),
    )
    rel = F.abs(F.col("revenue") - F.col("silver_revenue")) <= 1e-9 * F.greatest(
        F.abs("silver_revenue"), F.abs("revenue"), F.lit(1.0)
    )
    # Five rows in all: silver's totals reach each mart row through a window.
    everything = Window.partitionBy()
    is_silver = F.col("mart") == "__silver"
    return (
        mart_totals(marts)
        .unionByName(base)
        .withColumn("silver_orders", F.max(F.when(is_silver, F.col("orders"))).over(everything))
        .withColumn("silver_revenue", F.max(F.when(is_silver, F.col("revenue"))).over(everything))
        .where(~is_silver)
        .select(
            "mart",
            "orders",
            "silver_orders",
            "revenue",
            "silver_revenue",
            ((F.col("orders") == F.col("silver_orders")) & rel).alias("agrees"),
        )
    )


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
DUPLICATE_ORDER_REPORT_SQL = """
WITH v AS (
  SELECT order_id, customer_name, product, category, quantity, unit_price, region, status, order_date,
         COUNT(*) AS n,
         bool_or(coalesce(unit_price IS NOT NULL AND quantity > 0
                          AND status IN ('completed', 'pending', 'processing'), false)) AS valid
  FROM bronze_orders WHERE order_id IS NOT NULL
  GROUP BY ALL)
SELECT order_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_versions,
       COUNT(*) > 1 AS conflicting, CAST(SUM(CASE WHEN valid THEN n ELSE 0 END) AS BIGINT) AS valid_copies
FROM v GROUP BY order_id HAVING SUM(n) >= 2
"""

UNPARSEABLE_DATES_SQL = r"""
SELECT order_date, COUNT(*) AS rows,
       bool_or(coalesce(unit_price IS NOT NULL AND quantity > 0
                        AND status IN ('completed', 'pending', 'processing'), false)) AS blocks_silver
FROM bronze_orders
WHERE order_date IS NOT NULL AND NOT (
  regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$')
  AND TRY_CAST(substr(order_date, 1, 10) AS DATE) IS NOT NULL)
GROUP BY order_date
"""

BRONZE_DEFECT_PROFILE_SQL = """
WITH t AS (SELECT COUNT(*) AS all_rows FROM bronze_orders),
k AS (
  SELECT 'null_price' AS defect, COUNT(*) FILTER (WHERE unit_price IS NULL) AS rows FROM bronze_orders
  UNION ALL SELECT 'non_positive_quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM bronze_orders
  UNION ALL SELECT 'null_quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM bronze_orders
  UNION ALL SELECT 'invalid_status', COUNT(*) FILTER (
      WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'processing')) FROM bronze_orders
  UNION ALL SELECT 'null_order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM bronze_orders
  UNION ALL SELECT 'null_order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM bronze_orders
  UNION ALL SELECT 'repeated_order_id', coalesce(SUM(n) FILTER (WHERE n > 1), 0)
      FROM (SELECT order_id, COUNT(*) AS n FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY 1)
  UNION ALL SELECT 'exact_repeat', coalesce(SUM(n - 1), 0)
      FROM (SELECT COUNT(*) AS n FROM bronze_orders
            GROUP BY order_id, customer_name, product, category, quantity, unit_price, region,
                     status, order_date)
  UNION ALL SELECT 'passing_filter', COUNT(*) FILTER (
      WHERE unit_price IS NOT NULL AND quantity > 0 AND status IN ('completed', 'pending', 'processing'))
      FROM bronze_orders)
SELECT defect, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / all_rows AS share FROM k, t
"""

CATEGORY_CONSISTENCY_SQL = with_stg_sales("""
SELECT product, list_sort(list_distinct(list(category))) AS categories, COUNT(*) AS orders
FROM stg_sales WHERE product IS NOT NULL
GROUP BY product HAVING COUNT(DISTINCT category) >= 2
""")

_TEXT = ("customer_name", "product", "category", "region", "status", "order_date")

BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls,
       COUNT(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value,
       {f"CAST(max(length({c})) AS INTEGER)" if c in _TEXT else "CAST(NULL AS INTEGER)"} AS max_length
FROM bronze_orders"""
    for c in BRONZE_COLUMNS
)


def resolve_customers(silver: DataFrame) -> DataFrame:
    """Merge spellings of one customer (case, surrounding spaces, Unicode form) under a
    stable id and recompute customer_summary per resolved customer.

    Silver is aggregated per raw name first (map-side, so the busiest account costs
    one row per task); only the distinct names are normalised.  The id is a hash of
    the normal form, so it is the same on every run and layout.  The displayed name
    is the spelling with the most orders (ties by name).  NULL names stay one group
    with a NULL id.
    """
    ship_package(silver.sparkSession)
    per_name = silver.groupBy("customer_name").agg(
        F.count("order_id").alias("orders"),
        money_sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amounts"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
    )
    normal = normal_name(F.col("customer_name"))
    named = per_name.withColumn(
        "customer_id", F.when(F.col("customer_name").isNotNull(), F.sha2(normal, 256))
    )
    best = F.min_by("customer_name", F.struct(-F.col("orders"), -F.col("revenue"), F.length("customer_name"), "customer_name"))
    return named.groupBy("customer_id").agg(
        best.alias("customer_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        F.try_divide(money_sum("revenue"), F.sum("amounts").cast("double")).alias(
            "avg_customer_orders_value"
        ),
        F.min("first_order").alias("first_order"),
        F.max("most_recent_order").alias("most_recent_order"),
    )


def order_anomaly_scores(bronze: DataFrame, as_of=None, threshold: float = 3.5) -> DataFrame:
    """Score every bronze row by how unusual its price, quantity and date are.

    price_score and quantity_score are robust z-scores against the product's
    median and median absolute deviation (scaled by 1.4826, so they read like
    standard deviations); a missing value scores 0 here because rules already
    catch it.  timing_score is 0 inside the 90 days before ``as_of``, grows by
    one per 30 days outside it, and is ``threshold`` for a date that does not
    parse.  anomaly_score is the largest of the three; ``flagged`` marks rows at or
    above ``threshold``.  Per-product statistics are exact percentiles over value
    counts (sort-based, see :func:`exact_percentiles`), joined back to the rows.
    """
    import datetime as dt

    as_of = as_of or dt.date(2026, 3, 31)
    known = bronze.where(F.col("product").isNotNull())
    quantity = F.abs(F.col("quantity").cast("bigint"))

    def median(df, value, name):
        return exact_percentiles(df, ["product"], value, [0.5]).select("product", F.col("p0").alias(name))

    stats = median(known, F.col("unit_price"), "price_med").join(
        median(known, quantity, "qty_med"), "product", "full"
    )
    with_med = bronze.join(broadcast_if_small(materialize(stats, "medians")), "product", "left")
    known_med = with_med.where(F.col("product").isNotNull())
    mads = median(known_med, F.abs(F.col("unit_price") - F.col("price_med")), "price_mad").join(
        median(known_med, F.abs(quantity - F.col("qty_med")), "qty_mad"), "product", "full"
    )
    scored = with_med.join(broadcast_if_small(materialize(mads, "spreads")), "product", "left")

    def robust(value, med, mad):
        dev = F.abs(value - med)
        z = F.try_divide(dev, F.col(mad) * 1.4826)
        # A zero spread makes any difference unusual, larger ones more so.
        z = F.when(F.col(mad) == 0, F.when(dev == 0, F.lit(0.0)).otherwise(threshold + dev)).otherwise(z)
        return F.coalesce(z, F.lit(0.0))

    day = day_of_text(F.col("order_date"))
    days_out = F.greatest(
        F.datediff(F.date_sub(F.lit(as_of), 90), day), F.datediff(day, F.lit(as_of)), F.lit(0)
    )
    timing = (
        F.when(F.col("order_date").isNull(), F.lit(0.0))
        .when(day.isNull(), F.lit(float(threshold)))
        .otherwise(days_out / 30.0)
    )
    out = scored.select(
        *BRONZE_COLUMNS,
        robust(F.col("unit_price"), F.col("price_med"), "price_mad").alias("price_score"),
        robust(quantity, F.col("qty_med"), "qty_mad").alias("quantity_score"),
        timing.cast("double").alias("timing_score"),
    )
    score = F.greatest("price_score", "quantity_score", "timing_score")
    return out.withColumn("anomaly_score", score).withColumn("flagged", score >= threshold)
