"""The project's twelve data checks over silver and the four marts."""

from pyspark.sql import DataFrame

from ordermart.operators.checks import (
    Check,
    ChecksFailed,
    accepted_values_violations,
    not_null_violations,
    run_checks,
    unique_violations,
)
from ordermart.schemas import ACCEPTED_STATUSES, BRONZE_COLUMNS

# The declared checks, per relation and column, in report order.
SUITE = [
    Check("stg_sales", "order_id", "unique"),
    Check("stg_sales", "order_id", "not_null"),
    Check("stg_sales", "unit_price", "not_null"),
    Check("stg_sales", "status", "accepted_values", ACCEPTED_STATUSES),
    Check("stg_sales", "quantity", "not_null"),
    Check("revenue_by_region", "region", "not_null"),
    Check("revenue_by_region", "total_revenue", "not_null"),
    Check("top_products", "product", "unique"),
    Check("top_products", "product", "not_null"),
    Check("customer_summary", "customer_name", "not_null"),
    Check("monthly_trends", "month", "unique"),
    Check("monthly_trends", "month", "not_null"),
]


def check_suite(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed."""
    return run_checks(relations, SUITE)


def bronze_not_null(bronze: DataFrame) -> DataFrame:
    """Not-null check over every bronze column: (column_name, order_id) per NULL."""
    return not_null_violations(bronze, BRONZE_COLUMNS, "order_id")


def bronze_unique_order_id(bronze: DataFrame) -> DataFrame:
    return unique_violations(bronze, "order_id")


def bronze_accepted_status(bronze: DataFrame) -> DataFrame:
    return accepted_values_violations(bronze, "status", ACCEPTED_STATUSES)


# Reference SQL (DuckDB dialect) over a view named bronze_orders; used by the tests.
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, order_id FROM bronze_orders WHERE {c} IS NULL"
    for c in BRONZE_COLUMNS
)

CHECK_UNIQUE_SQL = """
SELECT order_id AS value, COUNT(*) AS occurrences
FROM bronze_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT status AS value, COUNT(*) AS occurrences
FROM bronze_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'processing')
GROUP BY status
"""
