"""Column names, types and fixed value lists shared across the library."""

from pyspark.sql import types as T

# Bronze columns in their positional (CSV) order.
BRONZE_COLUMNS = [
    "order_id",
    "customer_name",
    "product",
    "category",
    "quantity",
    "unit_price",
    "region",
    "status",
    "order_date",
]

# Columns that decide which copy of an order survives deduplication, in priority order.
SURVIVOR_ORDER = BRONZE_COLUMNS[1:]

# The order statuses the silver filter accepts (exact text, case and spaces matter).
ACCEPTED_STATUSES = ("completed", "pending", "processing")

# Bronze as the daily CSV load types it: 32-bit ids and quantities, double prices.
BRONZE_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.StringType()),
    ]
)

# The bronze table, whose ids may come from systems with wider ones.
BRONZE_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), *BRONZE_LOAD_SCHEMA.fields[1:]])

# Table names of the project's inputs.
BRONZE_TABLE = "bronze_orders"
LANDING_TABLE = "landing_records"
CATALOGUE_TABLE = "product_catalogue"

# Descriptions carried as column comments on the published bronze table.
BRONZE_COMMENTS = {
    "order_id": "Order number within a snapshot; repeats and NULLs occur",
    "customer_name": "Customer name as exported; customers are known by name only",
    "product": "Product name",
    "category": "Product category as exported",
    "quantity": "Units ordered; negative, zero and NULL values occur",
    "unit_price": "Price per unit; NULL values occur",
    "region": "Sales region",
    "status": "Order status; values outside completed, pending, processing occur",
    "order_date": "Order time as exported text",
}
