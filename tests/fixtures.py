"""Small hand-made inputs with known results.  All names and values are made up for
the tests."""

import csv
import io

from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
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

GOLDEN_CSV = """\
1,Cust A,Trowel,Hand tools,1,18.5,South,completed,2025-12-01 00:00:00.000001
2,Cust B,Rake,Hand tools,1,41.5,North,pending,2025-12-31 23:59:59.999999
3,Cust A,Trowel,Hand tools,1,22.74,South,processing,2026-01-01 08:00:00.000000
4,Cust C,Hose,Watering,-1,63.75,North,completed,2026-01-15 08:00:00.000000
4,Cust C,Hose,Watering,1,63.75,North,completed,2026-01-15 08:00:00.000000
5,Cust B,Rain barrel,Watering,2,,South,completed,2026-02-10 08:00:00.000000
6,Cust B,Bird bath,Ornaments,0,38.2,South,completed,2026-02-11 08:00:00.000000
7,Cust C,Bird bath,Ornaments,1,38.2,North,cancelled_invalid,2026-02-12 08:00:00.000000
8,Cust C,Sundial,Ornaments,1,71.9,North,Completed,2026-02-13 08:00:00.000000
9,Cust A,Seed tray,Sowing,,,South,,2026-02-14 08:00:00.000000
10,Cust A,Trowel,Hand tools,2,12.5,South,completed,2026-03-02 08:00:00.000000
11,Cust B,Rake,Hand tools,1,22.25,South,pending,2026-03-03 08:00:00.000000
11,Cust B,Rake,Hand tools,1,22.25,South,pending,2026-03-03 08:00:00.000000
"""

# Appended to the golden rows, these make each check that data can fail report one failure.
FAILING_CSV = """\
,,,,1,7.5,,completed,
12,Cust A,Trowel,Sowing,1,12.5,South,completed,2026-03-04 08:00:00.000000
"""


def _typed(row):
    def num(v, kind):
        return None if v == "" else kind(v)

    r = [None if v == "" else v for v in row]
    r[0] = num(row[0], int)
    r[4] = num(row[4], int)
    r[5] = num(row[5], float)
    return r


def bronze_from_csv(spark, text: str):
    rows = [_typed(r) for r in csv.reader(io.StringIO(text))]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
