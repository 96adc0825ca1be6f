"""How likely customers are to order again soon."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 30
# Orders in so many days before a date stand for a customer's habit; more than MOST count alike.
HABIT_DAYS, MOST = 90, 20
# Earlier dates to learn from, each a horizon before the next.
LESSONS = 2


def _habits(rows: DataFrame, day: dt.date) -> DataFrame:
    """Per customer known on ``day``: orders in the time before it, up to MOST, how many of
    them in its last horizon (up to 3), and whether an order follows within the horizon."""
    until, date = F.lit(day), F.col("order_date")
    known = date <= until
    days = F.date_diff(until, date)
    found = rows.where(date <= F.lit(day + dt.timedelta(HORIZON_DAYS))).groupBy("customer_name").agg(
        F.least(F.count_if(known & (days < HABIT_DAYS)), F.lit(MOST)).alias("orders"),
        F.least(F.count_if(known & (days < HORIZON_DAYS)), F.lit(3)).alias("recent"),
        F.max(~known).alias("again"),
        F.min(date).alias("first"),
    )
    return found.where(F.col("first") <= until).drop("first")


def repurchase_probability(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer known on ``as_of``: the probability of an order in the next 30 days, and
    whether there was one.

    Customers are grouped by how many orders they placed in the 90 days before, and how many of
    these lately.  A group's probability is the share that ordered again after earlier dates, in
    outcomes complete by ``as_of``.  Small groups are drawn towards all customers with as many
    orders, and those towards everybody.  Later rows only tell ``ordered_again``; counts are whole
    numbers, so that repeated runs agree.
    """
    rows = silver.where("customer_name IS NOT NULL AND order_date IS NOT NULL").select("customer_name", "order_date")
    lessons = [_habits(rows, as_of - dt.timedelta(HORIZON_DAYS * k)) for k in range(1, LESSONS + 1)]
    past = lessons[0]
    for lesson in lessons[1:]:
        past = past.unionByName(lesson)
    cells = past.groupBy("orders", "recent").agg(F.count("*").alias("n"), F.count_if("again").alias("hits"))
    # At most (MOST + 1) * 4 rows; the grand total's row has neither key.
    totals = cells.cube("orders", "recent").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    totals = totals.where("orders IS NOT NULL OR recent IS NULL").collect()
    counts = {(row.orders, row.recent): (row.n or 0, row.hits or 0) for row in totals}

    def share(key: tuple, towards: float, weight: int) -> float:
        n, hits = counts.get(key, (0, 0))
        return (hits + weight * towards) / (n + weight)

    everybody = share((None, None), 0.5, 2)
    learned = [
        (orders, recent, share((orders, recent), share((orders, None), everybody, 5), 10))
        for orders in range(MOST + 1)
        for recent in range(4)
    ]
    table = silver.sparkSession.createDataFrame(learned, "orders long, recent long, probability double")
    return _habits(rows, as_of).join(F.broadcast(table), ["orders", "recent"]).select(
        "customer_name", "probability", F.col("again").alias("ordered_again")
    )
