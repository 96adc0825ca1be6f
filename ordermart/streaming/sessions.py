"""Visits: a user's events without a gap of half an hour, kept current as events arrive.

Late events count, too: one may lengthen a session or join two.  So the table of sessions is a
log of signed rows like that of the streamed orders: a batch takes back the sessions near its
events and adds what they have become.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_sum
from ordermart.operators.sizing import broadcast_if_small
from ordermart.streaming.sinks import read_batches, write_batch

GAP = dt.timedelta(minutes=30)
SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "total_value"]
SESSION_SCHEMA = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, total_value double"


def half_hours(events: DataFrame) -> DataFrame:
    """Events as parts of sessions, one for each user and half hour of the clock.

    Events of one such half hour are always in one session.  However many events a user has,
    what is sorted afterwards is bounded by the time they span.
    """
    ts = F.col("ts").cast("timestamp_ntz")
    half = (F.hour(ts) * 2 + (F.minute(ts) >= 30).cast("int")).alias("half")
    return events.groupBy("user_id", F.to_date(ts).alias("day"), half).agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count("*").alias("events"),
        money_sum("value").alias("total_value"),
    ).drop("day", "half")


def join_sessions(parts: DataFrame) -> DataFrame:
    """Whole sessions from parts of them: one starts where the part before ended half an hour ago or more."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") >= before + F.lit(GAP), F.lit(True))
    numbered = parts.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        money_sum("total_value").alias("total_value"),
    ).drop("number")


def read_sessions(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The sessions as they are now, or as they were before a batch."""
    log = read_batches(spark, path, f"{SESSION_SCHEMA}, sign int")
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    return log.groupBy(*SESSION_COLUMNS).agg(F.sum("sign").alias("net")).where("net > 0").drop("net")


def start_sessions(events: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Stream ``events`` (user_id, ts, value and more) into the log of sessions at ``path``.

    Rows without user or time are left out, and rows equal in all columns count once, for which
    the state store remembers every event.  A batch that is run again replaces its own rows.
    """
    staging = path.rstrip("/") + "_parts"
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(half_hours(batch), staging, batch_id)
        parts = read_batches(spark, staging, SESSION_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        # Only sessions near a user's new events can change.
        reach = parts.groupBy("user_id").agg((F.min("session_start") - F.lit(GAP)).alias("low"), (F.max("session_end") + F.lit(GAP)).alias("high"))
        near = read_sessions(spark, path, batch_id).join(broadcast_if_small(reach), "user_id")
        near = near.where("session_end > low AND session_start < high").select(*SESSION_COLUMNS)
        joined = join_sessions(parts.unionByName(near))
        changes = joined.withColumn("sign", F.lit(1)).unionByName(near.withColumn("sign", F.lit(-1)))
        write_batch(changes, path, batch_id)

    writer = known.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Reference SQL (DuckDB dialect) over a view named events; used by the tests.
USER_SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
flagged AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true)::INT AS starts FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM flagged)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, COUNT(*) AS events, SUM(value) AS total_value
FROM numbered GROUP BY user_id, number
"""
