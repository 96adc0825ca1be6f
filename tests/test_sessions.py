"""Streamed sessions against a plain loop over sorted events, which are made up for the test."""

import datetime as dt
import tempfile
from random import Random

import pytest

from ordermart import jobs
from ordermart.streaming import sessions
from ordermart.streaming.sources import stream_table
from tests.compare import assert_same

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def looped(events):
    found = []
    for row in sorted({e for e in events if e[1] and e[2] is not None}, key=lambda e: (e[2], e[1])):
        _, ts, user, _, value, _ = row
        if not found or found[-1][0] != user or ts - found[-1][2] >= dt.timedelta(minutes=30):
            found.append([user, ts, ts, 0, None])
        found[-1][2:4] = ts, found[-1][3] + 1
        if value is not None:
            found[-1][4] = (found[-1][4] or 0) + value
    return {tuple(row) for row in found}


def test_late_events_join_sessions_across_batches(spark):
    random, start = Random(8), dt.datetime(2026, 1, 1, 23, 0)
    events = []
    for k in range(500):
        # Times on a grid of five minutes: many ties, and gaps of exactly half an hour.
        ts = start + dt.timedelta(minutes=5 * random.randrange(400))
        events.append((k % 450, ts, random.choice([1, 1, 2, 3, 4, None]), "view", random.choice([None, 0.5, 2.0]), None))
    events += [*events[:40], (1, None, 1, "view", 1.0, None)]
    source, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    for part in range(4):
        if part == 3:  # what has arrived is processed, and the stream starts again
            run(spark, source, state)
        spark.createDataFrame(events[part::4], EVENTS).coalesce(1).write.mode("append").parquet(f"{source}/events.parquet")
    run(spark, source, state)
    found = {tuple(row) for row in sessions.read_sessions(spark, f"{state}/sessions").select(*sessions.SESSION_COLUMNS).collect()}
    assert found == looped(events)


def run(spark, source, state):
    stream = stream_table(spark, source, "events", max_files_per_trigger=1)
    sessions.start_sessions(stream, f"{state}/sessions", f"{state}/checkpoint").awaitTermination()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_equal_their_sql(spark, data_root, scratch, folder):
    found = jobs.stream_user_sessions(spark, f"{data_root}/{folder}", f"{scratch}/sessions-{folder}")
    assert_same(found, f"{data_root}/{folder}", sessions.USER_SESSIONS_SQL)
