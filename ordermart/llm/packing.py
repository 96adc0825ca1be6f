"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length is planned with, never the pieces: long pieces are
sorted into groups of equal cardinality and rounded up to their group's longest, sequences
are put together from the few rounded sizes, the actual lengths take their places, and the
short pieces go where they fit best.  The plan is a short list of runs of equal pieces, by
which every piece finds its sequence on its own.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tokens import token_ids
from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

SEQUENCE = 2048
# Rounded sizes of long pieces, and the part of a sequence from which on a piece is long.
GROUPS = 512
LONG = 1 / 5
# Ends every document.
END = 0


@dataclass
class Plan:
    """``runs``: (length, first, count, sequence, offset): ``count`` pieces of one length, from
    the ``first`` one on, go to as many sequences from ``sequence`` on."""

    size: int
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    # Sequences with room left: the room, and (first sequence, how many) for each.
    rooms: list[int] = field(default_factory=list)
    free: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self.free[room]:
                insort(self.rooms, room)
            self.free[room].append((sequence, count))

    def take(self, room: int) -> tuple[int, int]:
        found = self.free[room].pop()
        if not self.free[room]:
            self.rooms.remove(room)
        return found


def _fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many pieces of each group fill the room best; larger ones are preferred."""
    groups = [g for g, size in enumerate(sizes) if left[g] and size <= room]
    # Bit n of reach[k]: the first k groups can fill n places.
    reach, limit = [1], (1 << (room + 1)) - 1
    for g in groups:
        sums = reach[-1]
        for _ in range(min(left[g], room // sizes[g])):
            sums |= (sums << sizes[g]) & limit
        reach.append(sums)
    total, chosen = reach[-1].bit_length() - 1, {}
    for g, larger in zip(reversed(groups), reversed(reach[:-1])):
        while not (larger >> total) & 1:
            chosen[g] = chosen.get(g, 0) + 1
            total -= sizes[g]
    return chosen


def plan_packing(counts: dict[int, int], size: int = SEQUENCE, groups: int = GROUPS) -> Plan:
    """A plan for ``counts[length]`` pieces of every length from 1 to ``size``."""
    plan = Plan(size)
    long = sorted((length for length in counts if length > size * LONG), reverse=True)
    each = max(1, -(-sum(counts[length] for length in long) // groups))
    # Groups of runs (length, first, count), longest first.
    members: list[list[tuple[int, int, int]]] = []
    room = 0
    for length in long:
        first = 0
        while first < counts[length]:
            if not room:
                members.append([])
                room = each
            n = min(room, counts[length] - first)
            members[-1].append((length, first, n))
            first, room = first + n, room - n
    sizes = [runs[0][0] for runs in members]
    left = [sum(n for *_, n in runs) for runs in members]
    for top in range(len(members)):
        while left[top]:
            left[top] -= 1
            chosen = _fullest(sizes, left, size - sizes[top])
            left[top] += 1
            chosen[top] = chosen.get(top, 0) + 1
            times = min(left[g] // n for g, n in chosen.items())
            slots = []
            for g, n in chosen.items():
                left[g] -= n * times
                slots += [_draw(members[g], times) for _ in range(n)]
            _substitute(plan, slots, times)
    for length in sorted((length for length in counts if length <= size * LONG), reverse=True):
        first, n = 0, counts[length]
        while first < n:
            at = bisect_left(plan.rooms, length)
            if at == len(plan.rooms):
                new = -(-(n - first) // (size // length))
                plan.leave(size, plan.sequences, new)
                plan.sequences += new
                continue
            room = plan.rooms[at]
            sequence, there = plan.take(room)
            used = min(there, n - first)
            plan.runs.append((length, first, used, sequence, size - room))
            plan.leave(room - length, sequence, used)
            plan.leave(room, sequence + used, there - used)
            first += used
    return plan


def _draw(runs: list[tuple[int, int, int]], times: int) -> list[tuple[int, int, int]]:
    """Take the next ``times`` pieces out of a group."""
    drawn = []
    while times:
        length, first, n = runs.pop(0)
        used = min(n, times)
        drawn.append((length, first, used))
        if used < n:
            runs.insert(0, (length, first + used, n - used))
        times -= used
    return drawn


def _substitute(plan: Plan, slots: list[list[tuple[int, int, int]]], times: int) -> None:
    """Put actual pieces into ``times`` sequences of one configuration."""
    done = 0
    while done < times:
        step = min(runs[0][2] for runs in slots)
        offset = 0
        for runs in slots:
            length, first, n = runs.pop(0)
            plan.runs.append((length, first, step, plan.sequences, offset))
            offset += length
            if step < n:
                runs.insert(0, (length, first + step, n - step))
        plan.leave(plan.size - offset, plan.sequences, step)
        plan.sequences += step
        done += step


def cut_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Stored pieces of all documents: key, piece, start, length, ids, task and nth.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers; every document ends
    with id 0, so null and empty texts are one piece of that id.  Only documents longer than
    ``size`` are cut, and only their first piece may be shorter than that.  ``nth`` counts the
    pieces of a length within a task.
    """
    ship_package(docs.sparkSession)
    fields = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("task", T.LongType()),
            T.StructField("nth", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                rows, columns = [], ([], [], [], [], [])
                for row, value in enumerate(part.column(1)):
                    ids = np.append(token_ids(value.as_py()), np.uint32(END)).astype("<u4")
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start - 1) % size + 1
                        rows.append(row)
                        for column, x in zip(columns, (piece, start, length, ids[start : start + length].tobytes(), seen[length])):
                            column.append(x)
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                piece, start, length, ids, nth = columns
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([task] * len(rows), pa.int64()),
                        pa.array(nth, pa.int64()),
                    ],
                    names=fields.names,
                )

    return materialize(docs.select(key, text).mapInArrow(cut, fields), "pieces")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """One row per piece: key, piece, start, length, ids, sequence_id and offset.

    A sequence holds at most ``size`` tokens and its pieces leave no gap.  Repeated rows are
    packed each; an empty table gives no rows.
    """
    pieces = cut_pieces(docs, key, text, size)
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = materialize(tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    # At most ``size`` rows, however many pieces there are.
    counts = {length: n for length, n in tasks.groupBy("length").agg(F.sum("n")).collect()}
    runs = np.array(sorted(plan_packing(counts, size).runs), np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(runs)
    placed = pieces.join(broadcast_if_small(tasks.drop("n")), ["length", "task"])
    placed = placed.select("key", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs as one sorted list: all of a length follow those of shorter ones.
        length, first, _, sequence, offset = plan.value.T
        starts = np.searchsorted(length, np.arange(size + 2))
        for batch in batches:
            own, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.empty(len(own), np.int64)
            for n in np.unique(own):
                rows = own == n
                low, high = starts[n], starts[n + 1]
                at[rows] = low + np.searchsorted(first[low:high], rank[rows], "right") - 1
            where = [pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *where], names=fields.names)

    fields = T.StructType(
        [*placed.schema.fields[:5], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return placed.mapInArrow(place, fields).withColumnRenamed("key", key)
