"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

A multi-index finds them.  Fingerprints are cut into segments, one more than would let every
pair hide all its differences, so linked fingerprints nearly agree in one segment at least.
Each fingerprint is entered under its own segment values and looked up under all values one
bit away; what meets there is compared in full.
"""

from collections.abc import Iterator
from itertools import accumulate
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ordermart.llm.components import components
from ordermart.llm.words import text_slices
from ordermart.operators.materialize import discard, materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

SEED = 42
# Lowest bit and width of each segment: of at most five differences, one segment has one at most.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
FARTHEST = 2 * len(SEGMENTS) - 1
# Fingerprints that one task compares under one segment value; more are compared in blocks.
CROWD = 20_000
# Buckets up to this size are compared pair by pair, larger ones are searched from link to link.
SMALL = 64

_STRETCH = 1 << 20
_SPACE = pattern(rb"[ \t-\r]")


def _stretches(text: bytes, words: int) -> Iterator[list[bytes]]:
    """The text's words, a stretch of it at a time; each list starts with the last words before it."""
    low, carried = 0, []
    while low < len(text):
        space = _SPACE.search(text, low + _STRETCH)
        high = space.start() if space else len(text)
        found = carried + text[low:high].split()
        yield found
        carried = found[len(found) - words + 1 :] if len(found) >= words else found
        low = high


def fingerprint(text: bytes, words: int = 4) -> int:
    """Bit by bit what most of the text's word n-grams have in their hashes.

    A-Z is lower-cased and words end at ASCII white space.  A text of fewer words is one
    n-gram, a text without words has the fingerprint 0.
    """
    ones, total, last = np.zeros(64, np.int64), 0, []
    for last in _stretches(text.lower(), words):
        if len(last) < words:
            continue
        joined = b" ".join(last)
        ends = list(accumulate(map(len, last), lambda end, n: end + 1 + n))
        starts = [0, *(end + 1 for end in ends)]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """key and fingerprint (as a signed long) of every row."""
    ship_package(docs.sparkSession)
    fields = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("fingerprint", T.LongType())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            texts = batch.column(1).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=fields.names)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(describe, fields)


def _entries(fingerprint: Column) -> Column:
    """Where a fingerprint stands in the index (``visits`` false) and where it is looked up.

    Of two values one bit apart, one has an even number of ones: only that one visits.
    """
    found = []
    for number, (low, width) in enumerate(SEGMENTS):
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))

        def entry(flip: int, visits: bool) -> Column:
            return F.struct((value.bitwiseXOR(F.lit(flip)) + F.lit(number << 32)).alias("bucket"), F.lit(visits).alias("visits"))

        own = F.array(entry(0, False))
        near = F.array(*[entry(1 << bit, True) for bit in range(width)])
        found.append(F.when(F.bit_count(value) % 2 == 0, F.concat(own, near)).otherwise(own))
    return F.concat(*found)


def _search(values: np.ndarray, differing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among the values: each value reached is compared
    with those not reached yet, which are few once a large group has been entered."""
    left = np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= differing
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), value), found
                reached.extend(found)


def _compare(bucket: np.ndarray, visits: np.ndarray, values: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole buckets, whose own entries come before their visitors."""
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
    sizes = np.diff(starts, append=len(bucket))
    a, b = [values[:0]], [values[:0]]
    for k in np.flatnonzero((sizes > SMALL) & ~visits[starts]):
        for x, y in _search(values[starts[k] : starts[k] + sizes[k]], differing):
            a.append(x)
            b.append(y)
    at = np.flatnonzero(~visits & np.repeat(sizes <= SMALL, sizes))
    ends = np.repeat(starts + sizes, sizes)
    for step in range(1, SMALL):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= differing]
        a.append(values[near])
        b.append(values[near + step])
    return np.concatenate(a), np.concatenate(b)


def links(distinct: DataFrame, differing: int) -> DataFrame:
    """Pairs (a, b) of fingerprints at most ``differing`` bits apart, enough to connect all that
    are connected by such pairs.  ``distinct`` has one row per fingerprint."""
    entries = distinct.select("fingerprint", F.inline(_entries(F.col("fingerprint"))))

    # Blocks of a crowded bucket meet in pairs, so that no task gets all of it.
    crowded = entries.groupBy("bucket").count().filter(F.col("count") > CROWD)
    crowded = materialize(crowded.select("bucket", F.ceil(F.col("count") * 2 / CROWD).alias("blocks")), "crowded")
    placed = entries.join(broadcast_if_small(crowded), "bucket", "left")
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    others = F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.expr("sequence(0L, blocks - 1)"))
    placed = placed.select("bucket", "visits", "fingerprint", block.alias("block"), F.explode(others).alias("other"))
    placed = placed.select(
        F.when(F.col("other").isNull(), F.col("bucket"))
        .otherwise(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).bitwiseOR(F.lit(-(1 << 63))))
        .alias("bucket"),
        F.col("visits"),
        F.col("fingerprint"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)]

        def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _compare(*columns, differing)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            rest = [np.concatenate(pair) for pair in zip(rest, [new[0], new[1], new[2].view(np.uint64)])]
            whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if whole:
                yield compared([column[:whole] for column in rest])
                rest = [column[whole:] for column in rest]
        if len(rest[0]):
            yield compared(rest)

    dealt = placed.repartition("bucket").sortWithinPartitions("bucket", "visits")
    return dealt.mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, differing: int = 4) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in ``differing`` bits or fewer (5 at
    most); ``component_id`` is the smallest key reachable by links, null where no key there is
    known.  Null, empty and blank texts have the fingerprint 0 and are linked like all others.
    Repeated rows stay separate rows of one component; an empty table gives an empty result;
    other columns are not read.
    """
    if not 0 <= differing <= FARTHEST:
        raise ValueError(f"fingerprints may differ in 0 to {FARTHEST} bits, not {differing}")
    described = materialize(fingerprints(docs, key, text, words), "fingerprints")
    distinct = materialize(described.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct")
    found = materialize(links(distinct, differing), "links")
    roots = components(found)
    classes = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "key", F.coalesce("root", "fingerprint").alias("root")
    )
    classes = materialize(classes, "classes")
    least = classes.groupBy("root").agg(F.min("key").alias("component_id"))
    named = materialize(classes.join(least, "root").select("fingerprint", "component_id"), "named")
    for stored in (distinct, found, classes):
        discard(stored)
    return described.join(named, "fingerprint", "left").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
